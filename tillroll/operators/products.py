"""Product, category and basket reports.

Lines are the largest table. Each report first reduces lines to the grain it
needs (per receipt and product, per receipt, or per product) with partial
aggregation, and only then joins receipts or products. Adaptive execution
broadcasts the products side at run time when its shuffle output is small and
splits skewed partitions (the carrier-bag product) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.functions import ordered
from tillroll.functions.quantiles import exact_percentiles
from tillroll.session import saved
from tillroll.functions.exprs import (
    as_of_date, as_of_literal, category_or_default, days_between, mean, round_half, top_k,
)

DEFAULT_AS_OF = "2025-01-01"


_LINE = ("tenant_id", "transaction_id", "product_id")


def _z(scale_type: str):
    return F.lit(0).cast(scale_type)


def _receipt_product_lines(lines: DataFrame, *also: str) -> DataFrame:
    """Lines reduced to (tenant, receipt, product), and the columns ``also``: repeated lines are summed.

    Dealt out by receipt first, they are moved once for this and for the join with receipts, and a task's sums
    are those of its share of receipts, however many lines a file holds.
    """
    q = F.col("quantity")
    dealt = lines.select(*_LINE, *also, "quantity", "price", "price_before_discount").repartition("tenant_id", "transaction_id")
    return dealt.groupBy(*_LINE, *also).agg(
        F.sum(q).alias("qty"),
        F.sum(q * F.col("price")).alias("revenue"),
        F.sum(q * F.col("price_before_discount")).alias("rbd"),
        F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
        F.min("price").alias("price_min"), F.max("price").alias("price_max"))


def _with_receipts(rp: DataFrame, receipts: DataFrame) -> DataFrame:
    """``receipt_row`` numbers the rows of a receipt that is stored more than once, so that it can be counted once."""
    stored = Window.partitionBy("tenant_id", "transaction_id").orderBy("transaction_date", "customer_id")
    r = receipts.select("tenant_id", F.col("id").alias("transaction_id"), "customer_id", "transaction_date")
    return rp.join(r.withColumn("receipt_row", F.row_number().over(stored)), ["tenant_id", "transaction_id"])


def _with_products(df: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select("tenant_id", F.col("id").alias("product_id"), "name", "category")
    return df.join(p, ["tenant_id", "product_id"])


def _sales_where(base: DataFrame | None, kept, lines, receipts, products) -> DataFrame:
    """The sales of those receipts for which ``kept`` holds, from the base where there is one."""
    return sales_base(lines, receipts.filter(kept), products) if base is None else base.filter(kept)


def sales_base(lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """(tenant, receipt, product) rows joined to their receipt and product; ``product_row`` is like ``receipt_row``.

    A receipt's rows are together, so what is summed per receipt later is summed before it is moved."""
    stored = Window.partitionBy("tenant_id", "product_id").orderBy("category")
    p = products.select("tenant_id", F.col("id").alias("product_id"), "category").withColumn("product_row", F.row_number().over(stored))
    return _with_receipts(_receipt_product_lines(lines.join(p, ["tenant_id", "product_id"]), "category", "product_row"), receipts)


def category_stats(lines, receipts, products, base: DataFrame | None = None) -> DataFrame:
    b = base if base is not None else sales_base(lines, receipts, products)
    g = b.groupBy("tenant_id", category_or_default(F.col("category")).alias("category")).agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products_count"),
        F.sum("qty").alias("total_qty"), F.sum("revenue").alias("revenue"),
        F.sum("rbd").alias("revenue_before_discount"),
        F.sum("price_sum").alias("ps"), F.sum("price_n").alias("pn"),
        F.min("price_min").alias("min_price"), F.max("price_max").alias("max_price"))
    tenant_rev = F.sum("revenue").over(Window.partitionBy("tenant_id"))
    rev = F.coalesce(F.col("revenue"), _z("decimal(38,5)"))
    rbd = F.coalesce(F.col("revenue_before_discount"), _z("decimal(38,5)"))
    qty = F.coalesce(F.col("total_qty"), _z("decimal(38,3)"))

    def ratio(num, den, mult=1.0):
        return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(
            round_half(F.lit(mult) * num.cast("double") / den.cast("double"), 2))

    return g.select(
        "tenant_id", "category", "transactions", "customers", "products_count",
        qty.cast("decimal(38,3)").alias("total_qty"), rev.cast("decimal(38,5)").alias("revenue"),
        rbd.cast("decimal(38,5)").alias("revenue_before_discount"),
        F.coalesce((F.col("ps") / F.col("pn")).cast("double"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("min_price"), _z("decimal(18,2)")).cast("decimal(18,2)").alias("min_price"),
        F.coalesce(F.col("max_price"), _z("decimal(18,2)")).cast("decimal(18,2)").alias("max_price"),
        ratio(rev, tenant_rev, 100.0).alias("revenue_share"),
        ratio(rev, F.col("transactions")).alias("avg_check"),
        ratio(qty, F.col("transactions")).alias("avg_items_per_transaction"),
        ratio(rbd - rev, rbd, 100.0).alias("avg_discount_pct"))


def _product_sales(lines, receipts, products, base: DataFrame | None = None) -> DataFrame:
    """Sales per product, without its buyers; names are looked up for products instead of for lines."""
    sold = _with_receipts(_receipt_product_lines(lines), receipts) if base is None else base.where("product_row = 1")
    g = sold.groupBy("tenant_id", "product_id").agg(
        F.count_if(F.col("receipt_row") == 1).alias("transactions"),
        F.sum("qty").alias("total_qty"), F.sum("revenue").alias("revenue"),
        F.sum("price_sum").alias("ps"), F.sum("price_n").alias("pn"),
        F.min("transaction_date").alias("first_sale"), F.max("transaction_date").alias("last_sale"))
    # a product that is stored twice has its lines twice
    p = products.groupBy("tenant_id", F.col("id").alias("product_id"), "name", "category").agg(F.count(F.lit(1)).cast("int").alias("stored"))
    return g.join(p, ["tenant_id", "product_id"]).withColumns({
        "total_qty": (F.col("total_qty") * F.col("stored")).cast("decimal(38,3)"),
        "revenue": (F.col("revenue") * F.col("stored")).cast("decimal(38,5)")}).drop("stored")


def _with_customers(listed: DataFrame, lines, receipts, base: DataFrame | None = None) -> DataFrame:
    """The products of a report with the number of their buyers.

    A report lists few products of each tenant. It is saved first, so that only the lines of these products are
    moved to tell their buyers apart.
    """
    listed = saved(listed, "listed-products")
    keys = F.broadcast(listed.select("tenant_id", "product_id").distinct())
    if base is None:
        r = receipts.select("tenant_id", F.col("id").alias("transaction_id"), "customer_id")
        sold = lines.select(*_LINE).join(keys, ["tenant_id", "product_id"], "left_semi").join(r, ["tenant_id", "transaction_id"])
    else:
        sold = base.join(keys, ["tenant_id", "product_id"], "left_semi")
    buyers = (sold.select("tenant_id", "product_id", "customer_id").distinct()
              .groupBy("tenant_id", "product_id").agg(F.count("customer_id").alias("customers")))
    return listed.join(buyers, ["tenant_id", "product_id"])


def top_products(lines, receipts, products, limit: int = 100, base=None) -> DataFrame:
    g = _product_sales(lines, receipts, products, base)
    r = top_k(g, ["tenant_id"], [F.col("revenue").desc_nulls_first(), F.col("product_id")], limit)
    return _with_customers(r, lines, receipts, base).select(
        "tenant_id", F.col("rank").cast("int").alias("rank"), "product_id", "name", "category",
        "transactions", "customers",
        F.coalesce(F.col("total_qty"), _z("decimal(38,3)")).cast("decimal(38,3)").alias("total_qty"),
        F.coalesce(F.col("revenue"), _z("decimal(38,5)")).cast("decimal(38,5)").alias("revenue"),
        F.coalesce((F.col("ps") / F.col("pn")).cast("double"), F.lit(0.0)).alias("avg_price"),
        "first_sale", "last_sale",
        days_between(F.col("first_sale"), F.col("last_sale")).cast("int").alias("days_active"))


def category_trends(lines, receipts, products, as_of=DEFAULT_AS_OF, months: int = 6, base=None) -> DataFrame:
    m0 = as_of_date(as_of).replace(day=1)
    start = F.add_months(F.lit(m0), -months).cast("timestamp_ntz")
    b = _sales_where(base, F.col("transaction_date") >= start, lines, receipts, products)
    g = b.groupBy("tenant_id", category_or_default(F.col("category")).alias("category"),
                  F.trunc(F.to_date("transaction_date"), "month").alias("month")).agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("qty").alias("total_qty"), F.sum("revenue").alias("revenue"))
    return g.select("tenant_id", "category", "month", "transactions", "customers",
                    F.coalesce(F.col("total_qty"), _z("decimal(38,3)")).cast("decimal(38,3)").alias("total_qty"),
                    F.coalesce(F.col("revenue"), _z("decimal(38,5)")).cast("decimal(38,5)").alias("revenue"))


def baskets(lines, receipts, products, base=None) -> DataFrame:
    """One row per receipt with a line joined to its receipt and product."""
    b = base if base is not None else sales_base(lines, receipts, products)
    return b.groupBy("tenant_id", "transaction_id").agg(
        F.sum("qty").alias("items"),
        F.count_distinct("category").alias("categories"),
        F.sum("revenue").alias("value"))


def basket_summary(lines, receipts, products, base=None) -> DataFrame:
    """Means and exact medians of basket size and value per tenant.

    The baskets are built once and saved, because the means and both medians read them.
    Medians come from ``exact_percentiles``: a sketch brackets the middle rank and
    only the distinct values inside the bracket are collected, so memory stays bounded
    however many baskets a tenant has."""
    k = saved(baskets(lines, receipts, products, base), "baskets")
    means = k.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.avg(F.col("items").cast("double")).alias("avg_items"),
        F.avg(F.col("categories").cast("double")).alias("avg_categories"),
        F.avg(F.col("value").cast("double")).alias("avg_basket_value"))
    mi = exact_percentiles(k, ["tenant_id"], "items", [0.5], out="mi")
    mv = exact_percentiles(k, ["tenant_id"], "value", [0.5], out="mv")
    return (means.join(mi, "tenant_id", "left").join(mv, "tenant_id", "left")
            .select("tenant_id", "baskets", "avg_items", "avg_categories", "avg_basket_value",
                    F.col("mi")[0].alias("median_items"), F.col("mv")[0].alias("median_basket_value")))


def approx_basket_medians(lines, receipts, products, accuracy: int = 10000, base=None) -> DataFrame:
    """Median basket size and value from mergeable quantile sketches (rank error ≈ 1/accuracy)."""
    k = baskets(lines, receipts, products, base)
    return k.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.percentile_approx(F.col("items").cast("double"), 0.5, accuracy).alias("median_items"),
        F.percentile_approx(F.col("value").cast("double"), 0.5, accuracy).alias("median_basket_value"))


def basket_size_distribution(lines, receipts) -> DataFrame:
    per = lines.groupBy("tenant_id", "transaction_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("value"))
    r = receipts.select("tenant_id", F.col("id").alias("transaction_id"))
    j = per.join(r, ["tenant_id", "transaction_id"])
    u = F.col("units")
    band = (F.when(u == 1, F.lit(L.BASKET_ONE))
            .when((u >= 2) & (u <= 3), F.lit(L.BASKET_2_3))
            .when((u >= 4) & (u <= 5), F.lit(L.BASKET_4_5))
            .when((u >= 6) & (u <= 10), F.lit(L.BASKET_6_10))
            .otherwise(F.lit(L.BASKET_MORE)))
    g = j.groupBy("tenant_id", band.alias("basket_size")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("value").alias("revenue"),
        F.min("units").alias("min_units"))
    return g.select("tenant_id", "basket_size", "transactions",
                    F.coalesce(F.col("revenue"), _z("decimal(38,5)")).cast("decimal(38,5)").alias("revenue"),
                    F.col("min_units").cast("decimal(38,3)").alias("min_units"))


def _product_revenue(lines, products) -> DataFrame:
    per = lines.groupBy("tenant_id", "product_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    j = _with_products(per, products)
    return j.select("tenant_id", "product_id", "name", "category",
                    F.coalesce(F.col("revenue"), _z("decimal(38,5)")).cast("decimal(38,5)").alias("revenue"))


def _abc(lines, products) -> DataFrame:
    """ABC class of every sold product by running revenue share (ties together).

    The running sum is computed over range partitions of (tenant, revenue), so no
    task sorts a whole tenant's products; tenant totals are one row per tenant.
    """
    pr = _product_revenue(lines, products)
    total = pr.groupBy("tenant_id").agg(F.sum("revenue").alias("total"))
    x = ordered.running_sum(pr, ["tenant_id"], [("revenue", True, True)], "revenue", "cum")
    x = x.join(F.broadcast(total), "tenant_id")
    cls = (F.when(F.col("cum") <= F.col("total") * F.lit(0.8), F.lit("A"))
           .when(F.col("cum") <= F.col("total") * F.lit(0.95), F.lit("B")).otherwise(F.lit("C")))
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        round_half(F.lit(100.0) * F.col("cum").cast("double") / F.col("total").cast("double"), 2))
    return x.select("*", pct.alias("cumulative_pct"), cls.alias("abc_class"))


def product_abc(lines, products, limit: int = 500) -> DataFrame:
    a = _abc(lines, products)
    r = top_k(a, ["tenant_id"], [F.col("revenue").desc(), F.col("product_id")], limit)
    return r.select("tenant_id", F.col("rank").cast("int").alias("rank"), "product_id", "name", "category",
                    "revenue", "cumulative_pct", "abc_class")


def product_abc_summary(lines, products) -> DataFrame:
    a = _abc(lines, products)
    g = a.groupBy("tenant_id", "abc_class").agg(F.count(F.lit(1)).alias("products"),
                                                F.sum("revenue").alias("revenue"))
    frame = a.select("tenant_id").distinct().select(
        "tenant_id", F.explode(F.array(F.lit("A"), F.lit("B"), F.lit("C"))).alias("abc_class"))
    return frame.join(g, ["tenant_id", "abc_class"], "left").select(
        "tenant_id", "abc_class", F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
        F.coalesce(F.col("revenue"), _z("decimal(38,5)")).cast("decimal(38,5)").alias("revenue"))


def category_cross_sell(lines, receipts, products, min_support: int = 10, limit: int = 50,
                        base=None) -> DataFrame:
    """Category pairs sharing receipts.

    Each receipt's distinct categories are collected (a receipt holds a handful
    of lines) and its ordered pairs generated from that small array; pairs are
    then counted with partial aggregation. Totals per category are one row per
    (tenant, category).
    """
    b = base if base is not None else sales_base(lines, receipts, products)
    rc = b.select("tenant_id", "transaction_id", category_or_default(F.col("category")).alias("cat")).distinct()
    totals = rc.groupBy("tenant_id", "cat").agg(F.count(F.lit(1)).alias("total"))
    sets = rc.groupBy("tenant_id", "transaction_id").agg(F.array_sort(F.collect_list("cat")).alias("cats"))
    pairs = sets.select(
        "tenant_id",
        F.explode(F.flatten(F.transform(
            "cats", lambda a, i: F.transform(F.slice("cats", i + 2, F.size("cats")),
                                             lambda b_: F.struct(a.alias("c1"), b_.alias("c2")))))).alias("p"))
    co = (pairs.groupBy("tenant_id", F.col("p.c1").alias("category1"), F.col("p.c2").alias("category2"))
          .agg(F.count(F.lit(1)).alias("co_occurrences"))
          .filter(F.col("co_occurrences") >= min_support))
    t1 = totals.select("tenant_id", F.col("cat").alias("category1"), F.col("total").alias("cat1_total"))
    t2 = totals.select("tenant_id", F.col("cat").alias("category2"), F.col("total").alias("cat2_total"))
    j = co.join(t1, ["tenant_id", "category1"]).join(t2, ["tenant_id", "category2"])
    r = top_k(j, ["tenant_id"], [F.col("co_occurrences").desc(), F.col("category1"), F.col("category2")], limit)
    return r.select("tenant_id", F.col("rank").cast("int").alias("rank"), "category1", "category2",
                    "co_occurrences", "cat1_total", "cat2_total",
                    round_half(F.lit(100.0) * F.col("co_occurrences") / F.col("cat1_total"), 2).alias("lift_from_cat1"),
                    round_half(F.lit(100.0) * F.col("co_occurrences") / F.col("cat2_total"), 2).alias("lift_from_cat2"))


def category_penetration(lines, receipts, products, base=None) -> DataFrame:
    identified = receipts.filter(F.col("customer_id").isNotNull())
    total = identified.groupBy("tenant_id").agg(F.count_distinct("customer_id").alias("total_customers"))
    b = _sales_where(base, F.col("customer_id").isNotNull(), lines, receipts, products)
    g = (b.select("tenant_id", "customer_id", category_or_default(F.col("category")).alias("category")).distinct()
         .groupBy("tenant_id", "category").agg(F.count(F.lit(1)).alias("customers")))
    j = g.join(F.broadcast(total), "tenant_id")
    return j.select("tenant_id", "category", "customers", "total_customers",
                    round_half(F.lit(100.0) * F.col("customers") / F.col("total_customers"), 2).alias("penetration_pct"))


def new_products(lines, receipts, products, as_of=DEFAULT_AS_OF, days: int = 30, limit: int = 50,
                 base=None) -> DataFrame:
    g = _product_sales(lines, receipts, products, base)
    start = F.timestamp_add("DAY", F.lit(-days), as_of_literal(as_of))
    g = g.filter(F.col("first_sale") >= start)
    r = top_k(g, ["tenant_id"], [F.col("revenue").desc_nulls_first(), F.col("product_id")], limit)
    # no receipt before that day holds one of these products
    since = receipts.filter(F.coalesce(F.col("transaction_date") >= start, F.lit(True)))
    r = _with_customers(r, lines, since, base)
    return r.select("tenant_id", F.col("rank").cast("int").alias("rank"), "product_id", "name", "category",
                    "first_sale", "transactions", "customers",
                    F.coalesce(F.col("total_qty"), _z("decimal(38,3)")).cast("decimal(38,3)").alias("total_qty"),
                    F.coalesce(F.col("revenue"), _z("decimal(38,5)")).cast("decimal(38,5)").alias("revenue"))


def price_segments(lines, products, approx_quantiles: bool = False) -> DataFrame:
    q = F.col("quantity")
    per = lines.groupBy("tenant_id", "product_id").agg(
        mean(F.col("price")).alias("avg_price"), F.sum(q).alias("total_qty"),
        F.sum(q * F.col("price")).alias("revenue"))
    per = per.join(products.select("tenant_id", F.col("id").alias("product_id")), ["tenant_id", "product_id"])
    ap = F.col("avg_price").cast("double")
    if approx_quantiles:
        tq = per.groupBy("tenant_id").agg(F.percentile_approx(ap, [0.25, 0.5, 0.75], 100000).alias("q"))
    else:
        tq = exact_percentiles(per, ["tenant_id"], "avg_price", [0.25, 0.5, 0.75])
    j = per.join(F.broadcast(tq), "tenant_id", "left")
    seg = (F.when(ap <= F.col("q")[0], F.lit(L.PRICE_ECONOMY))
           .when(ap <= F.col("q")[1], F.lit(L.PRICE_MID_LOW))
           .when(ap <= F.col("q")[2], F.lit(L.PRICE_MID_HIGH))
           .otherwise(F.lit(L.PRICE_PREMIUM)))
    g = j.groupBy("tenant_id", seg.alias("price_segment")).agg(
        F.count(F.lit(1)).alias("products_count"), F.sum("total_qty").alias("total_qty"),
        F.sum("revenue").alias("revenue"), F.avg(ap).alias("avg_price"))
    return g.select("tenant_id", "price_segment", "products_count",
                    F.coalesce(F.col("total_qty"), _z("decimal(38,3)")).cast("decimal(38,3)").alias("total_qty"),
                    F.coalesce(F.col("revenue"), _z("decimal(38,5)")).cast("decimal(38,5)").alias("revenue"),
                    "avg_price")


def product_velocity(lines, receipts, products, limit: int = 50, min_receipts: int = 5, base=None) -> DataFrame:
    g = _product_sales(lines, receipts, products, base).filter(F.col("transactions") >= min_receipts)
    d = days_between(F.col("first_sale"), F.col("last_sale"))
    vel = (F.when(F.col("first_sale") == F.col("last_sale"), F.col("total_qty").cast("double"))
           .when(d != 0, F.col("total_qty").cast("double") / d))
    g = g.withColumn("velocity", vel)
    r = top_k(g, ["tenant_id"], [F.col("velocity").desc_nulls_first(), F.col("product_id")], limit)
    return r.select("tenant_id", F.col("rank").cast("int").alias("rank"), "product_id", "name", "category",
                    "first_sale", "last_sale",
                    F.coalesce(F.col("total_qty"), _z("decimal(38,3)")).cast("decimal(38,3)").alias("total_qty"),
                    F.coalesce(F.col("revenue"), _z("decimal(38,5)")).cast("decimal(38,5)").alias("revenue"),
                    F.coalesce(F.col("velocity"), F.lit(0.0)).alias("velocity_per_day"))
