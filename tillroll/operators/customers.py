"""Customer feature table: RFM, cadence, lifecycle, value, ABC/XYZ, trends, preferences.

One row per buyer, i.e. per (tenant_id, customer_id) of receipts with a customer.
The plan uses a fixed number of shuffles, whatever the number of customers:

* one aggregate of receipts by (tenant, customer) for counts, sums, extremes and
  the two trend periods (partial aggregation absorbs very active cards);
* one aggregate by (tenant, customer, day) and a window over a customer's *days*
  (at most one row per calendar day) for the gaps between purchases. Gaps inside
  a day are always 0 whole days, so they are counted instead of enumerated, and
  no task ever holds all receipts of one card;
* one aggregate per tenant (revenue quantiles and total), broadcast back: one
  row per tenant;
* line units per (tenant, customer, product) for the product preferences.

Unrounded values flow between metric groups; rounding happens on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.functions.quantiles import exact_percentiles
from tillroll.session import materialize as _materialize
from tillroll.functions.exprs import (
    DAY_MICROS, as_of_literal, band, days_between, floor_div, round_half,
)

DEFAULT_AS_OF = "2025-01-01"
KEY = ["tenant_id", "customer_id"]


# ------------------------------------------------------------------ identified receipts

def customer_orders(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Identified receipts with their unit count.

    amount NULL → 0; amount_before_discount NULL → amount; items_count is the sum
    of line quantities (NULL as 0, repeated lines each time), 0 without lines.
    """
    units = (lines.groupBy("tenant_id", "transaction_id")
             .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("units")))
    r = (receipts.filter(F.col("customer_id").isNotNull())
         .select("tenant_id", F.col("id").alias("receipt_id"), "customer_id", "transaction_date",
                 "amount", "amount_before_discount"))
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))
    return (r.join(units, (r.tenant_id == units.tenant_id) & (r.receipt_id == units.transaction_id),
                   "left")
            .select(r.tenant_id, "receipt_id", "customer_id", "transaction_date",
                    amount.cast("decimal(18,2)").alias("amount"),
                    F.coalesce(F.col("amount_before_discount"), amount).cast("decimal(18,2)")
                    .alias("amount_before_discount"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("decimal(38,3)").alias("items_count")))


# ------------------------------------------------------------------ base stats

def _buyer_days(orders: DataFrame, as_of) -> DataFrame:
    """Receipts of buyers reduced to one row per (tenant, customer, day).

    Carries every partial sum the metrics need, so receipts are read and shuffled
    once; a hot card is spread over its purchase days by the shuffle key.
    """
    t = as_of_literal(as_of)
    ts = F.col("transaction_date")
    recent = ts >= F.timestamp_add("DAY", F.lit(-90), t)
    prev = (ts >= F.timestamp_add("DAY", F.lit(-180), t)) & ~recent
    amt = F.col("amount")
    return orders.groupBy(*KEY, F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("n_day"),
        F.sum(amt).alias("rev_day"),
        F.sum(amt * amt).alias("sq_day"),
        F.sum("items_count").alias("items_day"),
        F.min(ts).alias("day_first"),
        F.max(ts).alias("day_last"),
        F.max(amt).alias("max_day"),
        F.min(amt).alias("min_day"),
        F.count_if(recent).alias("recent_n"),
        F.sum(F.when(recent, amt)).alias("recent_rev"),
        F.count_if(prev).alias("prev_n"),
        F.sum(F.when(prev, amt)).alias("prev_rev"),
    )


def _buyer_stats(orders: DataFrame, as_of) -> DataFrame:
    """Per buyer: counts, sums, extremes, trend periods and purchase gaps.

    Gaps are whole days between consecutive receipts. Receipts on the same day
    are 0 days apart, so a day with k receipts contributes k − 1 zero gaps; the
    first receipt of a day is days(last receipt of the previous purchase day,
    first receipt of this day) after its predecessor. The only window runs over a
    buyer's purchase days, so its partitions are bounded by the calendar. The
    standard deviation of checks comes from exact decimal sums of squares.
    """
    return stats_of_days(_buyer_days(orders, as_of))


def stats_of_days(day: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("day")
    day = day.withColumn("prev_last", F.lag("day_last").over(w))
    cross = F.when(F.col("prev_last").isNotNull(), days_between(F.col("prev_last"), F.col("day_first")))
    day = day.withColumn("cross_gap", cross)
    # Each day contributes (n_day - 1) zero gaps and, unless it is the first day, one
    # gap; both enter the weighted median as (gap, weight) pairs next to the day row.
    gap_w = F.col("n_day") - 1 + F.when(F.col("cross_gap").isNotNull(), 1).otherwise(0)
    pairs = F.array(
        F.struct(F.lit(0).cast("long").alias("g"), (F.col("n_day") - 1).cast("long").alias("w")),
        F.struct(F.coalesce(F.col("cross_gap"), F.lit(0)).cast("long").alias("g"),
                 F.when(F.col("cross_gap").isNotNull(), 1).otherwise(0).cast("long").alias("w")))
    day = day.select("*", gap_w.alias("gap_w"), F.posexplode(pairs).alias("pos", "e"))

    def once(c):
        """A day-level value, counted on the day's first exploded row only."""
        return F.when(F.col("pos") == 0, c)

    stats = day.groupBy(*KEY).agg(
        F.sum(once(F.col("n_day"))).alias("n"),
        F.sum(once(F.col("rev_day"))).alias("revenue"),
        F.sum(once(F.col("sq_day"))).alias("revenue_sq"),
        F.sum(once(F.col("items_day"))).alias("items"),
        F.min("day_first").alias("first_ts"),
        F.max("day_last").alias("last_ts"),
        F.max("max_day").alias("max_amount"),
        F.min("min_day").alias("min_amount"),
        F.sum(once(F.col("recent_n"))).alias("recent_n"),
        F.sum(once(F.col("recent_rev"))).alias("recent_rev"),
        F.sum(once(F.col("prev_n"))).alias("prev_n"),
        F.sum(once(F.col("prev_rev"))).alias("prev_rev"),
        F.count_distinct(F.trunc("day", "month")).alias("active_months"),
        F.sum(once(F.col("gap_w"))).alias("gap_n"),
        F.sum(once(F.coalesce(F.col("cross_gap"), F.lit(0)))).alias("gap_sum"),
        F.sum(once(F.coalesce(F.col("cross_gap") * F.col("cross_gap"), F.lit(0)))).cast("decimal(38,0)")
        .alias("gap_sumsq"),
        F.percentile(F.col("e.g"), F.lit(0.5), F.col("e.w")).alias("gap_median"),
    )
    n = F.col("n").cast("decimal(38,0)")
    # Population variance of checks: (n·Σx² − (Σx)²) / n², exact in decimal.
    var_num = n * F.col("revenue_sq") - F.col("revenue") * F.col("revenue")
    std_amount = F.sqrt(F.greatest(F.lit(0.0), var_num.cast("double"))) / F.col("n")
    return stats.withColumn("std_amount", std_amount)


def _core(orders: DataFrame, as_of) -> DataFrame:
    """Unrounded basic, RFM, cadence, lifecycle, value, churn and trend metrics."""
    return core_of_stats(_buyer_stats(orders, as_of), as_of)


def core_of_stats(s: DataFrame, as_of) -> DataFrame:
    t = as_of_literal(as_of)
    n = F.col("n")
    rev = F.col("revenue")
    recency = days_between(F.col("last_ts"), t)
    span_days = days_between(F.col("first_ts"), F.col("last_ts"))
    frequency = n / F.greatest(F.lit(1.0), span_days / F.lit(30.0))
    age = days_between(F.col("first_ts"), t)
    gap_n = F.coalesce(F.col("gap_n"), F.lit(0))
    avg_gap = F.when(gap_n > 0, F.col("gap_sum") / gap_n).otherwise(age.cast("double"))
    median_gap = F.when(gap_n > 0, F.col("gap_median")).otherwise(age.cast("double"))
    # Population variance from exact integer sums: (N·Σg² − (Σg)²) / N².
    var_num = (F.col("gap_sumsq") * gap_n - F.col("gap_sum").cast("decimal(38,0)")
               * F.col("gap_sum").cast("decimal(38,0)"))
    std_gap = F.when(gap_n > 1, F.sqrt(F.greatest(F.lit(0.0), var_num.cast("double"))) / gap_n
                     ).otherwise(F.lit(0.0))
    out = s.select(
        *KEY, "n", "revenue", "items", "first_ts", "last_ts", "max_amount", "min_amount",
        "std_amount", "active_months", "recent_n", "recent_rev", "prev_n", "prev_rev",
        recency.alias("recency"), frequency.alias("frequency"), age.alias("age"),
        avg_gap.alias("avg_gap"), median_gap.alias("median_gap"), std_gap.alias("std_gap"),
    )
    avg_check = F.col("revenue").cast("double") / F.col("n")
    regularity = F.when(F.col("avg_gap") > 0, F.lit(1.0) / (F.lit(1.0) + F.col("std_gap") / F.col("avg_gap"))
                        ).otherwise(F.lit(0.0))
    sleep_factor = F.when(F.col("avg_gap") > 0, F.col("recency") / F.col("avg_gap")
                          ).otherwise(F.col("recency") / F.lit(30.0))
    expected = F.timestamp_add("MICROSECOND", F.round(F.col("avg_gap") * F.lit(DAY_MICROS)).cast("long"),
                               F.col("last_ts"))
    out = out.select(
        "*",
        avg_check.alias("avg_check"),
        regularity.alias("regularity"),
        sleep_factor.alias("sleep_factor"),
        expected.alias("expected_ts"),
    )
    is_new = F.col("age") <= F.lit(L.NEW_CUSTOMER_DAYS)
    is_churned = F.col("sleep_factor") >= F.lit(L.CHURNED_THRESHOLD)
    is_sleeping = (F.col("sleep_factor") >= F.lit(L.SLEEPING_THRESHOLD)) & ~is_churned
    prob_alive = F.lit(1.0) - F.least(F.lit(1.0), F.col("sleep_factor") / F.lit(3.0))
    return out.select(
        "*",
        is_new.alias("is_new"), is_churned.alias("is_churned"), is_sleeping.alias("is_sleeping"),
        (~is_new & ~is_sleeping & ~is_churned).alias("is_active_buyer"),
        prob_alive.alias("prob_alive"),
    )


# ------------------------------------------------------------------ metric groups

def _basic_cols() -> list[Column]:
    n = F.col("n")
    return [
        n.alias("total_orders"),
        round_half(F.col("revenue"), 2).alias("total_revenue"),
        round_half(F.col("items"), 3).alias("total_items"),
        F.to_date("first_ts").alias("first_order_date"),
        F.to_date("last_ts").alias("last_order_date"),
        round_half(F.col("avg_check"), 2).alias("avg_check"),
        round_half(F.col("items").cast("double") / n, 2).alias("avg_items_per_order"),
        round_half(F.col("max_amount"), 2).alias("max_check"),
        round_half(F.col("min_amount"), 2).alias("min_check"),
        round_half(F.coalesce(F.col("std_amount"), F.lit(0.0)), 2).alias("std_check"),
        round_half(F.col("revenue").cast("double") * F.lit(L.MARGIN_PERCENT) / n, 2).alias("avg_margin"),
    ]


def _scores() -> tuple[Column, Column, Column]:
    r = band(F.col("recency"), L.RECENCY_BANDS, L.RECENCY_ELSE)
    f = band(F.col("frequency"), L.FREQUENCY_BANDS, L.FREQUENCY_ELSE)
    m = band(F.col("revenue"), L.MONETARY_BANDS, L.MONETARY_ELSE)
    return r, f, m


def rfm_segment(score: Column) -> Column:
    """Named segment of a three-digit RFM score: listed scores, then fallbacks."""
    r = floor_div(score.cast("long"), 100)
    f = floor_div(score.cast("long"), 10) % 10
    expr = None
    for name, listed in L.RFM_SEGMENT_SCORES:
        cond = score.isin(listed)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return (expr.when((r >= 4) & (f >= 3), F.lit(L.SEGMENT_LOYAL))
            .when(r >= 4, F.lit(L.SEGMENT_NEW))
            .when(r.isin(2, 3), F.lit(L.SEGMENT_DORMANT))
            .otherwise(F.lit(L.SEGMENT_LOST)))


def _rfm_cols() -> list[Column]:
    r, f, m = _scores()
    return [
        F.col("recency").cast("int").alias("recency"),
        round_half(F.col("frequency"), 4).alias("frequency"),
        round_half(F.col("revenue"), 2).alias("monetary"),
        r.cast("int").alias("r_score"), f.cast("int").alias("f_score"), m.cast("int").alias("m_score"),
        (r * 100 + f * 10 + m).cast("int").alias("rfm_score"),
    ]


def _cadence_cols(as_of) -> list[Column]:
    t = as_of_literal(as_of)
    return [
        F.col("age").cast("int").alias("customer_age_days"),
        floor_div(F.col("age"), 30).cast("int").alias("customer_age_months"),
        round_half(F.col("avg_gap"), 2).alias("avg_days_between"),
        round_half(F.col("median_gap"), 2).alias("median_days_between"),
        round_half(F.col("std_gap"), 2).alias("std_days_between"),
        F.to_date("expected_ts").alias("expected_next_order"),
        F.greatest(F.lit(0), days_between(F.col("expected_ts"), t)).cast("int").alias("days_overdue"),
        round_half(F.col("regularity"), 4).alias("purchase_regularity"),
        F.col("active_months").cast("int").alias("active_months"),
        round_half(F.col("active_months") / F.greatest(F.lit(1), floor_div(F.col("age"), 30)), 4)
        .alias("activity_rate"),
    ]


def _lifecycle_cols() -> list[Column]:
    stage = (F.when(F.col("is_new"), F.lit(L.STAGE_NEW))
             .when(F.col("is_sleeping"), F.lit(L.STAGE_SLEEPING))
             .when(F.col("is_churned"), F.lit(L.STAGE_CHURNED))
             .otherwise(F.lit(L.STAGE_ACTIVE)))
    sleep_days = F.when(F.col("recency") > F.col("avg_gap"),
                        (F.col("recency") - F.col("avg_gap")).cast("long")).otherwise(F.lit(0))
    return [
        round_half(F.col("sleep_factor"), 4).alias("sleep_factor"),
        F.col("is_new"), F.col("is_active_buyer").alias("is_active"), F.col("is_sleeping"),
        F.col("is_churned"),
        stage.alias("lifecycle_stage"),
        sleep_days.cast("int").alias("sleep_days"),
        F.date_format("first_ts", "yyyy-MM").alias("cohort"),
    ]


def _value_cols() -> list[Column]:
    clv_pred = F.col("avg_check") * F.col("frequency") * F.lit(12.0) * F.col("prob_alive")
    churn = F.lit(1.0) - F.col("prob_alive")
    orders30 = F.col("frequency") * F.col("prob_alive")
    return [
        round_half(F.col("revenue"), 2).alias("clv_historical"),
        round_half(clv_pred, 2).alias("clv_predicted"),
        band(clv_pred, L.CLV_BANDS, L.CLV_ELSE, op="ge").alias("clv_segment"),
        round_half(F.col("prob_alive"), 4).alias("prob_alive"),
        round_half(churn, 4).alias("churn_probability"),
        band(churn, L.CHURN_BANDS, L.CHURN_ELSE, op="ge").alias("churn_risk_segment"),
        round_half(orders30, 4).alias("predicted_orders_30d"),
        round_half(orders30 * 3, 4).alias("predicted_orders_90d"),
        round_half(orders30 * F.col("avg_check"), 2).alias("predicted_revenue_30d"),
    ]


def _trend(recent: Column, prev: Column) -> Column:
    return F.when(prev == 0, F.when(recent > 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        (recent - prev).cast("double") / prev.cast("double"))


def _trend_cols() -> list[Column]:
    rr = F.coalesce(F.col("recent_rev"), F.lit(0))
    pr = F.coalesce(F.col("prev_rev"), F.lit(0))
    rc = F.when(F.col("recent_n") > 0, rr.cast("double") / F.col("recent_n")).otherwise(F.lit(0.0))
    pc = F.when(F.col("prev_n") > 0, pr.cast("double") / F.col("prev_n")).otherwise(F.lit(0.0))
    return [
        round_half(_trend(rr, pr), 4).alias("revenue_trend"),
        round_half(_trend(rc, pc), 4).alias("check_trend"),
        round_half(_trend(F.col("recent_n"), F.col("prev_n")), 4).alias("frequency_trend"),
    ]


def _tenant_revenue_stats(buyers: DataFrame, approx_quantiles: bool = False) -> DataFrame:
    """Per tenant: buyers' revenue p50 and p80 (``q``) and their total; one row per tenant."""
    total = buyers.groupBy("tenant_id").agg(F.sum("revenue").alias("tenant_revenue"))
    if approx_quantiles:
        q = buyers.groupBy("tenant_id").agg(
            F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.8], 100000).alias("q"))
    else:
        q = exact_percentiles(buyers, ["tenant_id"], "revenue", [0.5, 0.8])
    return total.join(q, "tenant_id", "left")


def _abc_cols(core: DataFrame, approx_quantiles: bool = False) -> DataFrame:
    """Join each buyer with its tenant's revenue quantiles and total (one row per tenant)."""
    rev = F.col("revenue").cast("double")
    c = core.join(F.broadcast(_tenant_revenue_stats(core, approx_quantiles)), "tenant_id")
    p50 = F.col("q")[0]
    p80 = F.col("q")[1]
    abc = F.when(rev >= p80, F.lit("A")).when(rev >= p50, F.lit("B")).otherwise(F.lit("C"))
    xyz = band(F.col("regularity"), L.XYZ_BANDS, L.XYZ_ELSE, op="ge")
    share = F.when(F.col("tenant_revenue") > 0, rev / F.col("tenant_revenue").cast("double")
                   ).otherwise(F.lit(0.0))
    return c.select("*", abc.alias("abc_segment"), xyz.alias("xyz_segment"),
                    F.concat(abc, xyz).alias("abc_xyz_segment"),
                    round_half(share, 4).alias("profit_contribution"),
                    round_half(share * 100, 2).alias("cumulative_percentile"))


# ----------------------------------------------------------- public operators

def _core_from(receipts: DataFrame, lines: DataFrame | None, as_of) -> DataFrame:
    if lines is None:
        orders = (receipts.filter(F.col("customer_id").isNotNull())
                  .select("tenant_id", "customer_id", "transaction_date",
                          F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
                          F.lit(0).cast("decimal(38,3)").alias("items_count")))
    else:
        orders = customer_orders(receipts, lines)
    return _core(orders, as_of)


def customer_basic_metrics(receipts, lines, as_of=DEFAULT_AS_OF) -> DataFrame:
    core = _core_from(receipts, lines, as_of)
    return core.select(*KEY, *_basic_cols())


def customer_rfm_scores(receipts, as_of=DEFAULT_AS_OF) -> DataFrame:
    core = _core_from(receipts, None, as_of)
    return core.select(*KEY, *_rfm_cols())


def customer_rfm_segments(receipts, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = customer_rfm_scores(receipts, as_of)
    return s.select(*KEY, "rfm_score", rfm_segment(F.col("rfm_score")).alias("rfm_segment"))


def customer_cadence(receipts, as_of=DEFAULT_AS_OF) -> DataFrame:
    core = _core_from(receipts, None, as_of)
    return core.select(*KEY, *_cadence_cols(as_of))


def customer_lifecycle(receipts, as_of=DEFAULT_AS_OF) -> DataFrame:
    core = _core_from(receipts, None, as_of)
    return core.select(*KEY, *_lifecycle_cols())


def customer_value_churn(receipts, as_of=DEFAULT_AS_OF) -> DataFrame:
    core = _core_from(receipts, None, as_of)
    return core.select(*KEY, *_value_cols())


def customer_abc_xyz(receipts, as_of=DEFAULT_AS_OF, approx_quantiles=False) -> DataFrame:
    core = _materialize(_core_from(receipts, None, as_of))
    return _abc_cols(core, approx_quantiles).select(
        *KEY, "abc_segment", "xyz_segment", "abc_xyz_segment", "profit_contribution",
        "cumulative_percentile")


def customer_trends(receipts, as_of=DEFAULT_AS_OF) -> DataFrame:
    core = _core_from(receipts, None, as_of)
    return core.select(*KEY, *_trend_cols())


def _preference_parts(receipts, lines, products) -> tuple[DataFrame, DataFrame]:
    """Favourite product and product count, and favourite category and category
    count, per buyer with joined lines.

    Units are summed per (tenant, customer, product) before products are joined,
    so the hot carrier-bag product reaches the join as one row per buyer.
    """
    r = (receipts.filter(F.col("customer_id").isNotNull())
         .select("tenant_id", F.col("id").alias("rid"), "customer_id"))
    units = (lines.join(r, (lines.tenant_id == r.tenant_id) & (lines.transaction_id == r.rid))
             .groupBy(lines.tenant_id, "customer_id", "product_id")
             .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("units")))
    return favourites(units, products)


def favourites(units: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``_preference_parts``, from the units of each buyer and product."""
    p = products.select("tenant_id", F.col("id").alias("product_id"), "name", "category")
    up = units.join(p, ["tenant_id", "product_id"])
    sku = up.groupBy(*KEY).agg(
        F.min_by("name", F.struct(-F.col("units"), F.col("product_id"))).alias("favorite_sku"),
        F.count(F.lit(1)).alias("sku_diversity"))
    cat = (up.filter(F.col("category").isNotNull() & (F.col("category") != ""))
           .groupBy(*KEY, "category").agg(F.sum("units").alias("units"))
           .groupBy(*KEY).agg(
               F.min_by("category", F.struct(-F.col("units"), F.col("category"))).alias("favorite_category"),
               F.count(F.lit(1)).alias("category_diversity")))
    return sku, cat


def _with_preferences(buyers: DataFrame, sku: DataFrame, cat: DataFrame) -> DataFrame:
    out = buyers.join(sku, KEY, "left").join(cat, KEY, "left")
    cd = F.coalesce(F.col("category_diversity"), F.lit(0))
    return out.withColumns({
        "sku_diversity": F.coalesce(F.col("sku_diversity"), F.lit(0)).cast("int"),
        "category_diversity": cd.cast("int"),
        "cross_sell_potential": F.least(F.lit(1.0), cd / F.lit(5.0)),
    })


def customer_preferences(receipts, lines, products) -> DataFrame:
    """Favourite product and category by units, diversity and cross-sell potential."""
    sku, cat = _preference_parts(receipts, lines, products)
    buyers = receipts.filter(F.col("customer_id").isNotNull()).select(*KEY).distinct()
    return _with_preferences(buyers, sku, cat).select(
        *KEY, "favorite_sku", "favorite_category", "sku_diversity", "category_diversity", "cross_sell_potential")


METRIC_COLUMNS = [
    "total_orders", "total_revenue", "total_items", "first_order_date", "last_order_date",
    "avg_check", "avg_items_per_order", "max_check", "min_check", "std_check", "avg_margin",
    "recency", "frequency", "monetary", "rfm_score", "rfm_segment",
    "customer_age_days", "customer_age_months", "avg_days_between", "median_days_between",
    "std_days_between", "expected_next_order", "days_overdue", "purchase_regularity",
    "active_months", "activity_rate",
    "lifecycle_stage", "sleep_days", "sleep_factor", "is_new", "is_active", "is_sleeping",
    "is_churned", "cohort",
    "clv_historical", "clv_predicted", "clv_segment", "abc_segment", "xyz_segment",
    "abc_xyz_segment", "profit_contribution", "cumulative_percentile",
    "revenue_trend", "check_trend", "frequency_trend",
    "prob_alive", "churn_probability", "churn_risk_segment", "predicted_orders_30d",
    "predicted_orders_90d", "predicted_revenue_30d",
    "favorite_sku", "favorite_category", "sku_diversity", "category_diversity",
    "cross_sell_potential",
]


def customer_metrics(receipts, lines, products, as_of=DEFAULT_AS_OF, calculated_at=None,
                     approx_quantiles=False, materialize: bool = True) -> DataFrame:
    """The 56-metric feature table, one row per buyer, stamped with calculated_at.

    With ``materialize`` the per-buyer aggregate is checkpointed once, because the
    tenant quantiles and the final projection both read it.
    """
    core = _core_from(receipts, lines, as_of)
    if materialize:
        core = _materialize(core)
    return metric_table(core, _preference_parts(receipts, lines, products), as_of, calculated_at, approx_quantiles)


def metric_table(core: DataFrame, preferences: tuple[DataFrame, DataFrame], as_of, calculated_at=None, approx_quantiles=False) -> DataFrame:
    """All metrics from the unrounded ones and the favourites of each buyer."""
    core = _abc_cols(core, approx_quantiles)
    rfm = _rfm_cols()
    wide = core.select(
        *KEY, *_basic_cols(), *rfm, *_cadence_cols(as_of),
        *_lifecycle_cols(), *_value_cols(), *_trend_cols(),
        "abc_segment", "xyz_segment", "abc_xyz_segment", "profit_contribution",
        "cumulative_percentile")
    wide = wide.withColumn("rfm_segment", rfm_segment(F.col("rfm_score")))
    out = _with_preferences(wide, *preferences)
    stamp = (F.current_timestamp().cast("timestamp_ntz") if calculated_at is None
             else as_of_literal(calculated_at))
    return out.select(*KEY, *METRIC_COLUMNS, stamp.alias("calculated_at"))


def stored_metrics(receipts, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The subset of stored metrics that dashboards read, from receipts alone."""
    core = _abc_cols(_materialize(_core_from(receipts, None, as_of)))
    return core.select(
        *KEY, F.col("n").alias("total_orders"),
        round_half(F.col("revenue"), 2).alias("total_revenue"),
        round_half(F.col("avg_check"), 2).alias("avg_check"),
        rfm_segment(_rfm_cols()[-1]).alias("rfm_segment"),
        *_lifecycle_cols(), "abc_segment")


def rfm_segment_summary(receipts, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buyers and exact revenue per (tenant, RFM segment)."""
    core = _core_from(receipts, None, as_of)
    seg = core.select(*KEY, "revenue", rfm_segment(_rfm_cols()[-1]).alias("rfm_segment"))
    return (seg.groupBy("tenant_id", "rfm_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("revenue").cast("decimal(38,2)").alias("total_revenue")))


def rfm_segment_migration(receipts: DataFrame, first: str = "2021-04-01", last: str = "2025-01-01") -> DataFrame:
    """How buyers move between RFM segments from one quarter's first day to the next, and what they spent in between.

    Receipts are reduced to one row per buyer and quarter; each such row counts at every later date, so
    the work is bounded by buyers times quarters. Buyers without a receipt before the earlier date come from no segment.
    """
    before = F.add_months(F.lit(first).cast("date"), -3)
    # the first date at which a receipt counts
    counts_from = F.greatest(before, F.add_months(F.trunc("transaction_date", "quarter"), 3))
    quarters = (receipts.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") < as_of_literal(last)))
                .groupBy(*KEY, counts_from.alias("counts_from")).agg(
                    F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
                    F.min("transaction_date").alias("first_ts"), F.max("transaction_date").alias("last_ts")))
    dates = F.sequence("counts_from", F.lit(last).cast("date"), F.expr("INTERVAL 3 MONTH"))
    state = (quarters.repartition(*KEY).withColumn("as_of", F.explode(dates)).groupBy(*KEY, "as_of").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("revenue"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum(F.when(F.col("counts_from") == F.col("as_of"), F.col("amount"))).alias("spent")))
    months = days_between(F.col("first_ts"), F.col("last_ts")) / F.lit(30.0)
    state = state.select(*KEY, "as_of", "revenue", "spent", (F.col("n") / F.greatest(F.lit(1.0), months)).alias("frequency"),
                         days_between(F.col("last_ts"), F.col("as_of").cast("timestamp_ntz")).alias("recency"))
    named = state.select(*KEY, "as_of", "spent", rfm_segment(_rfm_cols()[-1]).alias("to_segment"))
    moved = named.withColumn("from_segment", F.lag("to_segment").over(Window.partitionBy(*KEY).orderBy("as_of")))
    return (moved.where(F.col("as_of") > before).groupBy("tenant_id", "as_of", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def monthly_lifecycle_snapshots(receipts: DataFrame, first: str = "2021-02-01", last: str = "2025-01-01") -> DataFrame:
    """Back-test: lifecycle stage counts per tenant at the start of every month.

    For an as_of at a month start, a buyer's state depends on prefix aggregates of
    the receipts before it: count, first and last time, revenue and the sum and
    number of gaps. These are built once per (buyer, active month) from the
    per-day reduction, accumulated over the buyer's months (a window bounded by
    the calendar), and each month's state is carried to the snapshots up to the
    buyer's next active month. The work is one row per buyer and snapshot after
    the first purchase, never one pass over all receipts per snapshot.
    """
    orders = (receipts.filter(F.col("customer_id").isNotNull())
              .select("tenant_id", "customer_id", "transaction_date",
                      F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount")))
    day = (orders.groupBy(*KEY, F.to_date("transaction_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_day"), F.min("transaction_date").alias("day_first"),
                F.max("transaction_date").alias("day_last"), F.sum("amount").alias("rev_day")))
    wd = Window.partitionBy(*KEY).orderBy("day")
    day = day.withColumn("prev_last", F.lag("day_last").over(wd))
    cross = F.when(F.col("prev_last").isNotNull(), days_between(F.col("prev_last"), F.col("day_first")))
    month = (day.groupBy(*KEY, F.trunc("day", "month").alias("month")).agg(
        F.sum("n_day").alias("n_m"), F.min("day_first").alias("first_m"), F.max("day_last").alias("last_m"),
        F.sum("rev_day").alias("rev_m"), F.sum(F.coalesce(cross, F.lit(0))).alias("gap_sum_m"),
        F.sum(F.col("n_day") - 1 + F.when(cross.isNotNull(), 1).otherwise(0)).alias("gap_n_m")))
    wm = Window.partitionBy(*KEY).orderBy("month")
    run = Window.partitionBy(*KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_snap = F.to_date(F.lit(last))
    state = month.select(
        *KEY, "month", "last_m",
        F.min("first_m").over(run).alias("first_ts"),
        F.sum("rev_m").over(run).alias("revenue"),
        F.sum("gap_sum_m").over(run).alias("gap_sum"),
        F.sum("gap_n_m").over(run).alias("gap_n"),
        F.coalesce(F.lead("month").over(wm), F.add_months(last_snap, 1)).alias("next_month"))
    # Snapshots covered by this state: the month after it up to the next active month.
    start = F.greatest(F.add_months(F.col("month"), 1), F.to_date(F.lit(first)))
    stop = F.least(F.col("next_month"), last_snap)
    snaps = state.filter(start <= stop).select(
        "*", F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    as_of_ts = F.col("as_of").cast("timestamp_ntz")
    age = days_between(F.col("first_ts"), as_of_ts)
    recency = days_between(F.col("last_m"), as_of_ts)
    avg_gap = F.when(F.col("gap_n") > 0, F.col("gap_sum") / F.col("gap_n")).otherwise(age.cast("double"))
    factor = F.when(avg_gap > 0, recency / avg_gap).otherwise(recency / F.lit(30.0))
    stage = (F.when(age <= L.NEW_CUSTOMER_DAYS, F.lit(L.STAGE_NEW))
             .when((factor >= L.SLEEPING_THRESHOLD) & (factor < L.CHURNED_THRESHOLD), F.lit(L.STAGE_SLEEPING))
             .when(factor >= L.CHURNED_THRESHOLD, F.lit(L.STAGE_CHURNED))
             .otherwise(F.lit(L.STAGE_ACTIVE)))
    return (snaps.groupBy("tenant_id", "as_of", stage.alias("lifecycle_stage"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
