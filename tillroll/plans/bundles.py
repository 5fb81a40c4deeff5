"""Report bundles and the product report snapshot.

A bundle computes a named group of reports over shared bases, each saved once: lines
reduced to receipt × product and joined to receipts and products serve the product
reports; receipts summed per buyer and hour serve the time, cohort and most discount reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import as_of_literal
from tillroll.operators import customers as C
from tillroll.operators import dashboard as S
from tillroll.operators import discounts as D
from tillroll.operators import periods as T
from tillroll.operators import products as P
from tillroll.operators.hourly import hourly_sales
from tillroll.session import new_shared_folder, saved
from tillroll.sources import keyed

BUNDLES = ("product", "discount", "time", "cohort")
#: Lines whose sales share a bucket of the saved base, about.
BUCKET_LINES = 500_000


def saved_sales(lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """The base of the product reports, stored by receipt: reports on baskets read it without moving rows."""
    folder, keys = new_shared_folder(lines.sparkSession, "sales-base"), ["tenant_id", "transaction_id"]
    buckets = keyed.buckets_for(lines.count(), BUCKET_LINES)
    keyed.write_keyed(P.sales_base(lines, receipts, products), folder, keys, buckets)
    return keyed.read_keyed(lines.sparkSession, folder, keys, buckets)


def report_bundle(name: str, receipts: DataFrame, lines: DataFrame, products: DataFrame,
                  as_of="2025-01-01", base: DataFrame | None = None, hourly: DataFrame | None = None) -> dict[str, DataFrame]:
    """The reports of one bundle as lazy DataFrames, from saved bases where they are given."""
    sales = receipts if hourly is None else hourly
    if name == "product":
        b = base if base is not None else P.sales_base(lines, receipts, products)
        return {
            "category_stats": P.category_stats(lines, receipts, products, base=b),
            "top_products": P.top_products(lines, receipts, products, base=b),
            "category_trends": P.category_trends(lines, receipts, products, as_of=as_of, base=b),
            "basket_summary": P.basket_summary(lines, receipts, products, base=b),
            "basket_size_distribution": P.basket_size_distribution(lines, receipts),
            "product_abc": P.product_abc(lines, products),
            "product_abc_summary": P.product_abc_summary(lines, products),
            "category_cross_sell": P.category_cross_sell(lines, receipts, products, base=b),
            "category_penetration": P.category_penetration(lines, receipts, products, base=b),
            "new_products": P.new_products(lines, receipts, products, as_of=as_of, base=b),
            "price_segments": P.price_segments(lines, products),
            "product_velocity": P.product_velocity(lines, receipts, products, base=b),
        }
    if name == "discount":
        return {
            "discount_overview": D.discount_overview(sales),
            "discount_by_category": D.discount_by_category(lines, products),
            "discount_by_rfm_segment": D.discount_by_rfm_segment(receipts, as_of),
            "discount_brackets": D.discount_brackets(sales),
            "discount_trends": D.discount_trends(sales, as_of),
            "discount_effectiveness": D.discount_effectiveness(receipts, lines),
            "discount_behavior": D.discount_behavior(sales),
            "discount_by_product": D.discount_by_product(lines, products),
            "discount_margin_impact": D.discount_margin_impact(sales),
            "discount_cannibalization": D.discount_cannibalization(receipts),
        }
    if name == "time":
        return {
            "sales_by_weekday": T.sales_by_weekday(sales),
            "sales_by_hour": T.sales_by_hour(sales),
            "monthly_trends": T.monthly_trends(sales, as_of),
            "weekly_trends": T.weekly_trends(sales, as_of),
            "seasonality": T.seasonality(sales),
            "seasonality_summary": T.seasonality_summary(sales),
            "year_over_year": T.year_over_year(sales),
            "peak_days": T.peak_days(sales, as_of),
            "peak_hours": T.peak_hours(sales),
        }
    if name == "cohort":
        return {
            "cohort_retention": T.cohort_retention(sales, as_of),
            "cohort_revenue": T.cohort_revenue(sales, as_of),
        }
    raise ValueError(f"unknown bundle {name!r}; expected one of {BUNDLES}")


def report_bundles(receipts, lines, products, as_of="2025-01-01", names=BUNDLES) -> dict[str, dict[str, DataFrame]]:
    """Several bundles over the same saved bases. ``as_of`` is a date or a full hour."""
    base = saved_sales(lines, receipts, products) if "product" in names else None
    hourly = saved(hourly_sales(receipts), "hourly-sales") if set(names) - {"product"} else None
    return {n: report_bundle(n, receipts, lines, products, as_of, base, hourly) for n in names}


def bundle_row_counts(bundles: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """One row per (bundle, report, tenant) with the report's row count."""
    parts = [df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(b).alias("bundle"), F.lit(r).alias("report"), "tenant_id", "rows")
             for b, reports in bundles.items() for r, df in reports.items()]
    return reduce(DataFrame.unionByName, parts)


def bundle_documents(bundles: dict[str, dict[str, DataFrame]], calculated_at=None) -> DataFrame:
    """All reports of several bundles as documents: one row per bundle, report and tenant."""
    return reduce(DataFrame.unionByName, [
        report_documents(reports, calculated_at).withColumn("bundle", F.lit(name)) for name, reports in bundles.items()])


def report_documents(reports: dict[str, DataFrame], calculated_at=None) -> DataFrame:
    """One JSON document per (tenant, report): the report's rows as a JSON array.

    Every report here is bounded per tenant (top-k, categories, bands, months),
    so a tenant's document is small."""
    stamp = (F.current_timestamp().cast("timestamp_ntz") if calculated_at is None
             else as_of_literal(calculated_at))
    parts = []
    for name, df in reports.items():
        cols = [c for c in df.columns if c != "tenant_id"]
        order = ["rank"] if "rank" in cols else cols
        doc = (df.groupBy("tenant_id")
               .agg(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                        *[F.col(c) for c in cols if c not in order]))).alias("rows"))
               .select("tenant_id", F.lit(name).alias("metric_name"), F.to_json("rows").alias("document")))
        parts.append(doc)
    return reduce(DataFrame.unionByName, parts).withColumn("calculated_at", stamp)


def product_report_snapshot(receipts, lines, products, previous: DataFrame | None = None,
                            as_of="2025-01-01", calculated_at=None, documents: DataFrame | None = None) -> DataFrame:
    """Upsert the product bundle's documents by (tenant_id, metric_name).

    ``documents`` are those of ``bundle_documents`` for the same tables and day, where they have been calculated already.
    """
    keep = ["category_stats", "top_products", "category_trends", "basket_summary", "basket_size_distribution",
            "product_abc", "product_abc_summary", "category_cross_sell"]
    if documents is None:
        b = report_bundle("product", receipts, lines, products, as_of, saved_sales(lines, receipts, products))
        docs = report_documents({k: b[k] for k in keep}, calculated_at)
    else:
        docs = documents.where((F.col("bundle") == "product") & F.col("metric_name").isin(keep)).drop("bundle")
    if previous is None:
        return docs
    stale = previous.join(docs.select("tenant_id", "metric_name"), ["tenant_id", "metric_name"], "left_anti")
    return stale.select(*docs.columns).unionByName(docs)
