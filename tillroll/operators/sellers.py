"""Sales per store and per employee. Anonymous receipts count, so the rows add up to the tenant's totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import round_half


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")


def _mean(value: Column) -> Column:
    """The unrounded mean; the mean of decimals would be cut to a few places."""
    return F.coalesce(F.sum(value).cast("double") / F.nullif(F.count(value), F.lit(0)), F.lit(0.0))


def _named(report: DataFrame, names: DataFrame, key: str, name: str) -> DataFrame:
    names = names.select("tenant_id", F.col("id").alias(key), F.col("name").alias(name))
    measures = [c for c in report.columns if c not in ("tenant_id", key)]
    return report.join(names, ["tenant_id", key], "left").select("tenant_id", key, name, *measures)


def store_sales(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Receipts, buyers, revenue, average check and average duration of each store.

    Receipts without a store form a row of their own. Buyers are counted from one row per store and buyer.
    """
    timed = F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))
    per_buyer = receipts.groupBy("tenant_id", "store_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.count("amount").alias("n_amount"),
        F.sum(timed).alias("seconds"), F.count(timed).alias("n_timed"))

    def mean(total: str, n: str) -> Column:
        return F.coalesce(F.sum(total).cast("double") / F.nullif(F.sum(n), F.lit(0)), F.lit(0.0))

    report = per_buyer.groupBy("tenant_id", "store_id").agg(
        F.sum("n").alias("transactions"), F.count("customer_id").alias("customers"), _total(F.col("amount")).alias("revenue"),
        mean("amount", "n_amount").alias("avg_check"), mean("seconds", "n_timed").alias("avg_duration_seconds"))
    return _named(report, stores, "store_id", "store_name")


def employee_sales(receipts: DataFrame, employees: DataFrame) -> DataFrame:
    """Receipts, revenue, average check and share of discounts of each employee."""
    gross, net = F.col("amount_before_discount"), F.col("amount")
    discounted = F.count_if(net < gross)
    before = F.sum(gross).cast("double")
    given = F.coalesce(F.sum(gross - net), F.lit(0)).cast("double")
    report = receipts.groupBy("tenant_id", "employee_id").agg(
        F.count(F.lit(1)).alias("transactions"), _total(net).alias("revenue"), _mean(net).alias("avg_check"),
        discounted.alias("discounted_transactions"),
        round_half(100 * discounted / F.count(F.lit(1)), 2).alias("discount_rate"),
        round_half(100 * given / F.coalesce(F.nullif(before, F.lit(0.0)), F.lit(1.0)), 2).alias("discount_to_revenue_ratio"))
    return _named(report, employees, "employee_id", "employee_name")
