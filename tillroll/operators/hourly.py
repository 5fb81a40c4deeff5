"""Receipts summed per buyer and hour, the common ground of the time, cohort and receipt-level discount reports.

The reports take receipts as they are, or the table that ``hourly_sales`` makes of them. A run that needs many reports
saves that table once: receipts, with all their columns, are then read a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import is_discounted, receipt_pct

_KEYS = ["tenant_id", "customer_id", "transaction_date", "discount_pct"]
_SUMS = ["n_receipts", "n_discounted", "n_amounts", "amount", "amount_before_discount", "discount_given", "pct_sum"]


def sales(receipts: DataFrame) -> DataFrame:
    """The measures that reports add up: one row per receipt, or ``receipts`` itself if it is an hourly table."""
    if set(_KEYS + _SUMS) <= set(receipts.columns):
        return receipts
    amount, before = F.col("amount"), F.col("amount_before_discount")
    pct = receipt_pct(amount, before)
    return receipts.select(
        "tenant_id", "customer_id", "transaction_date", pct.alias("discount_pct"), F.lit(1).cast("long").alias("n_receipts"),
        is_discounted(amount, before).cast("long").alias("n_discounted"), amount.isNotNull().cast("long").alias("n_amounts"),
        "amount", "amount_before_discount", (before - amount).alias("discount_given"), pct.alias("pct_sum"))


def hourly_sales(receipts: DataFrame) -> DataFrame:
    """One row per tenant, buyer, hour and discount percentage; anonymous receipts share the row without a buyer.

    ``transaction_date`` is the start of the hour, so reports on this table take an ``as_of`` on a full hour.
    """
    at = F.col("transaction_date")
    hour = F.timestamp_add("HOUR", F.hour(at), F.to_date(at).cast("timestamp_ntz"))
    return sales(receipts).withColumn("transaction_date", hour).groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])


def mean_check() -> Column:
    """The mean receipt amount of a group, as a double; NULL without amounts."""
    return F.sum("amount").cast("double") / F.nullif(F.sum("n_amounts"), F.lit(0))


def mean_pct() -> Column:
    """The mean discount percentage of a group's receipts, as a double; NULL without any."""
    known = F.sum(F.when(F.col("discount_pct").isNotNull(), F.col("n_receipts")))
    return F.sum("pct_sum").cast("double") / known
