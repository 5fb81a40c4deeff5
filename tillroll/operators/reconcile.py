"""Reports that compare figures the shops export twice: receipt totals with their lines, bonus balances with movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import month_start


def _total(value: Column, places: int = 2) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(f"decimal(38,{places})")


def receipt_line_reconciliation(receipts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Why revenue from receipts differs from revenue from lines, per tenant and month.

    receipt_revenue = no_line_revenue + adjustment + line_revenue in every month; lines without a receipt
    stand in a row without a month. NULL amounts, quantities and prices count as 0.
    """
    known = products.select("tenant_id", F.col("id").alias("product_id"), F.lit(True).alias("known"))
    value = F.coalesce(F.col("quantity") * F.col("price"), F.lit(0))
    per_receipt = (lines.select("tenant_id", "transaction_id", "product_id", value.alias("value"))
                   .join(known, ["tenant_id", "product_id"], "left")
                   .groupBy("tenant_id", "transaction_id").agg(
                       _total(F.col("value"), 5).alias("value"),
                       _total(F.when(F.col("known").isNull(), F.col("value")), 5).alias("unknown")))
    totals = receipts.select("tenant_id", F.col("id").alias("transaction_id"), month_start(F.col("transaction_date")).alias("month"),
                             F.coalesce("amount", F.lit(0)).alias("amount"))
    amount, lined = F.col("amount"), F.col("value").isNotNull()
    return (totals.join(per_receipt, ["tenant_id", "transaction_id"], "full").groupBy("tenant_id", "month").agg(
        F.count("amount").alias("transactions"), _total(amount).alias("receipt_revenue"),
        _total(F.when(~lined, amount)).alias("no_line_revenue"), _total(amount - F.col("value"), 5).alias("adjustment"),
        _total(F.col("value"), 5).alias("line_revenue"), _total(F.col("unknown"), 5).alias("unknown_product_revenue")))


def bonus_balance_reconciliation(movements: DataFrame, balances: DataFrame) -> DataFrame:
    """Each customer's exported bonus balance against accruals less redemptions.

    Redemptions are exported with either sign. Repeated movements count each time, so that a double load shows.
    """
    kind, amount = F.col("movement_type"), F.col("amount")
    ledger = movements.groupBy("tenant_id", "customer_id").agg(
        F.count(F.lit(1)).alias("movements"), _total(F.when(kind == "accrual", amount)).alias("accrued"),
        _total(F.when(kind == "redemption", F.abs(amount))).alias("redeemed"))
    sums = [F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("accrued", "redeemed")]
    both = ledger.join(balances.select("tenant_id", "customer_id", "balance"), ["tenant_id", "customer_id"], "full").select(
        "tenant_id", "customer_id", F.coalesce("movements", F.lit(0)).cast("long").alias("movements"), *sums, "balance")
    both = both.withColumn("ledger_balance", (F.col("accrued") - F.col("redeemed")).cast("decimal(38,2)"))
    drift = (F.col("balance") - F.col("ledger_balance")).cast("decimal(38,2)")
    return both.select("tenant_id", "customer_id", "movements", "accrued", "redeemed", "ledger_balance", "balance",
                       drift.alias("drift"), (drift != 0).alias("drifts"))
