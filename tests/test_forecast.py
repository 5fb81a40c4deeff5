import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators.forecast import daily_revenue_forecast
from tillroll.plans import jobs
from tillroll.sources.warehouse import Warehouse


def test_beats_the_last_four_weeks(spark, data_dir):
    """Against the mean of the same weekday in the four weeks before the back-test."""
    folder = f"{data_dir}/sf0.1"
    rows = jobs.daily_revenue_forecast(spark, folder).collect()
    tests = [r for r in rows if r.kind == "test"]
    assert len(rows) == 2 * len(tests) and all(r.forecast >= 0 for r in rows)
    daily = {(r.tenant_id, r.date): float(r.revenue or 0) for r in Warehouse(spark, folder).receipts.groupBy(
        "tenant_id", F.to_date("transaction_date").alias("date")).agg(F.sum("amount").alias("revenue")).collect()}
    start = min(r.date for r in tests)

    def plain(r):
        same = start - dt.timedelta(days=(start - r.date).days % 7 or 7)
        return sum(daily.get((r.tenant_id, same - dt.timedelta(days=7 * k)), 0) for k in range(4)) / 4

    assert all(plain(r) is not None and float(r.actual) == daily.get((r.tenant_id, r.date), 0) for r in tests)
    assert sum(abs(r.forecast - float(r.actual)) for r in tests) <= 0.85 * sum(abs(plain(r) - float(r.actual)) for r in tests)


def test_later_receipts_change_nothing(spark):
    day = dt.datetime(2024, 1, 1, 12)
    rows = [("t", day + dt.timedelta(days=i), 70.0 if i % 7 == 0 else 7.0) for i in range(338)]
    later = [("t", dt.datetime(2024, 12, 10), 9999.0), ("late", dt.datetime(2024, 12, 20), 5.0), ("t", dt.datetime(2025, 1, 5), 1.0)]

    def run(data):
        receipts = spark.createDataFrame(data, "tenant_id string, transaction_date timestamp_ntz, amount double")
        found = daily_revenue_forecast(receipts.withColumn("amount", F.col("amount").cast("decimal(18,2)"))).where("kind = 'test'")
        return {r.date: r.forecast for r in found.collect()}

    assert run(rows) == run(rows + later) and len(run(rows)) == 28
    assert run(rows)[dt.date(2024, 12, 9)] > 5 * run(rows)[dt.date(2024, 12, 10)]
