"""Reports from receipts summed per buyer and hour equal those from the receipts themselves."""

import datetime as dt

import pytest

from tests.compare import compare
from tillroll.operators.hourly import hourly_sales
from tillroll.plans import bundles
from tillroll.session import saved
from tillroll.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundles_are_equal(spark, data_dir, folder):
    w = Warehouse(spark, f"{data_dir}/{folder}")
    hourly = saved(hourly_sales(w.receipts), "hourly-sales")
    for bundle in ("time", "cohort", "discount"):
        plain = bundles.report_bundle(bundle, w.receipts, w.receipt_lines, w.products)
        summed = bundles.report_bundle(bundle, w.receipts, w.receipt_lines, w.products, hourly=hourly)
        for name, report in plain.items():
            assert report.schema == summed[name].schema, name
            assert compare(summed[name].toPandas(), report.toPandas()) == [], name


def test_hours_keep_every_receipt(spark):
    at = dt.datetime(2024, 3, 31, 2, 59, 59)  # an hour that clocks skip in some time zones
    rows = [("t", "a", at, 90, 100), ("t", "a", at.replace(minute=0), 180, 200), ("t", None, at, None, 10), ("t", None, None, 5, None)]
    receipts = spark.createDataFrame(rows, "tenant_id string, customer_id string, transaction_date timestamp_ntz, amount int, amount_before_discount int")
    receipts = receipts.selectExpr("tenant_id", "customer_id", "transaction_date", "cast(amount as decimal(18,2)) amount",
                                   "cast(amount_before_discount as decimal(18,2)) amount_before_discount", "'x' as n_receipts")
    found = {(r.customer_id, r.transaction_date): (r.n_receipts, r.n_amounts, r.discount_given) for r in hourly_sales(receipts).collect()}
    hour = at.replace(minute=0, second=0)
    assert found == {("a", hour): (2, 2, 30), (None, hour): (1, 0, None), (None, None): (1, 1, None)}
    assert hourly_sales(receipts.limit(0)).isEmpty()
