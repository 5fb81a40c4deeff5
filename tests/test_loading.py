"""Loads write tables that the next load continues from."""

import pytest
from pyspark.sql import functions as F
from tillroll.plans import bundles, jobs, loading
from tillroll.sources.warehouse import Warehouse

TABLES = ["tenants", "customer_groups", "employees", "stores", "discounts", "products", "customers", "receipts", "receipt_lines", "import_logs"]


def load(spark, lines, source, folder, more=()):
    w = Warehouse(spark, source)
    return loading.load_exports(spark, lines, {n: w.table(n) for n in [*TABLES, *more]}, folder)


def test_report_bundles_hold_their_reports(spark, data_dir):
    found = jobs.report_bundles(spark, f"{data_dir}/sf0.001")
    assert {r.bundle for r in found.select("bundle").distinct().collect()} == set(bundles.BUNDLES)
    overview = found.where("metric_name = 'discount_overview'").select("tenant_id", F.get_json_object("document", "$[0].total_transactions").alias("n"))
    assert overview.count() == jobs.discount_overview(spark, f"{data_dir}/sf0.001").count()
