"""Reports on lines: made-up sales, and how the rows are moved."""

import datetime as dt

from tillroll.operators import products
from tillroll.plans import bundles
from tillroll.sources import exports

AT = dt.datetime(2024, 12, 20, 10)


def tables(spark):
    """Two receipts of one buyer and an anonymous one; one receipt and one product are stored twice."""
    lines = spark.createDataFrame(
        [("t", r, p, q, 10, 12) for r, p, q in (("r1", "a", 1), ("r1", "a", 2), ("r2", "a", 1), ("r3", "a", 1), ("r3", "b", 5))],
        "tenant_id string, transaction_id string, product_id string, quantity int, price int, price_before_discount int")
    lines = lines.selectExpr("tenant_id", "transaction_id", "product_id", "cast(quantity AS decimal(18,3)) quantity",
                             "cast(price AS decimal(18,2)) price", "cast(price_before_discount AS decimal(18,2)) price_before_discount")
    receipts = spark.createDataFrame([("t", "r1", "c", AT), ("t", "r2", "c", AT), ("t", "r2", "c", AT), ("t", "r3", None, AT)],
                                     "tenant_id string, id string, customer_id string, transaction_date timestamp_ntz")
    return lines, receipts, spark.createDataFrame([("t", "a", "A", "x"), ("t", "b", "B", "y"), ("t", "b", "B", "y")], "tenant_id string, id string, name string, category string")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_summed_but_counted_once(spark):
    given = tables(spark)
    for base in (None, products.sales_base(*given)):
        for report in (products.top_products, products.new_products):
            rows = {r.product_id: (r.transactions, r.customers, int(r.total_qty), int(r.revenue)) for r in report(*given, base=base).collect()}
            assert rows == {"a": (3, 1, 6, 60), "b": (1, 0, 10, 100)}


def test_new_products_do_not_copy_rows_to_count_buyers(spark):
    assert "Expand" not in plan(products.new_products(*tables(spark)))


def test_top_products_do_not_copy_rows_to_count_buyers(spark):
    assert "Expand" not in plan(products.top_products(*tables(spark)))


def test_only_lines_of_listed_products_are_moved_to_count_buyers(spark):
    for report in (products.new_products, products.top_products):
        assert "LeftSemi" in plan(report(*tables(spark)))
        rows = report(*tables(spark), limit=1).collect()
        assert [(r.product_id, r.transactions, r.customers) for r in rows] == [("b", 1, 0)]


def test_reports_on_baskets_read_the_saved_sales_without_moving_rows(spark):
    lines, receipts, stored = tables(spark)
    base = bundles.saved_sales(lines, receipts, stored)
    assert sorted(base.collect()) == sorted(products.sales_base(lines, receipts, stored).select(base.columns).collect())
    found = products.baskets(lines, receipts, stored, base)
    assert "Exchange" not in plan(found)
    assert sorted(found.collect()) == sorted(products.baskets(lines, receipts, stored).collect())


def test_snapshot_takes_documents_that_were_calculated_already(spark):
    columns = "tenant_id string, metric_name string, document string, calculated_at timestamp_ntz"
    documents = spark.createDataFrame([("t", "top_products", "new", AT, "product"), ("t", "price_segments", "new", AT, "product"), ("t", "peak_days", "new", AT, "time")], f"{columns}, bundle string")
    previous = spark.createDataFrame([("t", "top_products", "old", AT), ("u", "top_products", "old", AT)], columns)
    found = bundles.product_report_snapshot(*tables(spark), previous, documents=documents)
    assert sorted((r.tenant_id, r.metric_name, r.document) for r in found.collect()) == [("t", "top_products", "new"), ("u", "top_products", "old")]


def test_lines_stored_by_file_are_dealt_out_to_be_typed(spark):
    rows = [("t", "ПродажаСтроки.txt", 1, AT, i, b"no key") for i in range(20)]
    lines = spark.createDataFrame(rows, "tenant_code string, file_name string, batch_id long, exported_at timestamp_ntz, line_no long, raw binary")
    dealt = exports.export_rejects(lines, deal=True)
    assert "hashpartitioning(tenant_code" in plan(dealt)
    assert sorted(dealt.collect()) == sorted(exports.export_rejects(lines).collect()) and dealt.count() == 20
