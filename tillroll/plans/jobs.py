"""Runnable jobs: each takes a SparkSession and the warehouse root path.

A job reads the tables it needs with :class:`Warehouse`, runs an operator with
its default parameters and returns the lazy result. Callers write or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers as C
from tillroll.operators import dashboard as S
from tillroll.operators import discounts as D
from tillroll.operators import periods as T
from tillroll.operators import products as P
from tillroll.session import new_shared_folder, saved
from tillroll.sources.warehouse import Warehouse

AS_OF = "2025-01-01"


def _w(spark: SparkSession, path: str) -> Warehouse:
    return Warehouse(spark, path)


# ------------------------------------------------------------------ customers

def customer_orders(spark, path) -> DataFrame:
    w = _w(spark, path)
    return C.customer_orders(w.receipts, w.receipt_lines)


def customer_basic_metrics(spark, path) -> DataFrame:
    w = _w(spark, path)
    return C.customer_basic_metrics(w.receipts, w.receipt_lines, AS_OF)


def customer_rfm_scores(spark, path) -> DataFrame:
    return C.customer_rfm_scores(_w(spark, path).receipts, AS_OF)


def customer_rfm_segments(spark, path) -> DataFrame:
    return C.customer_rfm_segments(_w(spark, path).receipts, AS_OF)


def customer_cadence(spark, path) -> DataFrame:
    return C.customer_cadence(_w(spark, path).receipts, AS_OF)


def customer_lifecycle(spark, path) -> DataFrame:
    return C.customer_lifecycle(_w(spark, path).receipts, AS_OF)


def customer_value_churn(spark, path) -> DataFrame:
    return C.customer_value_churn(_w(spark, path).receipts, AS_OF)


def customer_abc_xyz(spark, path) -> DataFrame:
    return C.customer_abc_xyz(_w(spark, path).receipts, AS_OF)


def customer_trends(spark, path) -> DataFrame:
    return C.customer_trends(_w(spark, path).receipts, AS_OF)


def customer_preferences(spark, path) -> DataFrame:
    w = _w(spark, path)
    return C.customer_preferences(w.receipts, w.receipt_lines, w.products)


def customer_metrics(spark, path) -> DataFrame:
    w = _w(spark, path)
    return saved(C.customer_metrics(w.receipts, w.receipt_lines, w.products, AS_OF), "customer-metrics")


def rfm_segment_summary(spark, path) -> DataFrame:
    return C.rfm_segment_summary(_w(spark, path).receipts, AS_OF)


def rfm_segment_migration(spark, path) -> DataFrame:
    return C.rfm_segment_migration(_w(spark, path).receipts)


# ------------------------------------------------------------------ time

def sales_by_weekday(spark, path):
    return T.sales_by_weekday(_w(spark, path).receipts)


def sales_by_hour(spark, path):
    return T.sales_by_hour(_w(spark, path).receipts)


def monthly_trends(spark, path):
    return T.monthly_trends(_w(spark, path).receipts, AS_OF)


def weekly_trends(spark, path):
    return T.weekly_trends(_w(spark, path).receipts, AS_OF)


def seasonality(spark, path):
    return T.seasonality(_w(spark, path).receipts)


def seasonality_summary(spark, path):
    return T.seasonality_summary(_w(spark, path).receipts)


def cohort_retention(spark, path):
    return T.cohort_retention(_w(spark, path).receipts, AS_OF)


def cohort_revenue(spark, path):
    return T.cohort_revenue(_w(spark, path).receipts, AS_OF)


def year_over_year(spark, path):
    return T.year_over_year(_w(spark, path).receipts)


def peak_days(spark, path):
    return T.peak_days(_w(spark, path).receipts, AS_OF)


def peak_hours(spark, path):
    return T.peak_hours(_w(spark, path).receipts)


def daily_revenue_forecast(spark, path):
    from tillroll.operators import forecast
    return forecast.daily_revenue_forecast(_w(spark, path).receipts, AS_OF)


# ------------------------------------------------------------------ discounts

def discount_overview(spark, path):
    return D.discount_overview(_w(spark, path).receipts)


def discount_by_category(spark, path):
    w = _w(spark, path)
    return D.discount_by_category(w.receipt_lines, w.products)


def discount_by_rfm_segment(spark, path):
    return D.discount_by_rfm_segment(_w(spark, path).receipts, AS_OF)


def discount_brackets(spark, path):
    return D.discount_brackets(_w(spark, path).receipts)


def discount_trends(spark, path):
    return D.discount_trends(_w(spark, path).receipts, AS_OF)


def discount_effectiveness(spark, path):
    w = _w(spark, path)
    return D.discount_effectiveness(w.receipts, w.receipt_lines)


def discount_behavior(spark, path):
    return D.discount_behavior(_w(spark, path).receipts)


def discount_by_product(spark, path):
    w = _w(spark, path)
    return D.discount_by_product(w.receipt_lines, w.products)


def discount_margin_impact(spark, path):
    return D.discount_margin_impact(_w(spark, path).receipts)


def discount_cannibalization(spark, path):
    return D.discount_cannibalization(_w(spark, path).receipts)


def discount_offer_results(spark, path):
    w = _w(spark, path)
    return D.discount_offer_results(w.receipt_lines, w.receipts, w.discounts)


# ------------------------------------------------------------------ products

def _lrp(spark, path):
    w = _w(spark, path)
    return w.receipt_lines, w.receipts, w.products


def category_stats(spark, path):
    return P.category_stats(*_lrp(spark, path))


def top_products(spark, path):
    return P.top_products(*_lrp(spark, path))


def category_trends(spark, path):
    return P.category_trends(*_lrp(spark, path), as_of=AS_OF)


def basket_summary(spark, path):
    return P.basket_summary(*_lrp(spark, path))


def approx_basket_medians(spark, path):
    return P.approx_basket_medians(*_lrp(spark, path))


def basket_size_distribution(spark, path):
    w = _w(spark, path)
    return P.basket_size_distribution(w.receipt_lines, w.receipts)


def product_abc(spark, path):
    w = _w(spark, path)
    return P.product_abc(w.receipt_lines, w.products)


def product_abc_summary(spark, path):
    w = _w(spark, path)
    return P.product_abc_summary(w.receipt_lines, w.products)


def category_cross_sell(spark, path):
    return P.category_cross_sell(*_lrp(spark, path))


def category_penetration(spark, path):
    return P.category_penetration(*_lrp(spark, path))


def new_products(spark, path):
    return P.new_products(*_lrp(spark, path), as_of=AS_OF)


def price_segments(spark, path):
    w = _w(spark, path)
    return P.price_segments(w.receipt_lines, w.products)


def product_velocity(spark, path):
    return P.product_velocity(*_lrp(spark, path))


def product_recommendations(spark, path):
    from tillroll.operators import recommend
    return recommend.product_recommendations(*_lrp(spark, path))


# ------------------------------------------------------------------ dashboards

def dashboard_kpis(spark, path):
    w = _w(spark, path)
    return S.dashboard_kpis(w.customers, C.stored_metrics(w.receipts, AS_OF))


def segment_breakdown(spark, path):
    w = _w(spark, path)
    return S.segment_breakdown(w.customers, C.stored_metrics(w.receipts, AS_OF))


def tenant_stats(spark, path):
    w = _w(spark, path)
    return S.tenant_stats(w.tenants, w.customers, w.products, w.stores, w.employees, w.customer_groups,
                          w.discounts, w.receipts, w.receipt_lines, w.import_logs)


def category_distribution(spark, path):
    return S.category_distribution(_w(spark, path).products)


def classification_coverage(spark, path):
    return S.classification_coverage(_w(spark, path).products)


def import_history(spark, path):
    return S.import_history(_w(spark, path).import_logs)


def customer_search(spark, path, tenant_id: str | None = None, search: str | None = None,
                    segment: str | None = None, page: int = 1, page_size: int = 50):
    """Search one tenant's customers; without a tenant, the tenant with most customers."""
    w = _w(spark, path)
    if tenant_id is None:
        tenant_id = (w.customers.groupBy("tenant_id").count()
                     .orderBy("count", ascending=False).first()["tenant_id"])
    return S.customer_search(w.customers, w.receipts, tenant_id, search, segment, page, page_size, AS_OF)


def customer_profiles(spark, path, ids: DataFrame | None = None):
    """Profiles of the given (tenant_id, customer_id) pairs; by default of every customer."""
    w = _w(spark, path)
    if ids is None:
        ids = w.customers.select("tenant_id", "id").withColumnRenamed("id", "customer_id")
    return S.customer_profiles(w.customers, w.receipts, ids, AS_OF)


# ------------------------------------------------------------------ exports and loading

def parse_export_fields(spark, path):
    from tillroll.sources import exports as E
    return E.parse_export_fields(_w(spark, path).export_lines)


def export_rejects(spark, path):
    from tillroll.sources import exports as E
    return saved(E.export_rejects(_w(spark, path).export_lines), "quarantine")


def export_inventory(spark, path):
    from tillroll.sources import exports as E
    return E.export_inventory(_w(spark, path).export_lines)


def merge_dimension_exports(spark, path):
    from tillroll.operators import ingest as I
    w = _w(spark, path)
    dims = {k: w.table(k) for k in ("customer_groups", "employees", "stores", "products", "discounts")}
    return saved(I.merge_dimension_exports(w.export_lines, w.tenants, dims), "dimensions")


def merge_customer_exports(spark, path):
    from tillroll.operators import ingest as I
    w = _w(spark, path)
    from pyspark.sql import functions as F

    from tillroll.plans import loading as L
    repeated = I.import_report(w.export_lines.where(F.col("file_name") == "Клиенты.txt"), w.tenants).where("status = 'success'")
    return L.write_tables({"repeated_keys": repeated.select("tenant_code", "batch_id", "file_name", "duplicate_keys"),
                           "customers": I.merge_customer_exports(w.export_lines, w.tenants, w.customers)}, new_shared_folder(spark, "customers"))["customers"]


def merge_receipt_exports(spark, path):
    from tillroll.operators import ingest as I
    w = _w(spark, path)
    return saved(I.merge_receipt_exports(w.export_lines, w.tenants, w.receipts), "receipts")


def append_line_exports(spark, path):
    from tillroll.operators import ingest as I
    w = _w(spark, path)
    return saved(I.append_line_exports(w.export_lines, w.tenants, w.receipt_lines), "receipt_lines")


def card_identifiers_from_exports(spark, path):
    from tillroll.operators import ingest as I
    w = _w(spark, path)
    return saved(I.card_identifiers_from_exports(w.export_lines, w.tenants), "customer_identifiers")


def bonus_ledger_from_exports(spark, path):
    from tillroll.operators import ingest as I
    w = _w(spark, path)
    return saved(I.bonus_ledger_from_exports(w.export_lines, w.tenants), "bonus_movements")


def bonus_balances_from_exports(spark, path):
    from tillroll.operators import ingest as I
    w = _w(spark, path)
    return saved(I.bonus_balances_from_exports(w.export_lines, w.tenants), "bonus_balances")


def replace_tenant_facts(spark, path, tenant_code: str | None = None, batch_id: int | None = None):
    """Reload one tenant from one delivery; by default the latest delivery of the
    tenant whose code sorts first. Writes the tenant's new facts and the metrics of the
    others, and returns the receipts."""
    from pyspark.sql import functions as F

    from tillroll.operators import ingest as I
    from tillroll.plans import loading as L
    w = _w(spark, path)
    el = w.export_lines
    if tenant_code is None or batch_id is None:
        row = (el.groupBy("tenant_code", "batch_id").agg(F.max("exported_at").alias("t"))
               .orderBy("tenant_code", F.col("t").desc(), F.col("batch_id").desc()).first())
        tenant_code, batch_id = row["tenant_code"], row["batch_id"]
    row = w.tenants.where(F.col("code") == F.lit(tenant_code)).first()
    current = L.first_tables(spark) | {"receipts": w.receipts, "receipt_lines": w.receipt_lines, "customer_metrics": customer_metrics(spark, path)}
    folder = new_shared_folder(spark, "tenant-reload")
    facts = L.write_tables(I.tenant_facts(el, w.tenants, tenant_code, batch_id), folder)
    tables = I.replace_tenant_tables(current, facts, row and row["id"])
    L.write_tables({"customer_metrics": tables["customer_metrics"]}, folder)
    return tables["receipts"]


def import_tenant_exports(spark, path, folder: str | None = None):
    """Load every delivery into the warehouse tables, written to ``folder``, and report each expected file."""
    from tillroll.plans import loading as L
    w = _w(spark, path)
    names = ("tenants", "customer_groups", "employees", "stores", "discounts", "products", "customers", "receipts",
             "receipt_lines", "import_logs")
    return L.load_exports(spark, w.export_lines, {n: w.table(n) for n in names}, folder or new_shared_folder(spark, "import"))


def nightly_delivery_loads(spark, path, folder: str | None = None):
    """Load all deliveries that the store in ``folder`` has not seen, and report every delivery.

    Called again with the same folder, it carries on from the tables there.
    """
    from tillroll.plans import nightly_loads as N
    w = _w(spark, path)
    names = ("tenants", "customer_groups", "employees", "stores", "discounts", "products", "customers", "receipts",
             "receipt_lines", "import_logs")
    store = N.Store(spark, folder or new_shared_folder(spark, "nightly-loads"), {n: w.table(n) for n in names})
    return N.load_deliveries(store, w.export_lines)


# ------------------------------------------------------------------ classification

def classification_candidates(spark, path):
    from tillroll.operators import classify as K
    return K.classification_candidates(_w(spark, path).products)


def classification_batches(spark, path):
    from tillroll.operators import classify as K
    return K.classification_batches(_w(spark, path).products)


def parse_model_replies(spark, path):
    from tillroll.operators import classify as K
    return K.parse_model_replies(_w(spark, path).model_calls)


def normalize_category_labels(spark, path):
    from tillroll.operators import classify as K
    return K.normalize_category_labels(_w(spark, path).model_calls)


def apply_model_classifications(spark, path):
    from tillroll.operators import classify as K
    w = _w(spark, path)
    return K.apply_model_classifications(w.products, w.model_calls)


def classification_call_summary(spark, path):
    from tillroll.operators import classify as K
    return K.classification_call_summary(_w(spark, path).model_calls)


def classify_products(spark, path, model=None, answers: str | None = None, folder: str | None = None):
    """Classify unclassified products; without a model, the keyword stand-in answers.

    The model's answers are stored as ``model_answers`` in ``folder``. ``answers`` names that table of an earlier run,
    whose prompts are not asked again.
    """
    from tillroll.operators import classify as K
    from tillroll.plans import loading as L
    products = _w(spark, path).products
    record = K.answer_prompts(K.classification_prompts(products), model or K.KeywordModel(), spark.read.parquet(answers) if answers else None)
    record = L.write_tables({"model_answers": record}, folder or new_shared_folder(spark, "classification"))["model_answers"]
    return K.classify_from(products, record)[0]


# ------------------------------------------------------------------ stores, employees, reconciliation

def store_sales(spark, path):
    from tillroll.operators import sellers
    w = _w(spark, path)
    return sellers.store_sales(w.receipts, w.table("stores"))


def employee_sales(spark, path):
    from tillroll.operators import sellers
    w = _w(spark, path)
    return sellers.employee_sales(w.receipts, w.table("employees"))


def receipt_line_reconciliation(spark, path):
    from tillroll.operators import reconcile
    w = _w(spark, path)
    return reconcile.receipt_line_reconciliation(w.receipts, w.receipt_lines, w.products)


def bonus_balance_reconciliation(spark, path):
    from tillroll.operators import ingest as I
    from tillroll.operators import reconcile
    w = _w(spark, path)
    return reconcile.bonus_balance_reconciliation(I.bonus_ledger_from_exports(w.export_lines, w.tenants),
                                                  I.bonus_balances_from_exports(w.export_lines, w.tenants))


# ------------------------------------------------------------------ streams

def _stream_folder(spark) -> str:
    import uuid

    from tillroll.session import checkpoint_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/tillroll-streams/{uuid.uuid4().hex}"


def stream_hourly_sales(spark, path, out_dir: str | None = None):
    """Run the hourly sales stream over the warehouse's receipt files to the end
    of the available input and return the folded hourly table."""
    from tillroll.streaming import jobs as ST
    out = out_dir or _stream_folder(spark)
    q = ST.run_hourly_sales(spark, path, out, pattern="receipts*.parquet")
    q.awaitTermination()
    return ST.hourly_sales_result(spark, out)


def stream_export_ingest(spark, path, out_dir: str | None = None):
    """Run the export-ingest stream over the warehouse's export files and return
    the resulting receipts table."""
    from tillroll.streaming import jobs as ST
    w = _w(spark, path)
    out = out_dir or _stream_folder(spark)
    q = ST.run_export_ingest(spark, path, w.tenants, out, pattern="export_lines*.parquet")
    q.awaitTermination()
    return ST.ingested_receipts(spark, w.receipts, out)


# ------------------------------------------------------------------ models, back-tests, plans

def product_category_model(spark, path):
    from tillroll.operators import category_model as M
    return M.product_category_model(_w(spark, path).products)


def approx_monthly_buyers(spark, path):
    return T.approx_monthly_buyers(_w(spark, path).receipts)


def monthly_lifecycle_snapshots(spark, path):
    return C.monthly_lifecycle_snapshots(_w(spark, path).receipts)


REFRESH_SINCE = "2024-12-01"


def refresh_customer_metrics(spark, path, since: str = REFRESH_SINCE, folder: str | None = None):
    """The metric table after a load: stored days of all buyers, refreshed with the receipts loaded since ``since``.

    Both versions of the days are written to ``folder``, the later one as ``buyer_days_next``.
    """
    from pyspark.sql import functions as F

    from tillroll.operators import buyer_days as D
    from tillroll.sources import keyed
    w = _w(spark, path)
    receipts, lines, folder = w.receipts, w.receipt_lines, folder or new_shared_folder(spark, "buyer-days")
    late = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    before = receipts.where(~late | F.col("loaded_at").isNull())
    buckets = keyed.buckets_for(receipts.count(), D.BUCKET_RECEIPTS)

    def stored(days: DataFrame, name: str, deal: bool = False) -> DataFrame:
        keyed.write_keyed(days, f"{folder}/{name}", D.KEY, buckets, deal)
        return keyed.read_keyed(spark, f"{folder}/{name}", D.KEY, buckets)

    days = stored(D.buyer_days(before, lines), "buyer_days", deal=True)
    days = stored(D.refresh(days, receipts.where(late), before, receipts, lines), "buyer_days_next")
    return D.customer_metrics(days, w.products, AS_OF)


def product_report_snapshot(spark, path, previous: str | None = None, folder: str | None = None):
    """The product reports as documents, stored as ``product_reports`` in ``folder``; ``previous`` names that table of an earlier run,
    whose documents stay unless they are calculated anew."""
    from tillroll.plans import bundles as B
    from tillroll.plans import loading as L
    w = _w(spark, path)
    documents = B.product_report_snapshot(w.receipts, w.receipt_lines, w.products, spark.read.parquet(previous) if previous else None, AS_OF)
    return L.write_tables({"product_reports": documents}, folder or new_shared_folder(spark, "product-reports"))["product_reports"]


def report_bundles(spark, path):
    from tillroll.plans import bundles as B
    w = _w(spark, path)
    return B.bundle_documents(B.report_bundles(w.receipts, w.receipt_lines, w.products, AS_OF))


def nightly_refresh(spark, path, out_root: str | None = None):
    """One night's run in ``out_root``; called again with the same folder, it carries on from the last one."""
    from tillroll.plans import nightly
    return nightly.nightly_refresh(spark, path, out_root or new_shared_folder(spark, "nightly"), AS_OF)


def fitted_clv_model(spark, path):
    from tillroll.operators import lifetime_model as LM
    return LM.fitted_clv_model(_w(spark, path).receipts, AS_OF)
