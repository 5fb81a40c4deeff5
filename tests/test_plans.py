"""Physical plans: no Python UDFs, no Cartesian products, filters reach the scan."""

import os

import pytest

from tillroll.plans import jobs

REPORTS = ["customer_metrics", "category_stats", "category_cross_sell", "discount_by_category", "monthly_trends",
           "cohort_retention", "product_abc", "top_products", "segment_breakdown", "tenant_stats",
           "parse_export_fields", "merge_receipt_exports", "parse_model_replies"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_jvm_only_and_no_cartesian(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, bad


def test_date_filter_pushed_to_scan(spark, data_dir):
    p = plan(jobs.category_trends(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in p


@pytest.mark.parametrize("name", ["customer_metrics", "product_abc", "product_abc_summary",
                                  "classification_candidates", "basket_summary", "customer_abc_xyz"])
def test_no_window_over_a_whole_tenant(spark, data_dir, name):
    """Windows partition by buyer, bucket or (tenant, small key), never by tenant alone,
    except the running offsets over per-bucket totals (one row per tenant and bucket)
    and top-k ranks, which a group limit cuts to k rows per tenant and task first."""
    import re
    p = plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    limited = re.findall(r"WindowGroupLimit \[([^\]]*)\], \[([^\]]*)\]", p)
    for spec, order in re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", p):
        cols = [c.split("#")[0].strip() for c in spec.split(",") if c.strip()]
        if cols == ["tenant_id"]:
            assert order.strip().startswith("_bucket") or (spec, order) in limited, (spec, order)
