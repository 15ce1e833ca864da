"""Physical plans: no Python in the hot path, pushed filters, pruned scans, no full sorts for top-k."""

import contextlib
import io
import os

import pytest

from tillroll.plans import jobs

REPORTS = [
    "data_quality_audit", "label_profile", "channel_payment_performance", "monthly_sales_trend",
    "executive_kpis", "sliced_revenue", "channel_growth", "failed_payment_recovery",
    "approx_monthly_buyers", "approx_amount_quantiles", "rfm_customers", "customer_360",
    "customer_lifetime_value", "churn_risk", "cohort_retention_rate", "top_products_by_revenue",
    "refund_hotspots", "allocated_refunds", "store_benchmark", "store_growth",
    "delivery_performance", "order_payment_reconciliation", "relationship_audit",
    "delivery_delay_by_region", "product_relaunch_comparison", "category_channel_mix", "basket_size_by_channel",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf(spark, data, name):
    plan = plan_of(getattr(jobs, name)(spark, data))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_status_filter_and_pruning_reach_the_scan(spark, data):
    plan = plan_of(jobs.channel_payment_performance(spark, data))
    assert "PushedFilters: [IsNotNull(payment_status)]" in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "customer_id" not in schema and "transaction_date" not in schema


@pytest.mark.parametrize(
    "name", ["top_products_by_revenue", "top_stores", "customer_lifetime_value", "churn_risk", "refund_hotspots"]
)
def test_top_k_keeps_only_k_rows_per_partition(spark, data, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, data))


def test_rfm_tiles_use_no_global_window(spark, data):
    plan = plan_of(jobs.rfm_customers(spark, data)).lower()
    assert "ntile" not in plan


def test_parcels_are_summed_per_order_before_the_order_join(spark, data):
    plan = plan_of(jobs.delivery_delay_by_region(spark, data))
    assert "partial_count" in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize(
    "name",
    ["late_arrival_profile", "delivery_delay_by_region", "product_relaunch_comparison",
     "category_channel_mix", "basket_size_by_channel"],
)
def test_order_level_reports_use_hash_aggregation_only(spark, data, name):
    plan = plan_of(getattr(jobs, name)(spark, data))
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan
