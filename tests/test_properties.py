"""Invariants that tie reports together, on the sf0.01 and odd-rows tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or Decimal("0")


def test_gross_revenue_reconciles_across_reports(spark, data):
    kpis = jobs.executive_kpis(spark, data).first()
    for report in (jobs.channel_payment_performance, jobs.monthly_sales_trend, jobs.sliced_revenue,
                   jobs.gross_vs_refunds_by_channel, jobs.monthly_kpis):
        assert _total(report(spark, data), "gross_revenue") == kpis["gross_revenue"], report.__name__


def test_regions_add_up_to_stores(spark, data):
    stores = _total(jobs.store_performance(spark, data), "total_revenue")
    assert _total(jobs.regional_performance(spark, data), "total_revenue") == stores


def test_categories_add_up_to_products(spark, data):
    per_product = jobs.revenue_per_unit(spark, data)
    assert _total(jobs.category_performance(spark, data), "gross_revenue") == _total(per_product, "gross_revenue")


def test_label_and_status_counts_add_up_to_rows(spark, data):
    rows = jobs.row_count(spark, data).first()[0]
    assert jobs.payment_status_distribution(spark, data).agg(F.sum("total_count")).first()[0] == rows
    per_field = {r[0]: r[1] for r in jobs.label_profile(spark, data).groupBy("field").agg(F.sum("rows")).collect()}
    assert per_field == {"channel": rows, "payment_method": rows, "payment_status": rows}


def test_cohorts(spark, data):
    cells = jobs.cohort_retention(spark, data)
    zero = cells.filter("cohort_month = activity_month").select("cohort_month", F.col("active_customers").alias("z"))
    assert cells.join(zero, "cohort_month").filter("active_customers > z").count() == 0
    buyers = jobs.customer_activity(spark, data).select("customer_id").distinct().count()
    assert _total(zero, "z") == buyers


def test_rfm_tiles_are_balanced(spark, data):
    scored = jobs.rfm_scores(spark, data)
    n = scored.count()
    for col in ("r_score", "f_score", "m_score"):
        sizes = sorted(r[1] for r in scored.groupBy(col).count().collect())
        assert sum(sizes) == n and sizes[-1] - sizes[0] <= 1, col


def test_segment_shares_add_up_to_about_100(spark, data):
    shares = _total(jobs.rfm_segment_distribution(spark, data), "customer_share_pct")
    assert abs(shares - Decimal("100")) <= Decimal("0.02")
