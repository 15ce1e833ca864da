"""Refresh of every dashboard table from the raw files.

Raw tables are read with declared schemas and the payments are cleaned and
written once; every report then reads that cleaned table. All reports of a
refresh go to a new folder, and the refresh becomes current only when the
last report has been written: a one-row commit naming the folder is added to
``<root>/current``. A failed refresh leaves the previous one current.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers, products, revenue, rfm, stores
from tillroll.plans.ingest import ingest_transactions
from tillroll.sources.tables import publish_reports, read_table, write_table

REPORTS = [
    "executive_kpis", "net_revenue_by_channel", "gross_vs_refunds_by_channel",
    "revenue_by_payment_method", "top_products_by_revenue", "monthly_sales_trend",
    "avg_transaction_value_by_channel", "refund_rate_by_channel", "top_stores",
    "rfm_segment_distribution", "rfm_segment_summary", "customer_lifetime_value",
    "top_products_by_units", "category_performance", "refund_hotspots", "store_performance",
]


def build_reports(spark: SparkSession, raw_dir: str, work_dir: str, as_of) -> dict[str, DataFrame]:
    """All dashboard reports as DataFrames over one cleaned copy of the payments.

    The revenue and store reports share one pass over the payments, whose sums are stored.
    """
    tx, _ = ingest_transactions(spark, raw_dir, os.path.join(work_dir, "clean"))
    sums = spark.read.parquet(write_table(revenue.dashboard_sums(tx), os.path.join(work_dir, "sums")))
    cat = read_table(spark, raw_dir, "products")
    lines = read_table(spark, raw_dir, "order_details")
    shops = read_table(spark, raw_dir, "stores")
    people = read_table(spark, raw_dir, "customers")
    scored = rfm.rfm_customers(tx, as_of)
    return {
        "executive_kpis": revenue.executive_kpis(tx),
        "net_revenue_by_channel": revenue.net_revenue_by_channel(sums),
        "gross_vs_refunds_by_channel": revenue.gross_vs_refunds_by_channel(sums),
        "revenue_by_payment_method": revenue.revenue_by_payment_method(sums),
        "top_products_by_revenue": products.top_products_by_revenue(cat, lines),
        "monthly_sales_trend": revenue.monthly_sales_trend(sums),
        "avg_transaction_value_by_channel": revenue.avg_transaction_value_by_channel(sums),
        "refund_rate_by_channel": revenue.refund_rate_by_channel(sums),
        "top_stores": stores.top_stores(shops, sums),
        "rfm_segment_distribution": rfm.rfm_segment_distribution(scored),
        "rfm_segment_summary": rfm.rfm_segment_summary(scored),
        "customer_lifetime_value": customers.customer_lifetime_value(people, tx),
        "top_products_by_units": products.top_products_by_units(cat, lines),
        "category_performance": products.category_performance(cat, lines),
        "refund_hotspots": products.refund_hotspots(cat, lines, tx),
        "store_performance": stores.store_performance(shops, sums),
    }


def publish_dashboard_tables(spark: SparkSession, raw_dir: str, root: str, as_of=dt.date(2027, 1, 1)) -> DataFrame:
    """Write every report as its own table, then make the refresh current.

    Returns one row per report with the number of rows written, counted by
    the job that wrote it.
    """
    refresh = os.path.join(root, "refreshes", f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    reports = build_reports(spark, raw_dir, os.path.join(refresh, "_work"), as_of)
    counts = publish_reports({name: reports[name] for name in REPORTS}, refresh)
    written = [(name, counts[name]) for name in REPORTS]
    summary = spark.createDataFrame(written, "report_name string, row_count long")
    summary.coalesce(1).write.mode("errorifexists").parquet(os.path.join(refresh, "_summary"))
    commit = spark.createDataFrame([(refresh,)], "refresh string").withColumn(
        "committed_at", F.current_timestamp()
    )
    commit.coalesce(1).write.mode("append").parquet(os.path.join(root, "current"))
    return spark.read.parquet(os.path.join(refresh, "_summary"))


def current_refresh(spark: SparkSession, root: str) -> str:
    """The folder of the most recent complete refresh."""
    return spark.read.parquet(os.path.join(root, "current")).orderBy(F.col("committed_at").desc()).first()["refresh"]


# DuckDB statement of the refresh summary: each report's row count.
PUBLISH_DASHBOARD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("executive_kpis", revenue.EXECUTIVE_KPIS_SQL),
        ("net_revenue_by_channel", revenue.NET_REVENUE_BY_CHANNEL_SQL),
        ("gross_vs_refunds_by_channel", revenue.GROSS_VS_REFUNDS_BY_CHANNEL_SQL),
        ("revenue_by_payment_method", revenue.REVENUE_BY_PAYMENT_METHOD_SQL),
        ("top_products_by_revenue", products.TOP_PRODUCTS_BY_REVENUE_SQL),
        ("monthly_sales_trend", revenue.MONTHLY_SALES_TREND_SQL),
        ("avg_transaction_value_by_channel", revenue.AVG_TRANSACTION_VALUE_BY_CHANNEL_SQL),
        ("refund_rate_by_channel", revenue.REFUND_RATE_BY_CHANNEL_SQL),
        ("top_stores", stores.TOP_STORES_SQL),
        ("rfm_segment_distribution", rfm.RFM_SEGMENT_DISTRIBUTION_SQL),
        ("rfm_segment_summary", rfm.RFM_SEGMENT_SUMMARY_SQL),
        ("customer_lifetime_value", customers.CUSTOMER_LIFETIME_VALUE_SQL),
        ("top_products_by_units", products.TOP_PRODUCTS_BY_UNITS_SQL),
        ("category_performance", products.CATEGORY_PERFORMANCE_SQL),
        ("refund_hotspots", products.REFUND_HOTSPOTS_SQL),
        ("store_performance", stores.STORE_PERFORMANCE_SQL),
    ]
)
