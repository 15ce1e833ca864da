"""Jobs: each reads a data folder of raw Parquet tables and runs one analysis.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Tables are
read with their declared schemas and transactions are cleaned once before
any analysis. The analysis date of the reports is ``ANALYSIS_DATE``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    baskets, churn, cohorts, customers, demand, logistics, products, quality, revenue, rfm, sales, stock, stores,
)
from tillroll.plans import dashboard, ingest, warehouse
from tillroll.sources.tables import new_output_dir, read_table, table_glob
from tillroll.streaming import ingest as stream_ingest
from tillroll.streaming import monitor

ANALYSIS_DATE = dt.date(2027, 1, 1)
# The RFM migration and reactivation window: the year before the analysis date.
WINDOW_START = dt.date(2026, 1, 1)
# Forecasts and churn scores know the payments before this date; the quarter after it shows how good they are.
FORECAST_CUTOFF = dt.date(2026, 10, 1)


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_transactions(read_table(spark, data_dir, "transactions"))


def _raw_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


# Audit and cleaning


def row_count(spark, data_dir):
    return quality.row_count(_raw_tx(spark, data_dir))


def invalid_amounts(spark, data_dir):
    return quality.invalid_amounts(_raw_tx(spark, data_dir))


def invalid_refunds(spark, data_dir):
    return quality.invalid_refunds(_raw_tx(spark, data_dir))


def data_quality_audit(spark, data_dir):
    return quality.data_quality_audit(_raw_tx(spark, data_dir))


def payment_status_distribution(spark, data_dir):
    return quality.payment_status_distribution(_raw_tx(spark, data_dir))


def channel_payment_labels(spark, data_dir):
    return quality.channel_payment_labels(_raw_tx(spark, data_dir))


def label_profile(spark, data_dir):
    return quality.label_profile(_raw_tx(spark, data_dir))


def eligible_transactions(spark, data_dir):
    return quality.eligible_transactions(_raw_tx(spark, data_dir))


def quarantine_invalid_transactions(spark, data_dir):
    """Write the offending payments to a table of their own; the payments stay as they are."""
    out = f"{new_output_dir(spark, 'quarantine')}/quarantined_transactions"
    quality.quarantine_invalid_transactions(_raw_tx(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_transaction_report(spark, data_dir):
    return quality.duplicate_transaction_report(_raw_tx(spark, data_dir))


def relationship_audit(spark, data_dir):
    names = ["transactions", "customers", "stores", "order_details", "products", "shipments", "suppliers"]
    return quality.relationship_audit({n: read_table(spark, data_dir, n) for n in names})


# Revenue


def channel_payment_performance(spark, data_dir):
    return revenue.channel_payment_performance(_tx(spark, data_dir))


def monthly_sales_trend(spark, data_dir):
    return revenue.monthly_sales_trend(_tx(spark, data_dir))


def executive_kpis(spark, data_dir):
    return revenue.executive_kpis(_tx(spark, data_dir))


def monthly_kpis(spark, data_dir):
    return revenue.monthly_kpis(_tx(spark, data_dir))


def net_revenue_by_channel(spark, data_dir):
    return revenue.net_revenue_by_channel(_tx(spark, data_dir))


def gross_vs_refunds_by_channel(spark, data_dir):
    return revenue.gross_vs_refunds_by_channel(_tx(spark, data_dir))


def revenue_by_payment_method(spark, data_dir):
    return revenue.revenue_by_payment_method(_tx(spark, data_dir))


def avg_transaction_value_by_channel(spark, data_dir):
    return revenue.avg_transaction_value_by_channel(_tx(spark, data_dir))


def refund_rate_by_channel(spark, data_dir):
    return revenue.refund_rate_by_channel(_tx(spark, data_dir))


def sliced_revenue(spark, data_dir):
    return revenue.sliced_revenue(_tx(spark, data_dir), ["store_id", "channel", "sales_month"])


def monthly_revenue_growth(spark, data_dir):
    return revenue.monthly_revenue_growth(_tx(spark, data_dir))


def channel_growth(spark, data_dir):
    return revenue.channel_growth(_tx(spark, data_dir))


def channel_mix_by_month(spark, data_dir):
    return revenue.channel_mix_by_month(_tx(spark, data_dir))


def payment_failure_rate_by_method(spark, data_dir):
    return revenue.payment_failure_rate_by_method(_tx(spark, data_dir))


def failed_payment_recovery(spark, data_dir):
    return revenue.failed_payment_recovery(_tx(spark, data_dir))


def approx_monthly_buyers(spark, data_dir):
    return revenue.approx_monthly_buyers(_tx(spark, data_dir))


def approx_amount_quantiles(spark, data_dir):
    return revenue.approx_amount_quantiles(_tx(spark, data_dir))


# RFM and customers


def rfm_metrics(spark, data_dir, as_of=ANALYSIS_DATE):
    return rfm.rfm_metrics(_tx(spark, data_dir), as_of)


def rfm_scores(spark, data_dir, as_of=ANALYSIS_DATE):
    return rfm.rfm_scores(_tx(spark, data_dir), as_of)


def rfm_customers(spark, data_dir, as_of=ANALYSIS_DATE):
    return rfm.rfm_customers(_tx(spark, data_dir), as_of)


def rfm_customers_view(spark, data_dir, as_of=ANALYSIS_DATE, name="rfm_customers"):
    return rfm.rfm_customers_view(_tx(spark, data_dir), as_of, name)


def rfm_segment_summary(spark, data_dir, as_of=ANALYSIS_DATE):
    return rfm.rfm_segment_summary(rfm.rfm_customers(_tx(spark, data_dir), as_of))


def rfm_segment_distribution(spark, data_dir, as_of=ANALYSIS_DATE):
    return rfm.rfm_segment_distribution(rfm.rfm_customers(_tx(spark, data_dir), as_of))


def rfm_migration(spark, data_dir, start=WINDOW_START, end=ANALYSIS_DATE):
    return rfm.rfm_migration(_tx(spark, data_dir), start, end)


def repeat_purchase_rate(spark, data_dir):
    return customers.repeat_purchase_rate(_tx(spark, data_dir))


def reactivation_rate(spark, data_dir, start=WINDOW_START, end=ANALYSIS_DATE, inactive_days=90):
    return customers.reactivation_rate(_tx(spark, data_dir), start, end, inactive_days)


def customer_lifetime_value(spark, data_dir, n=20):
    return customers.customer_lifetime_value(read_table(spark, data_dir, "customers"), _tx(spark, data_dir), n)


def churn_risk(spark, data_dir, as_of=ANALYSIS_DATE, inactive_days=90, n=20):
    return customers.churn_risk(
        read_table(spark, data_dir, "customers"), _tx(spark, data_dir), as_of, inactive_days, n
    )


def customer_360(spark, data_dir, as_of=ANALYSIS_DATE):
    return customers.customer_360(_tx(spark, data_dir), as_of)


# Cohorts


def customer_cohorts(spark, data_dir):
    return cohorts.customer_cohorts(_tx(spark, data_dir))


def customer_activity(spark, data_dir):
    return cohorts.customer_activity(_tx(spark, data_dir))


def cohort_retention(spark, data_dir):
    return cohorts.cohort_retention(_tx(spark, data_dir))


def cohort_retention_rate(spark, data_dir):
    return cohorts.cohort_retention_rate(_tx(spark, data_dir))


# Products


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "products"), read_table(spark, data_dir, "order_details")


def top_products_by_revenue(spark, data_dir, n=10):
    return products.top_products_by_revenue(*_catalog(spark, data_dir), n)


def top_products_by_units(spark, data_dir, n=10):
    return products.top_products_by_units(*_catalog(spark, data_dir), n)


def category_performance(spark, data_dir):
    return products.category_performance(*_catalog(spark, data_dir))


def revenue_per_unit(spark, data_dir):
    return products.revenue_per_unit(*_catalog(spark, data_dir))


def refund_hotspots(spark, data_dir, n=10):
    return products.refund_hotspots(*_catalog(spark, data_dir), _raw_tx(spark, data_dir), n)


def allocated_refunds(spark, data_dir):
    return products.allocated_refunds(*_catalog(spark, data_dir), _raw_tx(spark, data_dir))


# Stores


def store_performance(spark, data_dir):
    return stores.store_performance(read_table(spark, data_dir, "stores"), _tx(spark, data_dir))


def top_stores(spark, data_dir, n=10):
    return stores.top_stores(read_table(spark, data_dir, "stores"), _tx(spark, data_dir), n)


def store_benchmark(spark, data_dir):
    return stores.store_benchmark(read_table(spark, data_dir, "stores"), _tx(spark, data_dir))


def store_growth(spark, data_dir):
    return stores.store_growth(read_table(spark, data_dir, "stores"), _tx(spark, data_dir))


def regional_performance(spark, data_dir):
    return stores.regional_performance(read_table(spark, data_dir, "stores"), _tx(spark, data_dir))


# Logistics and reconciliation


def supplier_shipment_status(spark, data_dir):
    return logistics.supplier_shipment_status(
        read_table(spark, data_dir, "suppliers"), read_table(spark, data_dir, "shipments")
    )


def delivery_performance(spark, data_dir):
    return logistics.delivery_performance(read_table(spark, data_dir, "shipments"))


def unshipped_online_orders(spark, data_dir):
    return logistics.unshipped_online_orders(_tx(spark, data_dir), read_table(spark, data_dir, "shipments"))


def order_payment_reconciliation(spark, data_dir):
    return logistics.order_payment_reconciliation(_tx(spark, data_dir), read_table(spark, data_dir, "order_details"))


# Pipelines that write tables. Each run writes under a new folder in the
# cluster's shared work folder (spark.checkpoint.dir) and returns what it wrote.


def ingest_transactions(spark, data_dir):
    out = new_output_dir(spark, "ingest_transactions")
    cleaned, _ = ingest.ingest_transactions(spark, data_dir, out)
    return cleaned


def ingest_customers(spark, data_dir):
    out = new_output_dir(spark, "ingest_customers")
    dim, _ = ingest.ingest_customers(spark, data_dir, out)
    return dim


def upsert_transactions(spark, data_dir, database="tillroll", name=None):
    """Merge the payment feed year by year into a table of the catalog; a new one if ``name`` is None.

    Run again with the same name after a stop, or when the feed has grown.
    """
    feed = ingest.yearly_batches(_raw_tx(spark, data_dir), "transaction_date")
    return ingest.upsert_transactions(spark, database, name or f"payments_{uuid.uuid4().hex}", feed)


def current_shipments(spark, data_dir, database="tillroll", name=None):
    """Merge the shipment feed year by year into one current row per parcel; see upsert_transactions."""
    feed = ingest.yearly_batches(read_table(spark, data_dir, "shipments"), "ship_date")
    return ingest.current_shipments(spark, database, name or f"parcels_{uuid.uuid4().hex}", feed)


def stream_ingest_transactions(spark, data_dir):
    out = new_output_dir(spark, "stream_ingest_transactions")
    return stream_ingest.restarted_stream_ingest(
        spark, table_glob(data_dir, "transactions"), f"{out}/table", f"{out}/checkpoint"
    )


def revenue_monitor(spark, data_dir):
    out = new_output_dir(spark, "revenue_monitor")
    return monitor.restarted_revenue_monitor(
        spark, table_glob(data_dir, "transactions"), f"{out}/result", f"{out}/checkpoint"
    )


def publish_warehouse(spark, data_dir, database="tillroll", as_of=ANALYSIS_DATE):
    return warehouse.publish_warehouse(spark, data_dir, database, as_of)


def publish_dashboard_tables(spark, data_dir, as_of=ANALYSIS_DATE):
    root = new_output_dir(spark, "dashboard")
    return dashboard.publish_dashboard_tables(spark, data_dir, root, as_of)


# Further reports in the same domain


def guest_revenue_share(spark, data_dir, guest_ids=(100,)):
    return revenue.guest_revenue_share(_tx(spark, data_dir), guest_ids)


def store_opening_ramp(spark, data_dir):
    return stores.store_opening_ramp(read_table(spark, data_dir, "stores"), _tx(spark, data_dir))


def fulfilment_lead_time(spark, data_dir):
    return logistics.fulfilment_lead_time(_tx(spark, data_dir), read_table(spark, data_dir, "shipments"))


def product_monthly_mix(spark, data_dir):
    return products.product_monthly_mix(*_catalog(spark, data_dir), _tx(spark, data_dir))


def split_payment_profile(spark, data_dir):
    return revenue.split_payment_profile(_tx(spark, data_dir))


def refund_status_consistency(spark, data_dir):
    return quality.refund_status_consistency(_raw_tx(spark, data_dir))


def late_arrival_profile(spark, data_dir):
    return quality.late_arrival_profile(_raw_tx(spark, data_dir), read_table(spark, data_dir, "payment_receipts"))


def delivery_delay_by_region(spark, data_dir):
    return logistics.delivery_delay_by_region(
        read_table(spark, data_dir, "stores"), read_table(spark, data_dir, "suppliers"),
        _raw_tx(spark, data_dir), read_table(spark, data_dir, "shipments"),
    )


def product_relaunch_comparison(spark, data_dir):
    return products.product_relaunch_comparison(*_catalog(spark, data_dir), _tx(spark, data_dir))


def category_channel_mix(spark, data_dir):
    return products.category_channel_mix(*_catalog(spark, data_dir), _tx(spark, data_dir))


def basket_size_by_channel(spark, data_dir):
    return products.basket_size_by_channel(read_table(spark, data_dir, "order_details"), _tx(spark, data_dir))


def month_end_restatement(spark, data_dir):
    return revenue.month_end_restatement(_raw_tx(spark, data_dir), read_table(spark, data_dir, "payment_receipts"))


def on_time_delivery(spark, data_dir, as_of=ANALYSIS_DATE):
    return logistics.on_time_delivery(
        read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "shipment_terms"), as_of
    )


# Stock rooms


def _stock(spark, data_dir):
    return read_table(spark, data_dir, "stock_lots"), read_table(spark, data_dir, "stock_movements")


def stock_on_hand(spark, data_dir, as_of=ANALYSIS_DATE):
    return stock.stock_on_hand(*_stock(spark, data_dir), as_of)


def stock_count_variance(spark, data_dir, as_of=ANALYSIS_DATE):
    return stock.stock_count_variance(*_stock(spark, data_dir), as_of)


def product_waste(spark, data_dir):
    return stock.product_waste(read_table(spark, data_dir, "products"), *_stock(spark, data_dir))


def stock_cover(spark, data_dir, as_of=ANALYSIS_DATE, window=28):
    return stock.stock_cover(
        read_table(spark, data_dir, "products"), *_stock(spark, data_dir), read_table(spark, data_dir, "order_details"),
        _raw_tx(spark, data_dir), as_of, window,
    )


# Sales, baskets and forecasts


def _stored(spark, df, out, name):
    """Write a table under a job's output folder and return it."""
    df.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def sales_fact(spark, data_dir):
    """Write the line-level sales table to a new folder."""
    rows = sales.sales_fact(*_catalog(spark, data_dir), _raw_tx(spark, data_dir))
    return _stored(spark, rows, new_output_dir(spark, "sales"), "sales_fact")


def product_refund_trend(spark, data_dir):
    return sales.product_refund_trend(*_catalog(spark, data_dir), _raw_tx(spark, data_dir))


def product_margin(spark, data_dir):
    return sales.product_margin(*_catalog(spark, data_dir), _raw_tx(spark, data_dir), read_table(spark, data_dir, "stock_lots"))


def revenue_growth_drivers(spark, data_dir):
    return customers.revenue_growth_drivers(_raw_tx(spark, data_dir))


def products_bought_together(spark, data_dir):
    return baskets.products_bought_together(*_catalog(spark, data_dir))


def winback_audience(spark, data_dir, as_of=ANALYSIS_DATE, inactive_days=90):
    """Write the mailing list of the win-back campaign as a table of its own."""
    rows = customers.winback_audience(
        read_table(spark, data_dir, "customers"), *_catalog(spark, data_dir), _raw_tx(spark, data_dir), as_of, inactive_days
    )
    return _stored(spark, rows, new_output_dir(spark, "winback"), "winback_audience")


def demand_forecast(spark, data_dir, cutoff=FORECAST_CUTOFF, months=3):
    """Forecast the holiday quarter; ``forecast_errors`` beside the result compares it with last year's figures."""
    out = new_output_dir(spark, "forecast")
    units = _stored(spark, demand.monthly_units(*_catalog(spark, data_dir), _raw_tx(spark, data_dir)), out, "monthly_units")
    forecast = _stored(spark, demand.demand_forecast(read_table(spark, data_dir, "products"), units, cutoff, months), out, "demand_forecast")
    _stored(spark, demand.forecast_errors(forecast, units), out, "forecast_errors")
    return forecast


def churn_prediction(spark, data_dir, cutoff=FORECAST_CUTOFF, end=ANALYSIS_DATE):
    """Score all customers at ``cutoff``; ``churn_quality`` beside the result tells how well the scores did until ``end``."""
    out = new_output_dir(spark, "churn")
    scored = _stored(spark, churn.churn_prediction(_raw_tx(spark, data_dir), cutoff, end), out, "churn_prediction")
    _stored(spark, churn.churn_quality(scored), out, "churn_quality")
    return scored.select("customer_id", "churn_score", "returned")
