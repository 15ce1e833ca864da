"""Edge cases: empty input, SQL exposure, segment boundaries, hot keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import customers, products, quality, revenue, rfm
from tillroll.sources.schemas import ORDER_DETAILS, PRODUCTS, TRANSACTIONS
from tillroll.sources.tables import publish_view, register_tables


def test_empty_table_gives_one_audit_row_and_empty_groups(spark):
    empty = spark.createDataFrame([], TRANSACTIONS)
    assert [tuple(r) for r in quality.data_quality_audit(empty).collect()] == [(0, 0, 0)]
    assert quality.row_count(empty).first()[0] == 0
    assert revenue.channel_payment_performance(empty).count() == 0
    assert revenue.executive_kpis(empty).collect()[0][3:] == (0, 0)


def test_tables_and_views_are_readable_by_sql(spark, golden):
    register_tables(spark, {"payments": golden["tx"]})
    assert spark.sql("SELECT count(*) FROM payments").first()[0] == 13
    publish_view(rfm.rfm_customers(golden["tx"], dt.date(2027, 1, 1)), "rfm_view_test")
    assert spark.sql("SELECT count(*) FROM rfm_view_test WHERE customer_id IS NOT NULL").first()[0] == 5


def test_segment_boundaries(spark):
    df = spark.createDataFrame([(s,) for s in (6, 7, 9, 10, 12, 13, 15)], "t int")
    got = [r[0] for r in df.select(rfm.segment(F.col("t"))).collect()]
    assert got == [
        "At Risk / Churned", "Potential Loyalists", "Potential Loyalists", "Loyal Customers",
        "Loyal Customers", "Champions / VIP", "Champions / VIP",
    ]


def test_purchase_after_as_of_gives_negative_recency(spark):
    row = (1, 1, 9, 1, dt.datetime(2027, 1, 3, 8), "Website", "Cash", "Completed", Decimal("5.00"), Decimal("0.00"))
    tx = spark.createDataFrame([row], TRANSACTIONS)
    assert rfm.rfm_metrics(tx, dt.date(2027, 1, 1)).first()["recency"] == -2


def test_refund_counts_once_per_line_of_the_order(spark):
    tx = spark.createDataFrame(
        [(1, 50, 1, 1, dt.datetime(2026, 5, 1), "Website", "Cash", "Refunded", Decimal("20.00"), Decimal("20.00"))],
        TRANSACTIONS,
    )
    lines = spark.createDataFrame([(1, 50, 7, 1, Decimal("10.00")), (2, 50, 7, 1, Decimal("10.00"))], ORDER_DETAILS)
    cat = spark.createDataFrame([(7, "Gift Box", "Gift Boxes")], PRODUCTS)
    hot = products.refund_hotspots(cat, lines, tx).first()
    assert (hot["total_orders"], hot["total_refund_amount"]) == (2, Decimal("40.00"))
    assert products.allocated_refunds(cat, lines, tx).first()["allocated_refund"] == Decimal("20.00")


def test_top_spender_missing_from_customers_does_not_take_a_place(spark, golden):
    extra = spark.createDataFrame(
        [(99, 999, 77, 1, dt.datetime(2026, 4, 1), "Website", "Cash", "Completed", Decimal("9999.00"), Decimal("0.00"))],
        TRANSACTIONS,
    )
    tx = golden["tx"].unionByName(extra)
    assert 77 in [r[0] for r in rfm.rfm_metrics(tx, dt.date(2027, 1, 1)).collect()]
    top = customers.customer_lifetime_value(golden["customers"], tx, n=3).collect()
    assert [r[0] for r in top] == [1, 2, 3]


def test_hot_customer_is_one_row(spark):
    # One made-up customer holds most rows; results stay whole.
    rows = [
        (i, i, 100 if i % 3 else i, 1, dt.datetime(2026, 1 + i % 12, 2), "In-Store", "Cash", "Completed",
         Decimal("1.00"), Decimal("0.00"))
        for i in range(3000)
    ]
    tx = spark.createDataFrame(rows, TRANSACTIONS).repartition(8)
    got = {r[0]: r[2] for r in rfm.rfm_metrics(tx, dt.date(2027, 1, 1)).collect()}
    assert got[100] == 2000
    assert len(got) == 1001


def test_duplicate_report_compares_whole_rows_with_nulls_equal(spark):
    base = (5, 9, None, 1, dt.datetime(2026, 2, 2), "Website", "Cash", None, Decimal("3.00"), None)
    changed = (6, 9, None, 1, dt.datetime(2026, 2, 2), "Website", "Cash", None, Decimal("3.00"), Decimal("1.00"))
    same = (6, 9, None, 1, dt.datetime(2026, 2, 2), "Website", "Cash", None, Decimal("3.00"), None)
    tx = spark.createDataFrame([base, base, base, changed, same, (7, *base[1:])], TRANSACTIONS)
    got = sorted(tuple(r) for r in quality.duplicate_transaction_report(tx).collect())
    assert got == [(5, 3, True), (6, 2, False)]
