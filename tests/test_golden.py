"""Worked answers on the small hand-made payment table (see conftest)."""

import datetime as dt
from decimal import Decimal as D

from tillroll.operators import cohorts, customers, products, quality, revenue, rfm, stores

AS_OF = dt.date(2027, 1, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_audit_counts(golden):
    assert rows(quality.data_quality_audit(golden["tx"])) == [(13, 2, 2)]


def test_eligible_rows(golden):
    ids = sorted(r[0] for r in rows(quality.eligible_transactions(golden["tx"])))
    assert ids == list(range(1, 11))


def test_channel_payment_performance(golden):
    got = rows(revenue.channel_payment_performance(quality.clean_transactions(golden["tx"])))
    assert got == [
        ("Website", "Credit Card", 3, D("350.00"), D("10.00"), D("340.00"), D("2.86"), D("116.67")),
        ("In-Store", "Credit Card", 3, D("180.00"), D("0.00"), D("180.00"), D("0.00"), D("60.00")),
        ("In-Store", "Cash", 2, D("50.01"), D("40.00"), D("10.01"), D("79.98"), D("25.01")),
        ("Third-Party Delivery", "Gift Card", 1, D("0.00"), D("0.00"), D("0.00"), None, D("0.00")),
        ("Mobile App", "Debit Card", 1, D("90.00"), None, None, None, D("90.00")),
    ]


def test_monthly_sales_trend(golden):
    got = {r[0]: r[1:] for r in rows(revenue.monthly_sales_trend(golden["tx"]))}
    assert len(got) == 6
    assert got["2026-03"] == (3, D("110.01"), D("40.00"), D("70.01"), D("36.67"))
    assert got["2026-10"] == (2, D("160.00"), D("10.00"), D("150.00"), D("80.00"))


def test_rfm_customers(golden):
    got = sorted(rows(rfm.rfm_customers(golden["tx"], AS_OF)), key=lambda r: (r[0] is not None, r[0] or 0))
    assert got == [
        (None, 214, 1, D("20.00"), 2, 1, 2, 5, "At Risk / Churned"),
        (1, 1, 3, D("400.00"), 5, 5, 5, 15, "Champions / VIP"),
        (2, 90, 2, D("150.00"), 4, 4, 4, 12, "Loyal Customers"),
        (3, 91, 1, D("90.00"), 3, 1, 3, 7, "Potential Loyalists"),
        (4, 306, 1, D("10.01"), 1, 2, 1, 4, "At Risk / Churned"),
        (5, 334, 1, D("0.00"), 1, 3, 1, 5, "At Risk / Churned"),
    ]


def test_rfm_segment_summary(golden):
    got = rows(rfm.rfm_segment_summary(rfm.rfm_customers(golden["tx"], AS_OF)))
    assert len(got) == 4
    assert got[-1] == ("At Risk / Churned", 2, D("10.00"), D("1.0"))


def test_top_products_by_revenue(golden):
    got = [(r[0], r[3], r[4], r[5]) for r in rows(products.top_products_by_revenue(golden["products"], golden["lines"]))]
    assert got == [(3, 1, 4, D("200.00")), (1, 2, 3, D("150.00")), (2, 3, 15, D("150.00"))]


def test_store_performance(golden):
    got = [(r[0], r[2], r[3], r[4]) for r in rows(stores.store_performance(golden["stores"], golden["tx"]))]
    assert got == [(2, 3, D("350.00"), D("116.67")), (1, 6, D("320.01"), D("53.34"))]


def test_regional_performance(golden):
    got = rows(stores.regional_performance(golden["stores"], golden["tx"]))
    assert got == [("Ontario", 1, 3, D("350.00"), D("116.67")), ("Atlantic", 1, 6, D("320.01"), D("53.34"))]


def test_regions_add_up_their_stores_and_keep_a_null_region(spark, golden):
    places = golden["stores"].selectExpr("store_id", "IF(store_id = 2, NULL, region) AS region")
    assert {r[0]: r[1:] for r in rows(stores.regional_performance(places, golden["tx"]))} == {
        None: (1, 3, D("350.00"), D("116.67")), "Atlantic": (1, 6, D("320.01"), D("53.34")),
    }
    places = golden["stores"].selectExpr("store_id", "'East' AS region")
    assert rows(stores.regional_performance(places, golden["tx"])) == [("East", 2, 9, D("670.01"), D("74.45"))]


def test_customer_lifetime_value(golden):
    got = rows(customers.customer_lifetime_value(golden["customers"], golden["tx"]))
    assert [r[0] for r in got] == [1, 2, 3, 4, 5]
    assert got[0] == (1, "AdaLane", "Halifax", 3, D("400.00"), dt.date(2026, 12, 31))
    assert got[2][1] == "Kim"


def test_refund_hotspots_count_whole_order_refund_per_line(golden):
    got = [(r[0], r[3], r[4], r[5]) for r in rows(products.refund_hotspots(golden["products"], golden["lines"], golden["tx"]))]
    assert got == [(2, 4, D("85.00"), D("42.50")), (1, 3, D("40.00"), D("20.00"))]


def test_churn_risk_keeps_strictly_more_than_90_days(golden):
    got = [(r[0], r[3], r[4], r[5]) for r in rows(customers.churn_risk(golden["customers"], golden["tx"], AS_OF))]
    assert got == [
        (3, dt.datetime(2026, 10, 2, 18, 0), 91, D("90.00")),
        (4, dt.datetime(2026, 3, 1, 0, 0), 306, D("10.01")),
        (5, dt.datetime(2026, 2, 1, 0, 0), 334, D("0.00")),
    ]


def test_cohort_retention(golden):
    assert rows(cohorts.cohort_retention(golden["tx"])) == [
        ("2026-01", "2026-01", 2), ("2026-01", "2026-03", 1), ("2026-01", "2026-10", 1),
        ("2026-01", "2026-12", 1), ("2026-02", "2026-02", 1), ("2026-03", "2026-03", 1),
        ("2026-10", "2026-10", 1),
    ]


def test_executive_kpis(golden):
    assert rows(revenue.executive_kpis(quality.clean_transactions(golden["tx"]))) == [
        (D("670.01"), D("50.00"), D("620.01"), 9, 5)
    ]


def test_allocated_refunds_do_not_double_count(golden):
    got = dict((r[0], r[2]) for r in rows(products.allocated_refunds(golden["products"], golden["lines"], golden["tx"])))
    # Order 102 refunds 40.00 split 50/50 over products 1 and 2; order 105
    # refunds 10.00 on product 2; order 111 refunds 35.00 on product 2.
    assert got == {1: D("20.00"), 2: D("65.00"), 3: D("0.00")}
