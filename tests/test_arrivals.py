"""Worked answers for the late-arrival, delivery-delay, relaunch, channel-mix and basket reports.

The shared test tables carry one relaunched name, so these small hand-made
tables also exercise late payments, restated months, missing stores and regions, unknown suppliers and unpaid orders.
"""

import datetime as dt
from decimal import Decimal

from conftest import money, ts

from tillroll.operators import logistics, products, quality
from tillroll.sources.schemas import ORDER_DETAILS, PAYMENT_RECEIPTS, PRODUCTS, SHIPMENTS, STORES, SUPPLIERS, TRANSACTIONS


def _tx(spark, rows):
    return spark.createDataFrame(
        [(i, o, c, s, ts(d) if d else None, ch, pm, st, money(a), money(r))
         for i, o, c, s, d, ch, pm, st, a, r in rows],
        TRANSACTIONS,
    )


def _payment(i, d, amount, order=1, status="Completed", store=1, refund="0.00"):
    return (i, order, 1, store, d, "In-Store", "Cash", status, amount, refund)


def test_late_arrivals_per_month(spark):
    tx = _tx(spark, [
        _payment(1, "2026-01-10 10:00", "10.00"),
        _payment(2, "2026-01-30 12:00", "5.00"),
        _payment(2, "2026-01-30 12:00", "5.00"),
        _payment(3, "2026-01-05 00:00", None),
        _payment(4, "2026-02-03 08:00", "7.00"),
        _payment(5, None, "1.00"),
        _payment(6, "2026-02-10 00:00", "2.00"),
    ])
    arrived = [(1, "2026-01-10 23:59"), (2, "2026-02-03 09:00"), (3, "2026-01-06 00:00"), (4, None), (5, "2026-02-01 00:00")]
    receipts = spark.createDataFrame([(i, when and ts(when)) for i, when in arrived], PAYMENT_RECEIPTS)
    got = [tuple(r) for r in quality.late_arrival_profile(tx, receipts).collect()]
    assert got == [
        ("2026-01", 3, 2, Decimal("5.00"), Decimal("2.50"), 4, 1),
        ("2026-02", 2, 0, None, None, None, 0),
    ]


def test_delivery_delay_by_region(spark):
    opened = dt.date(2020, 1, 1)
    stores = spark.createDataFrame(
        [(1, "S1", "C", "P", "East", opened), (2, "S2", "C", "P", None, opened)], STORES
    )
    suppliers = spark.createDataFrame([(10, "A", "Courier", "C"), (11, "B", "Dairy", "C")], SUPPLIERS)
    tx = _tx(spark, [
        # Order 100 was paid at two stores: the smallest store id counts.
        _payment(1, "2026-01-01 00:00", "1.00", order=100, store=2),
        _payment(2, "2026-01-01 00:00", "1.00", order=100, store=1),
        _payment(3, "2026-01-01 00:00", "1.00", order=101, store=2),
        _payment(4, "2026-01-01 00:00", "1.00", order=102, store=None),
    ])
    d = dt.date
    shipments = spark.createDataFrame([
        (1, 100, 10, d(2026, 1, 1), d(2026, 1, 4), "Delivered"),
        (1, 100, 10, d(2026, 1, 1), d(2026, 1, 4), "Delivered"),
        (2, 100, 10, d(2026, 1, 1), None, " delayed "),
        (3, 100, 11, d(2026, 1, 2), d(2026, 1, 3), "DELIVERED"),
        (4, 101, 10, d(2026, 1, 5), None, "Lost"),
        (5, 102, 10, d(2026, 1, 5), d(2026, 1, 6), "Returned"),
        (6, 103, 99, d(2026, 1, 5), None, None),
    ], SHIPMENTS)
    got = [tuple(r) for r in logistics.delivery_delay_by_region(stores, suppliers, tx, shipments).collect()]
    assert got == [
        ("East", "Courier", 2, 1, Decimal("3.00"), 1, 0, 0, Decimal("50.00")),
        ("East", "Dairy", 1, 1, Decimal("1.00"), 0, 0, 0, Decimal("0.00")),
        (None, "Courier", 2, 0, None, 0, 1, 1, Decimal("50.00")),
        (None, None, 1, 0, None, 0, 0, 0, Decimal("0.00")),
    ]


def test_hot_order_parcels_are_counted_once_each(spark):
    opened = dt.date(2020, 1, 1)
    stores = spark.createDataFrame([(1, "S1", "C", "P", "East", opened)], STORES)
    suppliers = spark.createDataFrame([(10, "A", "Courier", "C")], SUPPLIERS)
    tx = _tx(spark, [_payment(1, "2026-01-01 00:00", "1.00", order=100, store=1)])
    d = dt.date
    parcels = [(i, 100, 10, d(2026, 1, 1), d(2026, 1, 3), "Delivered") for i in range(3000)]
    shipments = spark.createDataFrame(parcels + parcels[:500], SHIPMENTS).repartition(8)
    got = [tuple(r) for r in logistics.delivery_delay_by_region(stores, suppliers, tx, shipments).collect()]
    assert got == [("East", "Courier", 3000, 3000, Decimal("2.00"), 0, 0, 0, Decimal("0.00"))]


def test_relaunch_comparison(spark):
    catalog = spark.createDataFrame(
        [(1, "Gift Box", "Seasonal"), (2, "Gift Box", "Seasonal"), (3, "Cookie", "Cookies")], PRODUCTS
    )
    tx = _tx(spark, [
        _payment(1, "2026-01-10 10:00", "40.00", order=500, refund="10.00"),
        _payment(2, "2026-02-01 10:00", "20.00", order=501, status="Failed"),
        _payment(3, "2026-03-05 10:00", "20.00", order=501),
        _payment(4, "2026-01-02 10:00", "5.00", order=502, status="Failed"),
        # A refund on a failed payment still counts toward the order's refunds.
        _payment(5, "2026-01-20 10:00", "15.00", order=503, refund="5.00"),
        _payment(6, "2026-01-21 10:00", "15.00", order=503, status="Failed", refund="10.00"),
    ])
    lines = spark.createDataFrame([
        (1, 500, 1, 2, Decimal("30.00")),
        (2, 500, 3, 1, Decimal("10.00")),
        (3, 501, 2, 4, Decimal("20.00")),
        (4, 502, 1, 1, Decimal("5.00")),
        (5, 503, 2, 1, Decimal("15.00")),
    ], ORDER_DETAILS)
    got = [tuple(r) for r in products.product_relaunch_comparison(catalog, lines, tx).collect()]
    assert got == [
        ("Gift Box", "2026-01", 1, "2026-01", 1, 2, Decimal("30.00"), Decimal("7.50")),
        ("Gift Box", "2026-01", 2, "2026-01", 1, 1, Decimal("15.00"), Decimal("15.00")),
        ("Gift Box", "2026-03", 2, "2026-01", 1, 4, Decimal("20.00"), Decimal("0.00")),
    ]


def test_category_channel_mix(spark):
    catalog = spark.createDataFrame(
        [(1, "Gift Box", "Seasonal"), (2, "Cookie", "Cookies"), (3, "Tin", None)], PRODUCTS
    )

    def pay(i, order, d, channel, status="Completed"):
        return (i, order, 1, 1, d, channel, "Cash", status, "10.00", "0.00")

    tx = quality.clean_transactions(_tx(spark, [
        # The failed in-store attempt does not count: the order is a website sale.
        pay(1, 600, "2026-01-01 09:00", "In-Store", status="Failed"),
        pay(2, 600, "2026-01-01 10:00", " Website "),
        pay(2, 600, "2026-01-01 10:00", " Website "),
        # Split across channels: the first eligible payment decides.
        pay(3, 601, "2026-01-05 10:00", "In-Store"),
        pay(4, 601, "2026-02-05 10:00", "Mobile App"),
        pay(5, 602, "2026-01-07 10:00", "In-Store", status="Cancelled"),
    ]))
    lines = spark.createDataFrame([
        (1, 600, 1, 2, Decimal("30.00")),
        (2, 600, 2, 1, Decimal("10.00")),
        (3, 601, 1, 1, Decimal("10.00")),
        (4, 601, 3, 1, Decimal("4.00")),
        (5, 602, 1, 9, Decimal("90.00")),
    ], ORDER_DETAILS)
    got = [tuple(r) for r in products.category_channel_mix(catalog, lines, tx).collect()]
    assert got == [
        ("2026-01", None, "In-Store", 1, 1, Decimal("4.00"), Decimal("100.00")),
        ("2026-01", "Cookies", "Website", 1, 1, Decimal("10.00"), Decimal("100.00")),
        ("2026-01", "Seasonal", "In-Store", 1, 1, Decimal("10.00"), Decimal("25.00")),
        ("2026-01", "Seasonal", "Website", 1, 2, Decimal("30.00"), Decimal("75.00")),
    ]


def test_basket_size_by_channel(spark):
    def pay(i, order, d, channel, status="Completed"):
        return (i, order, 1, 1, d, channel, "Cash", status, "10.00", "0.00")

    tx = quality.clean_transactions(_tx(spark, [
        pay(1, 600, "2026-01-01 09:00", "In-Store", status="Failed"),
        pay(2, 600, "2026-01-01 10:00", " Website "),
        pay(2, 600, "2026-01-01 10:00", " Website "),
        pay(3, 601, "2026-01-05 10:00", "In-Store"),
        pay(4, 601, "2026-02-05 10:00", "Mobile App"),
        pay(5, 602, "2026-01-07 10:00", "In-Store", status="Cancelled"),
        # Paid but without lines: no basket to measure.
        pay(6, 603, "2026-01-08 10:00", "In-Store"),
    ]))
    lines = spark.createDataFrame([
        (1, 600, 1, 2, Decimal("30.00")),
        (2, 600, 2, 1, Decimal("10.00")),
        (3, 601, 1, 1, Decimal("10.00")),
        (4, 601, 3, 1, Decimal("4.00")),
        (5, 602, 1, 9, Decimal("90.00")),
    ], ORDER_DETAILS)
    got = [tuple(r) for r in products.basket_size_by_channel(lines, tx).collect()]
    assert got == [
        ("In-Store", 1, 2, 2, Decimal("14.00"), Decimal("2.00"), Decimal("2.00"), Decimal("14.00")),
        ("Website", 1, 2, 3, Decimal("40.00"), Decimal("2.00"), Decimal("3.00"), Decimal("40.00")),
    ]
