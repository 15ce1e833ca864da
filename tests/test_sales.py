"""Worked answers for line-level sales, baskets, the win-back list and stock cover."""

import datetime as dt
from decimal import Decimal as D

from conftest import money, ts

from tillroll.operators import baskets, customers, products, sales, stock
from tillroll.sources.schemas import CUSTOMERS, ORDER_DETAILS, SCHEMAS, TRANSACTIONS

AS_OF = dt.date(2027, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def payments(spark, *given):
    """id, order, customer, store, time, channel, status, amount, refund"""
    return spark.createDataFrame(
        [(i, o, c, s, when and ts(when), ch, "Cash", st, money(a), money(r)) for i, o, c, s, when, ch, st, a, r in given], TRANSACTIONS
    )


def order_lines(spark, *given):
    return spark.createDataFrame([(*g[:4], money(g[4])) for g in given], ORDER_DETAILS)


def test_sales_fact_takes_the_first_payment_as_a_whole(spark, golden):
    tx = payments(
        spark,
        (9, 1, 70, None, "2026-05-02 10:00", " Website ", "Completed", "10.00", "3.00"),
        (9, 1, 70, None, "2026-05-02 10:00", " Website ", "Completed", "10.00", "3.00"),  # re-sent
        (5, 1, 71, 2, "2026-05-03 10:00", "In-Store", "Completed", "10.00", "0.00"),
        (1, 1, 72, 3, "2026-05-01 10:00", "In-Store", "FAILED ", "10.00", "0.00"),
        (4, 2, 73, 4, None, "In-Store", "Completed", "1.00", None),
        (3, 3, 74, 5, "2026-01-01 00:00", "In-Store", None, "1.00", "1.00"),
    )
    lines = order_lines(spark, (1, 1, 1, 1, "10.00"), (2, 1, 99, 2, "5.00"), (3, 1, None, 1, None), (4, 2, 2, 1, "7.00"), (5, 3, 2, 1, "7.00"), (6, 4, 3, 1, "9.00"))
    day = dt.date(2026, 5, 2)
    assert rows(sales.sales_fact(golden["products"], lines, tx)) == rows(spark.createDataFrame([
        (1, 1, 1, "Oat Cookie", "Cookies", 70, None, day, "Website", 1, D("10.00"), D("4.00")),
        (2, 1, 99, None, None, 70, None, day, "Website", 2, D("5.00"), D("2.00")),
        (3, 1, None, None, None, 70, None, day, "Website", 1, None, D("0.00")),
        (4, 2, 2, "Lemon Tart", "Tarts", 73, 4, None, "In-Store", 1, D("7.00"), D("0.00")),
        (5, 3, 2, "Lemon Tart", "Tarts", None, None, None, None, 1, D("7.00"), D("1.00")),
        (6, 4, 3, "Party Cake", "Cakes", None, None, None, None, 1, D("9.00"), D("0.00")),
    ], sales.sales_fact(golden["products"], lines, tx).schema))


def test_refund_trend_adds_up_to_allocated_refunds(spark, golden):
    trend = sales.product_refund_trend(golden["products"], golden["lines"], golden["tx"]).collect()
    assert (2, "2026-05", "Lemon Tart", D("35.00"), D("30.00"), D("116.67")) in [tuple(r) for r in trend]
    total = {}
    for r in trend:
        total[r.product_id] = total.get(r.product_id, 0) + r.allocated_refund
    assert total == {r.product_id: r.allocated_refund for r in products.allocated_refunds(golden["products"], golden["lines"], golden["tx"]).collect()}


def test_pairs_and_their_lift(spark, golden):
    lines = order_lines(
        spark, (1, 1, 1, 1, "1.00"), (2, 1, 2, 1, "1.00"), (3, 1, 2, 5, "1.00"), (4, 2, 1, 1, "1.00"), (5, 2, 2, 1, "1.00"),
        (6, 2, 3, 1, "1.00"), (7, 3, 1, 1, "1.00"), (8, 4, 77, 1, "1.00"), (9, 5, None, 1, "1.00"), (10, 6, 4, 1, "1.00"),
    )
    assert rows(baskets.products_bought_together(golden["products"], lines)) == [
        (1, 2, 2, 3, 2, D("1.3333")), (1, 3, 1, 3, 1, D("1.3333")), (2, 3, 1, 2, 1, D("2.0000")),
    ]
    assert baskets.products_bought_together(golden["products"], lines.limit(0)).count() == 0


def test_pairs_of_a_huge_order_are_bounded_by_the_catalog(spark, golden):
    one = spark.range(200_000).selectExpr("id AS order_detail_id", "7L AS order_id", "id % 4 + 1 AS product_id", "1 AS quantity", "CAST(1 AS decimal(18,2)) AS line_total")
    found = rows(baskets.products_bought_together(golden["products"], one))
    assert len(found) == 6
    assert {r[2:] for r in found} == {(1, 1, 1, D("1.0000"))}


def test_winback_list_has_every_address_and_the_best_product(spark, golden):
    people = [(7, "A", "B", e, "X", "ON") for e in (" Kim@Example.com ", "kim@example.com", "k2@example.com", "no-at", "a@b@c", "@x", None)]
    tx = payments(
        spark, (1, 1, 7, 1, "2026-10-02 23:59", "In-Store", "Completed", "5.00", None), (2, 1, 7, 1, "2026-10-01 00:00", "In-Store", "Completed", "6.00", None),
        (3, 2, 7, 1, "2026-12-30 00:00", "In-Store", "Cancelled", "9.00", None), (4, 3, 8, 1, "2026-10-03 00:00", "In-Store", "Completed", "9.00", None),
    )
    lines = order_lines(spark, (1, 1, 3, 2, "1.00"), (2, 1, 2, 2, "1.00"), (3, 1, 99, 50, "1.00"), (4, 2, 1, 50, "1.00"))
    got = customers.winback_audience(spark.createDataFrame([*people, (8, "C", "D", "c@d", "X", "ON")], CUSTOMERS), golden["products"], lines, tx, AS_OF)
    assert rows(got) == [(7, "k2@example.com", 91, D("11.00"), 2), (7, "kim@example.com", 91, D("11.00"), 2)]


def test_stock_cover_lists_the_whole_catalog(spark, golden):
    lots = [(1, 1, 1, 1, dt.date(2026, 12, 1), None, 50, None), (2, 2, 1, 1, dt.date(2026, 12, 1), dt.date(2026, 12, 31), 9, None), (3, 2, 2, 1, dt.date(2026, 12, 1), AS_OF, 8, None)]
    moves = [(1, 1, ts("2026-12-05 10:00"), " ISSUE", 6)]
    tx = payments(
        spark, (1, 1, 7, 1, "2026-12-04 00:00", "In-Store", "Completed", "5.00", None), (2, 1, 7, 1, "2026-12-09 00:00", "In-Store", "Completed", "5.00", None),
        (3, 2, 7, 1, "2026-12-03 23:59", "In-Store", "Completed", "5.00", None), (4, 2, 7, 1, "2026-12-20 00:00", "In-Store", "Completed", "5.00", None),
    )
    lines = order_lines(spark, (1, 1, 1, 3, "1.00"), (2, 2, 1, 100, "1.00"), (3, 1, 3, -1, "1.00"))
    got = stock.stock_cover(
        golden["products"], spark.createDataFrame(lots, SCHEMAS["stock_lots"]), spark.createDataFrame(moves, SCHEMAS["stock_movements"]), lines, tx, AS_OF
    )
    assert rows(got) == [
        (1, "Oat Cookie", 44, 3, D("410.67")), (2, "Lemon Tart", 8, 0, None), (3, "Party Cake", 0, -1, None), (4, "Scone", 0, 0, None),
    ]
