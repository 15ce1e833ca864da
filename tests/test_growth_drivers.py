"""Yearly revenue drivers of a few made-up customers, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from tillroll.operators.customers import revenue_growth_drivers


def test_each_driver_once(spark):
    paid = [
        (1, 2024, 10), (1, 2025, 15),  # grown
        (2, 2024, 10), (2, 2025, 4),  # shrunk
        (3, 2024, 7),  # lost in 2025
        (4, 2025, 9), (None, 2025, 2), (100, 2024, 1),  # new; unidentified
        (5, 2022, 3), (5, 2025, 6),  # returned; 2023 has no payments, so 2024 is left out
    ]
    rows = [(c, dt.datetime(y, 3, 1), "Paid", D(a)) for c, y, a in paid] + [(1, dt.datetime(2025, 1, 1), " failed", D(99))]
    tx = spark.createDataFrame(rows, "customer_id long, transaction_date timestamp, payment_status string, amount decimal(18,2)")
    got = sorted(tuple(r) for r in revenue_growth_drivers(tx).collect())
    assert got == [
        (2025, "Grown", 1, D(10), D(15), D(5)),
        (2025, "Lost", 1, D(7), D(0), D(-7)),
        (2025, "New", 1, D(0), D(9), D(9)),
        (2025, "Returned", 1, D(0), D(6), D(6)),
        (2025, "Shrunk", 1, D(10), D(4), D(-6)),
        (2025, "Unidentified", None, D(1), D(2), D(1)),
    ]
