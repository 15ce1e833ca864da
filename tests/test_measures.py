"""Exact rounding, eligibility and label cleaning."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillroll.functions.measures import clean_label, is_eligible, ratio, truncated_mean


def _exact(n, d, factor):
    if d == 0:
        return None
    return (Decimal(factor) * n / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_ratio_matches_exact_decimal_division(spark):
    rnd = random.Random(7)
    cases = []
    for _ in range(3000):
        n = Decimal(rnd.randint(-10**7, 10**7)) / 100
        d = Decimal(rnd.choice([rnd.randint(-10**5, 10**5), rnd.randint(1, 300), 0])) / 100
        cases.append((n, d))
    # Values sitting just below and exactly on a rounding boundary.
    cases += [(Decimal("0.05"), Decimal("1000.00")), (Decimal("4.99"), Decimal("1000.00")),
              (Decimal("-0.05"), Decimal("1000.00")), (Decimal("1.00"), Decimal("3.00"))]
    df = spark.createDataFrame(cases, "n decimal(28,2), d decimal(28,2)")
    got = df.select("n", "d", ratio("n", "d").alias("r"), ratio("n", "d", factor=100).alias("p")).collect()
    for n, d, r, p in got:
        assert r == _exact(n, d, 1), (n, d, r)
        assert p == _exact(n, d, 100), (n, d, p)


def test_mean_of_many_zeros_is_not_rounded_up(spark):
    df = spark.createDataFrame([(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000, "a decimal(18,2)")
    assert df.agg(ratio(F.sum("a"), F.count("a"))).first()[0] == Decimal("0.00")


def test_over_refund_percentage_is_kept(spark):
    df = spark.createDataFrame([(Decimal("10.00"), Decimal("1.00"))], "r decimal(18,2), a decimal(18,2)")
    assert df.select(ratio("r", "a", factor=100)).first()[0] == Decimal("1000.00")


def test_truncated_mean(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "f long")
    assert df.agg(truncated_mean(F.sum("f"), F.count("f"))).first()[0] == Decimal("1.0")


def test_clean_label_trims_spaces_only(spark):
    df = spark.createDataFrame([("  In-Store ",), ("Website\t",), ("Mobile  App",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_label("s")).collect()]
    assert got == ["In-Store", "Website\t", "Mobile  App", None]
    again = df.select(clean_label(clean_label("s"))).collect()
    assert [r[0] for r in again] == got


def test_eligibility_folds_case_and_spaces(spark):
    statuses = ["Completed", "FAILED", "failed", "Cancelled ", " cancelled", "Refunded", "Pending", "Weird", None]
    df = spark.createDataFrame([(s,) for s in statuses], "payment_status string")
    kept = [r[0] for r in df.filter(is_eligible()).collect()]
    assert kept == ["Completed", "Refunded", "Pending", "Weird"]


def test_excluded_statuses_can_be_changed(spark):
    df = spark.createDataFrame([("Pending",), ("PENDING ",), ("Failed",), (None,)], "payment_status string")
    kept = [r[0] for r in df.filter(is_eligible(excluded=("Failed", "Cancelled", "Pending"))).collect()]
    assert kept == []
    kept = [r[0] for r in df.filter(is_eligible(excluded=("Failed",))).collect()]
    assert kept == ["Pending", "PENDING "]
