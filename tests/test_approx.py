"""Approximate reports stay within their stated error of the exact answer."""

import math
import os

from pyspark.sql import functions as F

from tillroll.functions.measures import is_eligible, month_label, month_start
from tillroll.operators.quality import clean_transactions
from tillroll.plans import jobs
from tillroll.sources.tables import read_table


def test_approx_monthly_buyers_within_five_percent(spark, data_root):
    for sub in ("sf0.01", "odd"):
        data = os.path.join(data_root, sub)
        got = {r[0]: r[1] for r in jobs.approx_monthly_buyers(spark, data).collect()}
        tx = clean_transactions(read_table(spark, data, "transactions")).filter(
            is_eligible() & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
        )
        exact = {
            r[0]: r[1]
            for r in tx.groupBy(month_label(month_start("transaction_date")).alias("m"))
            .agg(F.count_distinct("customer_id")).collect()
        }
        assert set(got) == set(exact)
        for month, n in exact.items():
            if n <= 100:
                assert got[month] == n, (month, got[month], n)
            else:
                assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_approx_amount_quantiles_within_one_percent_of_rank(spark, data_root):
    for sub in ("sf0.01", "odd"):
        data = os.path.join(data_root, sub)
        got = {r[0]: r[1:] for r in jobs.approx_amount_quantiles(spark, data).collect()}
        tx = clean_transactions(read_table(spark, data, "transactions")).filter(
            is_eligible() & F.col("amount").isNotNull()
        )
        amounts = {}
        for channel, amount in tx.select("channel", "amount").collect():
            amounts.setdefault(channel, []).append(amount)
        assert set(got) == set(amounts)
        for channel, values in amounts.items():
            values.sort()
            n = len(values)
            for p, value in zip((0.5, 0.9, 0.99), got[channel]):
                want_pos = math.ceil(p * n)
                positions = [i + 1 for i, v in enumerate(values) if v == value]
                assert positions, (channel, p, value)
                assert min(abs(pos - want_pos) for pos in positions) <= 0.01 * n + 1e-9, (channel, p)
            assert got[channel][0] <= got[channel][1] <= got[channel][2]


def test_buyer_sketch_is_exact_for_small_counts(spark):
    # Months with 1..400 made-up buyers each.
    months = spark.range(1, 401).withColumnRenamed("id", "n")
    ids = months.select("n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("c"))
    got = ids.groupBy("n").agg(F.hll_sketch_estimate(F.hll_sketch_agg("c", 14)).alias("e")).collect()
    assert all(r.e == r.n for r in got)


def test_daily_sketches_merge_to_the_monthly_estimate(spark, data_root):
    from tillroll.operators import revenue

    tx = clean_transactions(read_table(spark, os.path.join(data_root, "sf0.01"), "transactions"))
    merged = dict(revenue.approx_buyers_from_sketches(revenue.buyer_sketches(tx)).collect())
    direct = dict(revenue.approx_monthly_buyers(tx).collect())
    assert merged == direct
