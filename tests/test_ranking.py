"""Distributed NTILE equals its single-partition window form."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import exact_ntile, tile_of


@pytest.mark.parametrize("n,k", [(1, 5), (3, 5), (7, 5), (10, 3), (23, 5), (60, 10), (500, 5)])
def test_exact_ntile_matches_window_ntile(spark, n, k):
    rnd = random.Random(n * 31 + k)
    rows = [(i, rnd.choice([None, rnd.randint(0, 4)])) for i in range(n)]
    # Spread rows over several partitions, out of order.
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc_nulls_first()]
    got = {r["id"]: r["t"] for r in exact_ntile(df, k, order, "t").collect()}
    want = {r["id"]: r["t"] for r in df.withColumn("t", F.ntile(k).over(Window.orderBy(*order))).collect()}
    assert got == want


def test_small_tables_use_first_tiles(spark):
    df = spark.range(1, 8).withColumnRenamed("id", "rn")
    got = [r[0] for r in df.select(tile_of(F.col("rn"), F.lit(7), 5)).collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]
    df3 = spark.range(1, 4).withColumnRenamed("id", "rn")
    assert [r[0] for r in df3.select(tile_of(F.col("rn"), F.lit(3), 5)).collect()] == [1, 2, 3]


def test_exact_ntile_needs_no_single_partition_window_over_rows(spark):
    df = spark.range(0, 1000).withColumn("v", F.col("id") % 13)
    out = exact_ntile(df, 5, [F.col("v").asc(), F.col("id").asc()], "t")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ntile" not in plan.lower()


def test_tiles_do_not_change_between_evaluations(spark):
    # Many ties on the value: the tie-break by id must hold in every run.
    df = spark.range(0, 5000).withColumn("v", (F.col("id") * 7919) % 3).repartition(9)
    order = [F.col("v").asc(), F.col("id").asc()]
    tiled = exact_ntile(df, 5, order, "t")
    first = sorted(tuple(r) for r in tiled.collect())
    second = sorted(tuple(r) for r in tiled.collect())
    again = sorted(tuple(r) for r in exact_ntile(df.repartition(3), 5, order, "t").collect())
    assert first == second == again
