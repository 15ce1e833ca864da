"""Bit-plane clustering against plain whole-number arithmetic."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from tillroll.llm.centroids import cluster_vectors, dot_products, pack, plane_weights, unpack

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def brute_force(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, own in groups.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    sums = [sum(d for _, d, n in found if n == c) for c in range(k)]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, sums[n], sum(sums), names[n]) for i, d, n in found)


def made_up(n=120):
    r = random.Random(2)
    rows = [(i, [r.gauss(i % 3, 0.6) for _ in range(64)], "x") for i in range(n)]
    nan, half = float("nan"), [0.5] * 63
    odd = [(900, None, ""), (901, half, ""), (902, [*half, None], ""), (903, [*half, nan], ""), (904, [*half, -math.inf], ""), (905, [], "")]
    return [*rows, *rows[:9], (906, [0.0] * 64, ""), (907, [-50.0] * 64, ""), *odd]


def test_planes_give_exact_products():
    r = np.random.default_rng(4)
    a, b = r.integers(-3000, 3000, (50, 64)), r.integers(-4096, 4096, (6, 64))
    assert (dot_products(pack(a, 13), pack(b, 13)) == a @ b.T).all()
    assert (sum(w * unpack(p).astype(int) for p, w in zip(pack(a, 13).T, plane_weights(13), strict=True)) == a).all()


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_match_plain_arithmetic(spark, rounds):
    rows = made_up()
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), rounds=rounds)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, rounds=rounds)


def test_given_vectors(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet"))
    got = cluster_vectors(vectors).collect()
    assert sorted(map(tuple, got)) == brute_force([(v.vec_id, v.embedding) for v in vectors.collect()])


def test_few_vectors_and_large_ones(spark):
    few = spark.createDataFrame(made_up(3)[:3], SCHEMA)
    assert {row.distance for row in cluster_vectors(few).collect()} == {0}
    assert cluster_vectors(few.limit(0)).count() == 0
    with pytest.raises(ValueError, match="at most"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, "")], SCHEMA))
