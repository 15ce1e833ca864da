"""Shards against a plain implementation of the jumps, and the laws they keep."""

import zlib
from collections import Counter, defaultdict

import xxhash

from tillroll.llm.sharding import jump_shard, shard_manifest, write_shards


def plain_shard(key, shards):
    """Follow the jumps of one 64-bit key."""
    at = 0
    while True:
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        draw = ((xxhash.xxh64_intdigest(at.to_bytes(4, "little"), seed) >> 11) + 1) / (1 << 53)
        ahead = int((at + 1) / draw)
        if ahead >= shards:
            return at
        at = ahead


def test_jumps_match_plain_code(spark):
    ids = spark.range(-500, 1500)
    for shards in (1, 2, 7, 300):
        got = {r.id: r.s for r in ids.select("id", jump_shard([ids.id], shards).alias("s")).collect()}
        assert got == {k: plain_shard(k, shards) for k in got}


def test_manifest_is_balanced_gapless_and_moves_rows_only_into_the_new_shard(spark):
    rows = spark.range(8000).selectExpr("id AS doc_id", "repeat('é', CAST(id % 5 AS INT)) AS text", "1 AS size", "2 AS shard")
    got = shard_manifest(rows, 16).collect()
    assert len(got) == 8000
    slots = defaultdict(list)
    for r in got:
        text = ("é" * (r.doc_id % 5)).encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 1, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(400 < len(slots[s]) < 600 for s in range(16))
    assert 350 < Counter(r.grown_shard for r in got)[16] < 600


def test_odd_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, None), (None, ""), (5, "a"), (5, "a"), (6, None)]
    got = shard_manifest(spark.createDataFrame(rows, schema), 3).collect()
    assert len(got) == 5
    assert len({(r.shard, r.slot) for r in got}) == 5
    assert len({r.shard for r in got if r.doc_id is None}) == 1
    assert {(r.size, r.text_crc32) for r in got if r.doc_id != 5} == {(1, 0)}
    assert shard_manifest(spark.createDataFrame([], schema), 3).count() == 0


def test_written_shards_hold_every_row_once(spark, scratch):
    rows = spark.range(300).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    write_shards(rows, ["doc_id"], 4, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(r.doc_id for r in back.collect()) == list(range(300))
    assert back.where(back.shard != jump_shard([back.doc_id], 4)).count() == 0
