"""Exact duplicates by composable polynomial fingerprints.

A text is a polynomial whose coefficients are its bytes. Chunks are hashed
on their own and combined: the hash of two parts is the first, shifted by the
length of the second, plus the second. So even a huge text is hashed piece by
piece. Texts with equal fingerprints are then compared chunk by chunk, and
only texts whose every byte agrees count as equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.linking import matching

#: Two primes below 2^31 and a base for each; together they give 62 bits.
PRIMES, BASES = (2147483647, 2147483629), (1000003, 998244353)

#: Bytes that are hashed in one product, and bytes compared as one piece.
CHUNK, PIECE = 1024, 1 << 16

#: Space, and the control characters tab to carriage return.
BLANKS = bytes([32, *range(9, 14)])


_DESCENDING = [
    np.array([pow(b, CHUNK - 1 - i, p) for i in range(CHUNK)], dtype=np.float64)
    for b, p in zip(BASES, PRIMES, strict=True)
]


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """Fingerprint of two joined texts from those of its parts."""
    return tuple(
        (a * pow(b, right_length, p) + c) % p for a, c, b, p in zip(left, right, BASES, PRIMES, strict=True)
    )


def fingerprint(text: bytes) -> tuple[int, ...]:
    """Both hashes of a text, 1 MB at a time."""
    whole = (0,) * len(PRIMES)
    for start in range(0, len(text), CHUNK * CHUNK):
        part = text[start : start + CHUNK * CHUNK]
        lead = -len(part) % CHUNK  # leading zeros change nothing
        rows = np.frombuffer(bytes(lead) + part, dtype=np.uint8).reshape(-1, CHUNK).astype(np.float64)
        hashes = []
        for powers, base, prime in zip(_DESCENDING, BASES, PRIMES, strict=True):
            value, shift = 0, pow(base, CHUNK, prime)
            for chunk in (rows @ powers).astype(np.int64).tolist():  # exact: sums stay below 2^49
                value = (value * shift + chunk) % prime
            hashes.append(value)
        whole = combine(whole, tuple(hashes), len(part))
    return whole


def _describe(drop: bytes, hashed: Callable) -> Callable:
    fields = [(name, pa.int64()) for name in ("id", "print", "bytes", "points")] + [("text_sha256", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text in zip(batch.column("id"), batch.column("text"), strict=True):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept = raw.translate(None, drop)
                high, low = hashed(kept)
                points = len(raw) - int(np.count_nonzero((np.frombuffer(raw, dtype=np.uint8) & 0xC0) == 0x80))
                out.append((key.as_py(), high << 31 | low, len(kept), points, hashlib.sha256(kept).hexdigest()))
            yield _batch(out, fields)

    return run


def _pieces(drop: bytes, hashed: Callable) -> Callable:
    fields = [("print", pa.int64()), ("bytes", pa.int64()), ("at", pa.int64()), ("piece", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for text in batch.column("text"):
                kept = text.as_buffer().to_pybytes().translate(None, drop) if text.is_valid else b""
                high, low = hashed(kept)
                for start in range(0, len(kept), PIECE):
                    piece = kept[start : start + PIECE]
                    out.append((high << 31 | low, len(kept), start, piece))
                    held += len(piece)
                    if held >= 1 << 24:
                        yield _batch(out, fields)
                        out, held = [], 0
            yield _batch(out, fields)

    return run


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields]
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    drop: bytes = BLANKS,
    hashed: Callable[[bytes], tuple[int, int]] = fingerprint,
) -> DataFrame:
    """Group documents whose texts are equal once all bytes in ``drop`` are deleted.

    Returns one row per input row: the id, ``keep_id`` (the id of the row of
    its group that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without the dropped bytes). The row with the most code points in its
    original text stays, then the one with the smallest id; null ids come
    last. Of fully repeated rows one is kept. A null text counts as empty.
    Other columns are ignored.
    ``hashed`` gives two numbers below 2^31 for the bytes of a text.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = source.mapInArrow(_describe(drop, hashed), "id long, print long, bytes long, points long, text_sha256 string")
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    order = F.struct(-F.col("points"), F.col("id").isNull(), "id", "row")
    key = ["print", "bytes"]
    groups = rows.groupBy(key).agg(F.count("*").alias("group_size"), F.min(order).alias("best")).checkpoint()

    # Equal pieces collapse before they are shuffled; a second one at the same place tells texts apart.
    repeated = groups.where("group_size > 1 AND bytes > 0").select(key)
    known = F.coalesce("id", F.lit(-(1 << 63))).alias("id")
    copies = rows.join(repeated, key, "left_semi").select(known).distinct().checkpoint()
    copies = matching(source.select(known, "text"), copies, "id")
    pieces = copies.mapInArrow(_pieces(drop, hashed), "print long, bytes long, at long, piece binary").distinct()
    differ = pieces.groupBy(*key, "at").count().where("count > 1").select(key).distinct().checkpoint()

    # Different texts under one fingerprint: all but never, and told apart by their digests.
    apart = matching(rows, differ, key)
    apart = apart.groupBy(*key, "text_sha256").agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
    groups = groups.join(differ, key, "left_anti").withColumn("text_sha256", F.lit(None).cast("string"))
    groups = groups.unionByName(apart).withColumnRenamed("text_sha256", "only")
    same = [rows[k] == groups[k] for k in key] + [groups["only"].isNull() | (groups["only"] == rows["text_sha256"])]
    return rows.join(groups, same).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )
