"""Which of very many 64-bit keys occur often enough, as a filter of fixed size.

Most keys of a large corpus occur once, so moving each of them with its owner
is wasted work. Here tasks send their keys without owners, five bytes each and
grouped into buckets. Each bucket is counted on its own, and the keys that
reach the minimum set a bit of a filter that goes back to the tasks. A false
hit lets a rare key through; no frequent key is ever missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Keys that a task holds before it sends them on.
_PACKED = 4 << 20

SCHEMA = "bucket int, keys binary, times binary"


def new_filter(bits: int) -> np.ndarray:
    """An empty filter of 2^``bits`` bits."""
    return np.zeros(1 << (bits - 6), dtype=np.uint64)


def _unused_bits(known: np.ndarray) -> np.uint64:
    """By how many bits a key is shifted to get its place in a filter."""
    return np.uint64(65 - (64 * len(known)).bit_length())


def is_known(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> _unused_bits(known)
    return (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def bucket_bits(spark: SparkSession) -> int:
    """Leading bits that name a bucket: a few buckets for each shuffle partition."""
    return min(16, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1)


def _pack(keys: np.ndarray, times: np.ndarray, bits: int) -> pa.RecordBatch:
    """Distinct keys and their counts, one row for each value of the first ``bits`` bits.

    Of the rest the next 40 bits are kept. Equal counts stand together, so they compress to almost nothing.
    """
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
    keys, times = keys[first], np.add.reduceat(times, first) if len(first) else times
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int32)
    order = np.argsort(bucket.astype(np.int64) << 32 | np.minimum(times, (1 << 32) - 1))
    keys, times, bucket = keys[order], times[order], bucket[order]
    rest = (keys << np.uint64(bits) >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]
    own, start = np.unique(bucket, return_index=True)
    parts = list(zip(start, np.append(start[1:], len(keys))[: len(start)], strict=True))
    columns = [pa.array(own), *(pa.array([x[i:j].tobytes() for i, j in parts], pa.binary()) for x in (rest, times.astype(np.uint32)))]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "times"])


def packed(found: Iterable[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``SCHEMA`` for all keys of a task."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for keys in found:
        held.append(np.unique(keys, return_counts=True))
        if sum(len(keys) for keys, _ in held) > _PACKED:
            yield _pack(*map(np.concatenate, zip(*held, strict=True)), bits)
            held = []
    if held:
        yield _pack(*map(np.concatenate, zip(*held, strict=True)), bits)


def _frequent_slots(least: int, bits: int, unused: np.uint64) -> Callable:
    """Adds up the counts of one bucket; returns the filter's words for what occurs ``least`` times."""

    def merge(table: pa.Table) -> pa.Table:
        sent = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint8).reshape(-1, 5)
        rest = np.zeros((len(sent), 8), dtype=np.uint8)
        rest[:, :5] = sent
        keys, kind = np.unique(rest.view(np.uint64)[:, 0], return_inverse=True)
        times = np.bincount(kind, weights=np.frombuffer(b"".join(table["times"].to_pylist()), dtype=np.uint32))
        bucket = np.uint64(table["bucket"][0].as_py() << 64 - bits)
        slot = (keys[times >= least] << np.uint64(24) >> np.uint64(bits) | bucket) >> unused
        at, start = np.unique(slot >> np.uint64(6), return_index=True)
        ones = np.uint64(1) << (slot & np.uint64(63))
        words = np.bitwise_or.reduceat(ones, start) if len(at) else ones
        return pa.table({"at": at.view(np.int64), "bits": words.view(np.int64)})

    return merge


def add_frequent(known: np.ndarray, sent: DataFrame, least: int) -> np.ndarray:
    """The filter with all keys that ``sent`` (rows of ``SCHEMA``) has ``least`` times; no more than its own size is collected."""
    merge = _frequent_slots(least, bucket_bits(sent.sparkSession), _unused_bits(known))
    words = sent.groupBy("bucket").applyInArrow(merge, "at long, bits long").toArrow()
    known = known.copy()
    np.bitwise_or.at(known, words["at"].to_numpy(), words["bits"].to_numpy().view(np.uint64))
    return known


def filter_of(ids: DataFrame, bits: int = 27) -> np.ndarray:
    """A filter with all keys of a table's only column."""
    known = bucket_bits(ids.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed((batch.column(0).to_numpy().view(np.uint64) for batch in batches), known)

    return compact(add_frequent(new_filter(bits), ids.mapInArrow(send, SCHEMA), 1))


def compact(known: np.ndarray, room: int = 32) -> np.ndarray:
    """The same filter with fewer bits if few are set: every executor stores its own copy. One in ``room`` bits may be set."""
    used = int(np.bitwise_count(known).sum())
    spare = len(known) * 64 // (room * max(used, 1 << 10))
    fold = 1 << max(0, spare.bit_length() - 1)
    parts = np.array_split(known, max(1, len(known) >> 15))
    folded = [np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, fold).any(axis=1) for part in parts]
    return np.packbits(np.concatenate(folded), bitorder="little").view(np.uint64)
