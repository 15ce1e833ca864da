"""Find and remove benchmark passages in training documents.

Every run of ``window`` words of a benchmark item is a window; a shorter item
is one window. Hashes of all windows travel to the tasks, which scan the
document's own windows and then compare the words themselves, so a hit is
never a mere collision. Benchmarks beyond ``BLOCK_BYTES`` are scanned in
several passes, each with one block of items.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.llm.words import ALPHANUMERIC, extend_windows, groups_of, hash_words, mix

#: Bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 4 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOUND = "n_words long, hits array<struct<start: int, end: int>>, items array<string>"


class WindowIndex:
    """The windows of some benchmark items, by hash and by their words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.known: dict[bytes, set[str]] = {}
        by_length: dict[int, list[int]] = {}
        for start, end in groups_of([text for _, text in items]):
            hashes, bounds = hash_words([text for _, text in items[start:end]], ALPHANUMERIC)
            for i, (name, text) in enumerate(items[start:end]):
                words = [w.lower() for w in _WORD.findall(text)]
                n = min(window, len(words))
                for k in range(len(words) - n + 1 if n else 0):
                    self.known.setdefault(b" ".join(words[k : k + n]), set()).add(name)
                if n:
                    *_, (_, last) = extend_windows(hashes[bounds[i] : bounds[i + 1]], n)
                    by_length.setdefault(n, []).extend(mix(last).tolist())
        self.hashes = {n: np.unique(np.array(h, dtype=np.uint64)) for n, h in by_length.items()}
        self.maybe = np.zeros(1 << 22, dtype=bool)
        for h in self.hashes.values():
            self.maybe[h >> np.uint64(42)] = True

    def candidates(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Start and length of the windows whose hash is known."""
        found = []
        for n, windows in extend_windows(words, max(self.hashes, default=0)):
            if n in self.hashes:
                mixed = mix(windows)
                at = np.flatnonzero(self.maybe[mixed >> np.uint64(42)])
                place = np.searchsorted(self.hashes[n], mixed[at])
                known = self.hashes[n][np.minimum(place, len(self.hashes[n]) - 1)] == mixed[at]
                found += [(i, n) for i in at[known].tolist()]
        return found

    def scan(self, text: bytes, words: np.ndarray, hit: np.ndarray) -> set[str]:
        """Mark the words of all true hits; returns the items they belong to."""
        items: set[str] = set()
        if found := self.candidates(words):
            own = [w.lower() for w in _WORD.findall(text)]
            for start, n in found:
                if names := self.known.get(b" ".join(own[start : start + n])):
                    hit[start : start + n] = True
                    items |= names
        return items


def _scan(items: list[tuple[str, bytes]], window: int, text_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WindowIndex(items, window)
        for batch in batches:
            texts = batch.column("doc").field(text_col).cast(pa.binary()).to_pylist()
            before = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True)
            counts, spans, names = [], [], []
            for start, end in groups_of(texts):
                hashes, bounds = hash_words(texts[start:end], ALPHANUMERIC)
                for i, text in enumerate(texts[start:end]):
                    words = hashes[bounds[i] : bounds[i + 1]]
                    hit = np.zeros(len(words) + 2, dtype=np.int8)  # one more at each end
                    old_hits, old_items = next(before)
                    for s in old_hits:
                        hit[s["start"] + 1 : s["end"] + 1] = 1
                    names.append(sorted({*old_items, *index.scan(text or b"", words, hit[1:-1])}))
                    edges = np.flatnonzero(np.diff(hit)).tolist()
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            arrays = [pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(names, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *arrays], ["doc", "n_words", "hits", "items"])

    return run


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text_col: str = "text",
    item_col: str = "item_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where documents contain windows of benchmark items.

    Returns one row per document: ``doc`` (all its columns), ``n_words``,
    ``hits`` (runs of word positions inside windows, end exclusive) and
    ``items`` (sorted ids, as strings, of the items whose windows occur).
    Words are runs of letters, digits and non-ASCII characters with A to Z
    lower-cased. Null and wordless texts, in either table, match nothing; an
    item with a null id is called "".
    """
    name = F.coalesce(F.col(item_col).cast("string"), F.lit(""))
    items = benchmark.select(name.alias("item"), F.col("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start: int, end: int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = StructType([StructField("doc", rows.schema["doc"].dataType), *StructType.fromDDL(_FOUND).fields])
    for k in range(blocks):
        part = [(r.item, r.text.encode()) for r in items.where(block == k).collect()]
        rows = rows.mapInArrow(_scan(part, window, text_col), schema)
        if k + 1 < blocks:  # one block in memory at a time
            rows = rows.checkpoint()
    return rows


def n_hit() -> Column:
    """Number of words inside hits."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def is_contaminated(percent: int = 5) -> Column:
    """Whether hits make up at least ``percent`` of a document's words."""
    return (n_hit() > 0) & (100 * n_hit() >= percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return find_overlaps(docs, benchmark).where(~is_contaminated(percent)).select("doc.*")


def cut_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """All documents without the text of their hits, from the first to the last word of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, out = batch.column("doc"), []
            for text, hits in zip(doc.field(text_col).to_pylist(), batch.column("hits").to_pylist(), strict=True):
                if hits:
                    raw = text.encode()
                    words = [m.span() for m in _WORD.finditer(raw)]
                    for s in reversed(hits):
                        raw = raw[: words[s["start"]][0]] + raw[words[s["end"] - 1][1] :]
                    text = raw.decode()
                out.append(text)
            columns = {f.name: doc.field(f.name) for f in doc.type} | {text_col: pa.array(out, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    return find_overlaps(docs, benchmark, text_col=text_col).mapInArrow(run, docs.schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined item ids) and contaminated."""
    return find_overlaps(docs, benchmark).select(
        "doc.doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
