"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Candidates come from PartEnum signatures. Sets of similar size fall into one
or two shared size bands. Within a band, two sets that are similar enough
differ in at most k elements, so if the domain of n-grams is hashed into more
than k parts, they agree on some whole parts: the hash of a part is a
signature. Parts that hold few n-grams say little, so each set only uses its
fullest k + 1 parts and those as full. The result is exact: no
similar pair lacks a common signature, and every candidate is verified on
the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.linking import link_groups, matching, parity_sketch
from tillroll.llm.words import NOT_BLANK, groups_of, hash_windows, hash_words, mix

_MASK = np.uint64((1 << 38) - 1)


def shingle_sets(texts: list[bytes | None], words: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted; shorter texts are one n-gram."""
    for start, end in groups_of(texts):
        hashes, bounds = hash_words(texts[start:end], NOT_BLANK)
        for i in range(end - start):
            own = hashes[bounds[i] : bounds[i + 1]]
            yield np.unique(hash_windows(own, max(1, min(words, len(own)))))


def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """Bands of a set of this size: their numbers, and the largest set in each.

    Each band starts half as high again as the one before. A set also belongs
    to the band below if a smaller one there could be similar to it, so every
    similar pair has a band in common.
    """
    starts = [1]
    while starts[-1] <= size:
        starts.append(starts[-1] * 3 // 2 + 1)
    return [
        (band, (end - 1) * 100 // percent)
        for band, end in enumerate(starts[1:])
        if starts[band] <= size < end or end <= size <= (end - 1) * 100 // percent
    ]


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of one set, for all its bands."""
    if not len(hashes):
        return np.empty(0, dtype=np.int64)
    out = []
    for tag, largest in size_bands(len(hashes), percent):
        differ = 2 * largest * (100 - percent) // (100 + percent)
        parts = differ + 1 + differ // 8
        spread = mix(hashes + np.uint64(tag))
        part = ((spread >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
        held = np.bincount(part, minlength=parts)
        # Of two similar sets, the one with the higher limit has a full part that both agree on.
        full = held >= np.partition(held, parts - differ - 1)[parts - differ - 1]
        total = np.bincount(part, weights=(spread & _MASK).astype(np.float64), minlength=parts)
        which = np.arange(parts, dtype=np.uint64) + (np.uint64(tag) << np.uint64(40))
        out.append(mix(total.astype(np.uint64) * np.uint64(1_000_003) + mix(which))[full])
    return np.concatenate(out).view(np.int64)


def _describe(words: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            size, one, two, sketch, sigs = [], [], [], [], []
            for hashes in shingle_sets(texts, words):
                size.append(len(hashes))
                one.append(int(hashes.sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(hashes).sum(dtype=np.uint64).view(np.int64)))
                sketch.append(parity_sketch(hashes))
                sigs.append(signatures(hashes, percent))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sigs]))).astype(np.int32)
            flat = np.concatenate(sigs) if sigs else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("doc_id"),
                    pa.array(size, pa.int64()),
                    pa.array(one, pa.int64()),
                    pa.array(two, pa.int64()),
                    pa.array(sketch, pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                names=["id", "doc_id", "size", "one", "two", "sketch", "signatures"],
            )

    return run


def _sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "content"]
            )

    return run


def _linked(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """What ``near_duplicates`` returns, by ``id`` and ``row``, a hash of id and text, with each row's ``group``.

    Links run between rows, not ids, so rows that repeat an id with another text are compared like all others.
    """
    own_id = F.col(id_col).cast("long")
    rows = docs.select(F.xxhash64(own_id, text_col).alias("id"), own_id.alias("doc_id"), F.col(text_col).alias("text"))
    described = rows.mapInArrow(
        _describe(words, percent),
        "id long, doc_id long, size long, one long, two long, sketch array<long>, signatures array<long>",
    ).checkpoint()
    key = ["size", "one", "two"]
    classes = described.where("size > 0").groupBy(key).agg(F.min("id").alias("first"), F.min("doc_id").alias("least"))
    classes = classes.checkpoint()
    # One row stands for each class; its signatures are those of all its copies.
    standing = matching(described, classes.select(F.col("first").alias("id"), "one").checkpoint(), ["id", "one"])
    def describe(ids: DataFrame) -> DataFrame:
        wanted = matching(described, ids, "id").dropDuplicates(["id"])
        return wanted.select("id", "sketch", (F.col("size") * (100 - percent)).alias("reach"))

    def contents(ids: DataFrame) -> DataFrame:
        wanted = matching(rows.select("id", "text"), ids, "id").dropDuplicates(["id"])
        return wanted.mapInArrow(_sets(words), "id long, content array<long>")

    def similar(ones: Sequence[np.ndarray], twos: Sequence[np.ndarray]) -> list[bool]:
        both = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in zip(ones, twos, strict=True)]
        return [100 * shared >= percent * (total - shared) for shared, total in both]

    keyed = standing.select("id", "signatures")
    joined = link_groups(keyed, describe, contents, similar, unit=100 + percent).withColumnRenamed("id", "first")
    joined = joined.join(classes.select("first", "least"), "first").checkpoint()
    lowest = joined.groupBy("component").agg(F.min("least").alias("lowest")).checkpoint()
    joined = matching(joined.select("first", "component"), lowest, "component", "inner")
    reached = classes.join(joined, "first", "left").select(
        *key, F.coalesce("component", "first").alias("group"), F.coalesce("lowest", "least").alias("lowest")
    )
    return described.select("id", "doc_id", *key).join(reached.checkpoint(), key, "left").select(
        F.col("doc_id").alias("id"),
        F.col("id").alias("row"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"),
        "group",
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest id reachable over links. Words are
    runs of non-blank characters with A to Z lower-cased. A text with fewer
    words than ``words`` is one n-gram. Null, empty and blank texts have no
    n-grams and are linked with nothing. Equal sets form one class before
    anything is compared, so exact copies cost nothing. Rows that repeat an
    id are linked only if their texts are similar. A row with a null id has a
    null component unless it is linked with a row that has one. Other columns
    are ignored.
    """
    linked = _linked(docs, id_col, text_col, words, percent)
    return linked.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document of each group that ``near_duplicates`` links, with all its columns.

    The one with the smallest id stays (null ids come last). Of rows that
    repeat both id and text one stays. Texts without words all stay.
    """
    linked = _linked(docs, id_col, text_col, words, percent).where("n_shingles > 0").checkpoint()
    order = F.struct(F.col("id").isNull(), "id", "row")
    stays = linked.groupBy("group").agg(F.min(order).getField("row").alias("stays"), F.count("*").alias("n"))
    stays = stays.where("n > 1").select("group", "stays").checkpoint()
    copies = matching(linked.select("row", "group"), stays, "group", "inner")
    gone = copies.where("row != stays").select("row").distinct().checkpoint()
    again = copies.where("row = stays").groupBy("row").count().where("count > 1").select("row").checkpoint()

    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(id_col).cast("long"), text_col).alias("row"))
    once = matching(rows, again, "row").dropDuplicates(["row"])
    return matching(rows, gone.union(again).checkpoint(), "row", "left_anti").union(once).select("doc.*")
