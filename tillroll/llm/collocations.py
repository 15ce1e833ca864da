"""Phrases whose words keep company: mined with rolling fingerprints, counted on the text itself.

A phrase can only be frequent if every shorter run inside it is. So the texts
are read a few times: first words are counted, then pairs of frequent words,
then longer runs of frequent pairs. In these passes a run is a 64-bit
polynomial fingerprint, made from that of the run with one word less, and only
fingerprints and counts are shuffled. What turned out frequent goes back to
the tasks as a filter of fixed size.

The last pass points at the first occurrence of every run that passes the
filter, compares all other occurrences with it word by word, and only then
cuts its text out. All reported counts come from this pass, so neither a
collision of fingerprints nor a false hit of the filter can change a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.repeats import SCHEMA, add_frequent, bucket_bits, is_known, new_filter, packed
from tillroll.llm.words import extend_windows, groups_of, mix, word_edges

#: Characters that end a piece; no phrase runs across them.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(_PIECE_ENDS)] = True

_BETWEEN_WORDS = _PIECE_ENDS + b" \t"
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(_BETWEEN_WORDS)] = False

#: Bits of the filter for frequent runs (8 MB). If more runs are frequent, more rare ones slip through to the last pass.
FILTER_BITS = 26

#: Bytes of text that are taken apart at once.
_BLOCK = 4 << 20

class Words(NamedTuple):
    """The words of some texts in order, as places in their vocabulary."""

    ids: np.ndarray
    vocabulary: pa.BinaryArray
    piece: np.ndarray
    lang: np.ndarray
    langs: list[str]


def split_words(texts: list[bytes | None], langs: list[str]) -> Words:
    joined = b"\n".join([t or b"" for t in texts]).lower() + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    starts, ends = word_edges(data, _IN_WORD)
    piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts]
    text = np.searchsorted(np.cumsum([len(t or b"") + 1 for t in texts]), starts, side="right")
    own, code = np.unique(np.array(langs, dtype=object), return_inverse=True)
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined.translate(None, _BETWEEN_WORDS))]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    return Words(words.indices.to_numpy(), words.dictionary, piece, code[text], own.tolist())


def _hashes(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def _runs(words: Words, known: np.ndarray, known_to: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and fingerprints of all runs that may be frequent.

    Runs of up to ``known_to`` words are looked up in the filter ``known``;
    longer ones pass if the shorter runs inside them do.
    """
    values = _hashes(words.vocabulary)[words.ids] + _hashes(pa.array(words.langs, pa.string()))[words.lang]
    alive = np.ones(len(values), dtype=bool)
    for n, windows in extend_windows(values, longest):
        if n > 1:
            alive = alive[:-1] & alive[1:] & (words.piece[n - 1 :] == words.piece[: 1 - n])
        at = np.flatnonzero(alive)
        prints = mix(windows[at] + np.uint64(n))
        if n <= known_to:
            hit = is_known(known, prints)
            alive[at[~hit]] = False
            at, prints = at[hit], prints[hit]
        yield n, at, prints


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        texts, langs = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist()
        for a, b in groups_of(texts, _BLOCK):
            yield split_words(texts[a:b], langs[a:b])


def _count_fingerprints(known: np.ndarray, known_to: int, longest: int, bits: int) -> Callable:
    """Counts the runs of more than ``known_to`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for words in _blocks(batches) for run in _runs(words, known, known_to, longest))
        yield from packed((prints for n, _, prints in runs if n > known_to), bits)

    return count


def count_phrases(words: Words, at: np.ndarray, prints: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First words of distinct runs, and how often each occurs; equal fingerprints of different runs are told apart."""
    while len(at):
        kind, kinds = pd.factorize(prints)
        pointer = np.empty(len(kinds), dtype=at.dtype)
        pointer[kind[::-1]] = at[::-1]  # the first occurrence is written last
        same = words.lang[at] == words.lang[pointer[kind]]
        for k in range(n):
            same &= words.ids[at + k] == words.ids[pointer[kind] + k]
        yield pointer, np.bincount(kind[same], minlength=len(kinds))
        at, prints = at[~same], prints[~same]


def _count_texts(known: np.ndarray, longest: int) -> Callable:
    """Counts the runs that pass the filter by language and text; an empty phrase counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            langs = pa.array(words.langs, pa.string())

            def rows(lang: np.ndarray, n: int, phrases: pa.Array, times: np.ndarray, langs: pa.Array = langs) -> pa.RecordBatch:
                columns = [langs.take(pa.array(lang)), pa.array(np.full(len(times), n, dtype=np.int32)), phrases, pa.array(times)]
                return pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "n"])

            total = np.bincount(words.lang, minlength=len(langs))
            yield rows(np.arange(len(langs)), 0, pa.array([""] * len(langs), pa.string()), total)
            for n, at, prints in _runs(words, known, longest, longest):
                for pointer, times in count_phrases(words, at, prints, n):
                    parts = [words.vocabulary.take(pa.array(words.ids[pointer + k])) for k in range(n)]
                    text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
                    yield rows(words.lang[pointer], n, text.cast(pa.binary()).cast(pa.string()), times)

    return count


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """lang, size, phrase and n of all runs of up to ``longest`` words that occur ``least`` times in a language.

    The row of size 0 has the number of all words. A null lang counts as
    ``und``, a null text as empty. The result is stored.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known, done, bits = new_filter(FILTER_BITS), 0, bucket_bits(docs.sparkSession)
    for upto in sorted({1, min(2, longest), longest}):
        sent = rows.mapInArrow(_count_fingerprints(known, done, upto, bits), SCHEMA)
        known, done = add_frequent(known, sent, least), upto
    counted = rows.mapInArrow(_count_texts(known, longest), "lang string, size int, phrase string, n long")
    counted = counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("size") == 0)).checkpoint()


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how rarely their parts occur apart.

    A phrase of 2 to ``longest`` words that occurs ``least`` times (a) is cut
    in two where this gives the lowest score, 2,000,000 * a / (l + r) rounded
    down, l and r being the occurrences of the parts (ties: the first cut). A
    phrase is dropped if a longer frequent one contains it and occurs at least
    ``percent`` % as often. n is the number of words of the language.
    Languages without words have no rows.
    """
    counts = frequent_phrases(docs, least, longest)
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    exact = "decimal(20,0)"

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": _part(F.lit(1), F.col("k")), "rest": _part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for name, part in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.call_function("div", F.col("a").cast(exact) * 2_000_000, F.col("l").cast(exact) + F.col("r").cast(exact))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("words") + 1)))
    inner = inner.select("lang", _part(F.col("k"), F.col("words")).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast(exact) * 100 < F.col("a").cast(exact) * percent)
    )

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", "n")
    columns = ["lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"]
    return ranked.join(words, "lang").select(*columns)
