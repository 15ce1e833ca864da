"""The language of a text, by how well known texts of each language explain it.

A text is cut into phrases, each the longest run that occurs anywhere in a
sample of a language. The more a text has in common with the sample, the fewer
phrases it takes. A suffix automaton of the sample finds these runs by one step
for each character, and numpy takes the same step for many pieces of text and
all languages at once.

One phrase names a place in the sample, so it costs log2(size of the sample)
bits. The language with the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import groups_of

#: Bytes that separate words: everything in ASCII but letters.
_BLANK = np.arange(256) < 128
_BLANK[list(range(65, 91)) + list(range(97, 123))] = False

#: Longer texts are parsed in pieces of so many characters side by side.
PIECE = 1024


class Languages(NamedTuple):
    """Automata of all languages in one table: the next state for each state and symbol. State 0 leads nowhere."""

    names: list[str]
    symbols: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case UTF-8 bytes of all texts with one space for all between words, and the length of each text."""
    data = [b" " + text.lower().encode() + b" " for text in texts]
    flat = np.frombuffer(b"".join(data), dtype=np.uint8)
    blank = _BLANK[flat]
    keep = np.ones(len(flat), dtype=bool)
    ends = np.cumsum([len(d) for d in data])
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[ends[:-1]] = True
    lengths = np.diff(np.concatenate(([0], np.cumsum(keep)))[np.concatenate(([0], ends))])
    return np.where(blank, 32, flat)[keep].astype(np.uint8), lengths


def suffix_automaton(text: list[int], symbols: int) -> list[list[int]]:
    """Next states by state and symbol; state 0 is the start, and 0 stands for no step."""
    steps, link, longest, last = [[0] * symbols], [-1], [0], 0
    for symbol in text:
        new, at = len(steps), last
        steps.append([0] * symbols)
        longest.append(longest[last] + 1)
        link.append(0)
        while at >= 0 and not steps[at][symbol]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            other = steps[at][symbol]
            if longest[other] > longest[at] + 1:  # its shorter runs now end in more places: they get a state of their own
                copy = len(steps)
                steps.append(steps[other][:])
                longest.append(longest[at] + 1)
                link.append(link[other])
                link[other] = copy
                while at >= 0 and steps[at][symbol] == other:
                    steps[at][symbol] = copy
                    at = link[at]
                other = copy
            link[new] = other
        last = new
    return steps


def learn(samples: dict[str, list[str]], size: int = 200_000) -> Languages:
    """Automata of the samples; ``size`` bytes in all are shared out evenly."""
    names = sorted(samples)
    texts = [letters_of(samples[name])[0][: size // len(names)] for name in names]
    symbols = np.zeros(256, dtype=np.int32)
    seen = np.unique(np.concatenate([*texts, np.array([32], dtype=np.uint8)]))
    symbols[seen] = np.arange(1, len(seen) + 1)  # symbol 0 occurs in no sample
    tables, first = [np.zeros((1, len(seen) + 1), dtype=np.int32)], [1]
    for text in texts:
        steps = np.array(suffix_automaton(symbols[text].tolist(), len(seen) + 1), dtype=np.int32)
        tables.append(np.where(steps > 0, steps + first[-1], 0).astype(np.int32))
        first.append(first[-1] + len(steps))
    steps = np.concatenate(tables)
    return Languages(names, symbols, steps, steps[first[:-1]], np.log2([max(len(text), 2) for text in texts]))


def count_phrases(texts: list[str], known: Languages) -> np.ndarray:
    """How many phrases each text takes in each language."""
    data, lengths = letters_of(texts)
    symbols = known.symbols[data]
    pieces = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(texts)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(np.cumsum(lengths) - lengths, pieces) + number * PIECE
    size = np.minimum(PIECE, np.repeat(lengths, pieces) - number * PIECE)
    order = np.argsort(-size, kind="stable")
    first, size, owner = first[order], size[order], owner[order]
    active = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 1), side="right")
    table, width = known.steps.ravel(), known.steps.shape[1]
    state = np.zeros((len(known.names), len(first)), dtype=np.int32)
    phrases = np.zeros(state.shape, dtype=np.int64)
    for t, n in enumerate(active):
        symbol = symbols[first[:n] + t]
        after = table.take(state[:, :n] * width + symbol)
        stuck = after == 0
        phrases[:, :n] += stuck
        state[:, :n] = np.where(stuck, known.starts[:, symbol], after)
    return np.stack([np.bincount(owner, weights=row, minlength=len(texts)) for row in phrases], axis=1)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def has_letters() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame, texts: int = 100, longest: int = 20_000, size: int = 200_000) -> Languages | None:
    """Learn every lang value from at most ``texts`` of its texts, of at most ``longest`` bytes each.

    They are drawn by a hash of the text, so they are the same in every run.
    ``size`` bounds the bytes of all samples together. None if no text has a language.
    """
    usable = docs.where(F.col("lang").isNotNull() & has_letters() & (F.octet_length("text") <= longest))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    chosen = usable.select("lang", "text").withColumn("turn", turn).where(F.col("turn") <= texts)
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "turn").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return learn(samples, size) if samples else None


def identifier(known: Languages) -> Callable[[Column], Column]:
    """A pandas UDF: language of each text, and its probability among the known ones."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch]
            parts = [count_phrases(texts[a:b], known) for a, b in groups_of(texts)]
            bits = np.concatenate([*parts, np.empty((0, len(known.names)))]) * known.bits
            more = bits - bits.min(axis=1, keepdims=True)
            yield pd.DataFrame({
                "lang_pred": np.array(known.names, dtype=object)[bits.argmin(axis=1)],
                "score": 1 / np.exp2(-np.minimum(more, 1000)).sum(axis=1),
            })

    return identify


def predict_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    Learns from the documents outside the held-out fifth, and judges by the
    text alone. Texts without a letter, and all texts if nothing could be
    learned, are ``und`` with a score of 0. Of equally good languages the
    first by name wins.
    """
    known = train(docs.where(~held_out()))
    found = identifier(known)("text") if known else F.lit(None).cast("struct<lang_pred: string, score: double>")
    told = docs.select("doc_id", held_out().alias("held_out"), has_letters().alias("told"), found.alias("found"))
    return told.select(
        "doc_id", "held_out",
        F.when(F.col("told") & F.col("found").isNotNull(), F.col("found.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("told") & F.col("found").isNotNull(), F.col("found.score")).otherwise(0.0).alias("score"),
    )
