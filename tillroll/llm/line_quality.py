"""Text quality from a conditional random field over lines.

Every line of a document is good or bad. What a line looks like, and what the
lines around it look like, speaks for one or the other, and neighbours tend to
agree. The forward-backward recursions give each line's probability of being
good; their mean, weighted by length, is the document's score.

With two labels a message is a single number, the log odds of good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import NOT_BLANK, groups_of, hash_words, word_edges

#: Character classes whose share of a line is a feature.
_CLASSES = [b"\t\r\x0b\x0c ", b"0123456789", b".,;:?'\"()-", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256))]
_CLASS = np.full(256, len(_CLASSES))
for _n, _chars in enumerate(_CLASSES):
    _CLASS[list(_chars)] = _n

#: Lines of one training chain; longer documents give several.
CHAIN = 32


class LineModel(NamedTuple):
    """Weights of standardised features, a bias, and the score of each step (from bad or good, to bad or good)."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray
    steps: np.ndarray


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and where each text's lines start and end."""
    split = [text.split(b"\n") for text in texts]
    lines = [line for own in split for line in own]
    bounds = np.concatenate(([0], np.cumsum([len(own) for own in split])))
    lengths = np.array([len(line) for line in lines], dtype=np.int64)
    data = np.frombuffer(b"\n".join(lines) + b"\n", dtype=np.uint8)
    kinds = len(_CLASSES) + 1
    of_line = np.repeat(np.arange(len(lines)), lengths + 1)
    counts = np.bincount(of_line * kinds + _CLASS[data], minlength=len(lines) * kinds).reshape(-1, kinds)
    counts[:, -1] -= 1  # the line break itself
    shares = counts / np.maximum(lengths, 1)[:, None]

    hashes, ends = hash_words(lines, NOT_BLANK)
    start, end = word_edges(data, NOT_BLANK)
    words = np.diff(ends)
    line_of_word = np.repeat(np.arange(len(lines)), words)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    per_word = [np.bincount(line_of_word, weights=w, minlength=len(lines)) for w in (again, end - start <= 3, end - start)]
    repeated, short, size = np.stack(per_word) / np.maximum(words, 1)
    own = np.column_stack([shares, repeated, short, np.minimum(size, 20) / 10, np.log1p(words)])

    around = np.zeros((2, *own.shape))
    first, last = bounds[:-1], bounds[1:] - 1
    around[0, 1:], around[1, :-1] = own[:-1], own[1:]
    around[0, first], around[1, last] = own[first], own[last]
    return np.hstack([own, around.mean(axis=0)]), lengths, bounds


def _through(odds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Log odds of a line's label, told from its neighbour's."""
    return np.logaddexp(odds + steps[1, 1], steps[0, 1]) - np.logaddexp(odds + steps[1, 0], steps[0, 0])


def messages(evidence: np.ndarray, bounds: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line the log odds from all lines up to it, and those from all lines after it."""
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    order = np.argsort(-np.diff(bounds), kind="stable")
    first, count = bounds[:-1][order], np.diff(bounds)[order]
    active = np.searchsorted(-count, -np.arange(1, count.max(initial=0) + 1), side="right")
    for t in range(1, len(active)):  # all texts that have such a line, at once
        at = first[: active[t]] + t
        forward[at] += _through(forward[at - 1], steps)
        at = first[: active[t]] + count[: active[t]] - 1 - t
        backward[at] = _through(backward[at + 1] + evidence[at + 1], steps.T)
    return forward, backward


def score_texts(texts: list[bytes], model: LineModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each text, and for its lines the probability of being good and the bounds."""
    features, lengths, bounds = line_features(texts)
    evidence = (features - model.mean) / model.scale @ model.weights + model.bias
    good = 1 / (1 + np.exp(-np.clip(sum(messages(evidence, bounds, model.steps)), -500, 500)))
    total = np.add.reduceat((lengths + 1) * good, bounds[:-1])
    return total / np.add.reduceat(lengths + 1, bounds[:-1]), good, bounds


def fit(texts: list[bytes], labels: np.ndarray, rounds: int = 200, decay: float = 0.01) -> LineModel:
    """Learn from texts whose lines all carry the label of the text (1: good), by gradient ascent with momentum."""
    features, _, bounds = line_features(texts)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = (features - mean) / scale
    y = np.repeat(np.asarray(labels, dtype=float), np.diff(bounds))
    cut = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(bounds[:-1], bounds[1:], strict=True)] + [bounds[-1:]])
    inner = np.ones(len(x), dtype=bool)
    inner[cut[:-1]] = False  # lines with one before them in their chain
    now = np.flatnonzero(inner)
    state = np.zeros(x.shape[1] + 5)
    first, second = np.zeros_like(state), np.zeros_like(state)
    chains = len(cut) - 1
    for k in range(1, rounds + 1):
        steps = state[-4:].reshape(2, 2)
        evidence = x @ state[:-5] + state[-5]
        forward, backward = messages(evidence, cut, steps)
        wrong = y - 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        before, after = forward[now - 1], evidence[now] + backward[now]
        joint = np.stack([np.zeros(len(now)), after, before, before + after]) + state[-4:, None]
        joint = np.exp(joint - joint.max(axis=0))
        seen = np.array([np.sum(y[now] == 0), 0, 0, np.sum(y[now] == 1)])
        slope = np.concatenate([x.T @ wrong, [wrong.sum()], seen - (joint / joint.sum(axis=0)).sum(axis=1)]) / chains
        slope -= decay * state
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        state = state + 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    return LineModel(state[:-5], float(state[-5]), mean, scale, state[-4:].reshape(2, 2))


def train(
    docs: DataFrame, labels: DataFrame, sample: int = 2000, longest: int = 50_000, id_col: str = "doc_id"
) -> LineModel:
    """Fit a model on at most ``sample`` labelled documents of at most ``longest`` bytes.

    ``labels`` has the id and ``quality`` (1: good, 0: bad). The sample is
    drawn by a hash of the id, so it is the same in every run. Without any
    labelled documents every score is 0.5.
    """
    chosen = labels.where("quality IS NOT NULL").select(F.col(id_col).alias("id"), "quality").distinct()
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "quality").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col("text")).where(F.octet_length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id", "text")).limit(sample).collect()
    if not rows:
        none = np.zeros(line_features([b""])[0].shape[1])
        return LineModel(none, 0.0, none, none + 1, np.zeros((2, 2)))
    return fit([r.text.encode() for r in rows], np.array([r.quality for r in rows]))


def scorer(model: LineModel) -> Callable[[pd.Series], pd.Series]:
    """A pandas UDF: the score of each text, between 0 (bad) and 1 (good). Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t.encode() if t else b"" for t in batch]
            parts = [score_texts(texts[a:b], model)[0] for a, b in groups_of(texts)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 if the score reaches the threshold) of every document.

    Learns from labelled documents outside the held-out quarter. Only the text
    decides about a score; null and empty texts are one empty line.
    """
    score = scorer(train(docs, labels.where(~held_out())))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
