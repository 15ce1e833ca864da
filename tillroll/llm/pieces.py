"""SentencePiece tokens: the best ways to cut a text into pieces, and back.

A text is a lattice whose edges are the vocabulary's pieces. A forward
Viterbi pass gives the best score up to every position. A* search then runs
backward from the end; as the forward scores say exactly what is still to
come, it meets the segmentations in order of their score.

If no piece continues past a space or a line end, each word is a lattice of its own, and
the best segmentations of a text combine those of its words.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.llm.words import extend_run, extend_windows, groups_of, mix

#: Words kept in a task's memory with their best segmentation.
REMEMBERED = 300_000

_FIELDS = (
    "ids array<int>, score double, restored boolean, "
    "others array<struct<score: double, edits: array<struct<at: int, drop: int, ids: array<int>>>>>"
)


class Vocabulary(NamedTuple):
    """Pieces with id and score, ids of the 256 single bytes, and the score of a character without a piece."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown: float


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte fallback; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i).replace("▁", " "): (i, model.get_score(i)) for i in plain}
    return Vocabulary(pieces, [i for i in ids if model.is_byte(i)], min(s for _, s in pieces.values()) - 10)


class Segmenter:
    """Finds segmentations; a segmentation is a score and a tuple of ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.byte_ids, self.unknown = vocabulary.byte_ids, vocabulary.unknown
        self.begins: dict[str, tuple[float, tuple[int, ...]] | None] = {}
        for piece in vocabulary.pieces:
            self.begins.update((piece[:k], None) for k in range(1, len(piece)) if piece[:k] not in self.begins)
            i, score = vocabulary.pieces[piece]
            self.begins[piece] = (score, (i,))
        self.bytes = {i: piece.encode() for piece, (i, _) in vocabulary.pieces.items()}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        across = any(" " in piece.lstrip(" ") or "\n" in piece for piece in vocabulary.pieces)
        self.words = re.compile(r".+" if across else r" *[^ \n]+| +|\n", re.DOTALL)

    def lattice(self, word: str) -> tuple[list[list[tuple]], list[float]]:
        """Edges (start, score, ids) by their end, and the best score up to each position."""
        edges: list[list[tuple]] = [[] for _ in range(len(word) + 1)]
        best = [0.0] + [-np.inf] * len(word)
        begins = self.begins
        for i, so_far in enumerate(best[:-1]):
            so_far = best[i]
            for j in range(i + 1, len(word) + 1):
                entry = begins.get(word[i:j], 0)
                if entry:
                    edges[j].append((i, *entry))
                    if so_far + entry[0] > best[j]:
                        best[j] = so_far + entry[0]
                elif entry == 0:
                    break
            if not begins.get(word[i]):
                ids = tuple(self.byte_ids[b] for b in word[i].encode())
                edges[i + 1].append((i, self.unknown, ids))
                best[i + 1] = max(best[i + 1], so_far + self.unknown)
        return edges, best

    def best(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """The best segmentation, and how much worse the next one scores."""
        edges, best = self.lattice(word)
        after = [-np.inf] * len(word) + [0.0]
        at, path, margin = len(word), [], np.inf
        for j in range(len(word), 0, -1):
            chosen = None
            for edge in edges[j]:
                i, score, _ = edge
                if after[j] + score > after[i]:
                    after[i] = after[j] + score
                if j == at and chosen is None and best[i] + score == best[j]:
                    chosen = edge
                else:
                    margin = min(margin, best[-1] - (best[i] + score + after[j]))
            if chosen:
                at = chosen[0]
                path.append(chosen[2])
        return best[-1], tuple(i for ids in reversed(path) for i in ids), margin

    def ranked(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations, by backward A* search."""
        edges, best = self.lattice(word)
        tick, found = count(), []
        heap = [(-best[-1], len(word), 0, 0.0, None)]
        while heap and len(found) < n:
            _, at, _, score, path = heapq.heappop(heap)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((score, tuple(ids)))
            for i, more, own in edges[at]:
                heapq.heappush(heap, (-(best[i] + more + score), i, -next(tick), score + more, (own, path)))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no valid text become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")[1:]


class ManyWords:
    """Best segmentation and margin of many words at once: the sums of ``Segmenter.best``, for all words in each step.

    Words may have up to ``LONGEST`` characters, all of which must be pieces.
    """

    LONGEST = 48

    def __init__(self, segmenter: Segmenter) -> None:
        pieces = sorted(((p, entry) for p, entry in segmenter.begins.items() if entry), key=lambda e: len(e[0]))
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.scores = np.array([score for _, (score, _) in pieces] + [-np.inf])
        self.ids = np.array([ids[0] for _, (_, ids) in pieces], dtype=np.int32)
        self.longest = len(pieces[-1][0])
        hashes = []
        for n, own in groupby(pieces, key=lambda e: len(e[0])):
            codes = _codes([piece for piece, _ in own], n)
            hashes.append(mix(reduce(extend_run, codes)))
        self.known = pd.Index(np.concatenate(hashes))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.known.to_numpy() >> np.uint64(44)] = True

    def edges(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length, the number of the piece at each start; -1 stands for none."""
        found, run = [], codes
        for n in range(1, min(self.longest, len(codes)) + 1):
            if n > 1:
                run = extend_run(run[:-1], codes[n - 1 :])
            mixed = mix(run)
            piece = np.full(run.shape, -1, dtype=np.int32)
            likely = self.maybe[mixed >> np.uint64(44)] & (codes[n - 1 :] > 0)
            piece[likely] = self.known.get_indexer(mixed[likely])
            found.append(piece)
        return found

    def solve(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, how many belong to each word, scores and margins."""
        length, every = np.array([len(w) for w in words]), np.arange(len(words))
        codes = _codes(words, int(length.max()))
        size = len(codes)
        pieces = self.edges(codes)
        scores = [self.scores[p] for p in pieces]
        best, step = np.full((size + 1, len(words)), -np.inf), np.zeros((size + 1, len(words)), dtype=np.int8)
        after = best.copy()
        best[0], after[length, every] = 0, 0
        for j in range(1, size + 1):
            for n in range(1, min(len(scores), j) + 1):
                through = best[j - n] + scores[n - 1][j - n]
                better = through > best[j]
                np.copyto(best[j], through, where=better)
                np.copyto(step[j], n, where=better)
        for i in range(size - 1, -1, -1):
            for n in range(1, min(len(scores), size - i) + 1):
                np.maximum(after[i], scores[n - 1][i] + after[i + n], out=after[i])
        total, at, path = best[length, every], length.copy(), []
        while len(live := np.flatnonzero(at)):
            taken = np.full(len(words), -1)
            steps = step[at[live], live]
            at[live] -= steps
            for n in np.unique(steps):
                own = live[steps == n]
                taken[own] = pieces[n - 1][at[own], own]
                scores[n - 1][at[own], own] = -np.inf  # what is left is off the best path
            path.append(taken)
        margin = np.full(len(words), np.inf)
        for n, off in enumerate(scores, 1):
            np.minimum(margin, total - (best[: size - n + 1] + off + after[n:]).max(axis=0), out=margin)
        taken = np.array(path)[::-1].T
        return self.ids[taken[taken >= 0]], (taken >= 0).sum(axis=1), total, margin


def _codes(words: list[str], size: int) -> np.ndarray:
    """Code points, one column per word, filled up with zeros."""
    codes = np.array(words, dtype=f"<U{size}").view(np.uint32).reshape(len(words), size)
    return np.ascontiguousarray(codes.T, dtype=np.uint64)


class _Remembered:
    """Words met so far, each with a number under which arrays hold its ids, score and margin."""

    def __init__(self, segmenter: Segmenter) -> None:
        self.segmenter, self.many = segmenter, ManyWords(segmenter)
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        self.scores = self.margins = np.empty(0)

    def add(self, words: set[str]) -> None:
        groups: dict[int, list[str]] = {}
        for word in words:
            fits = len(word) <= ManyWords.LONGEST and self.many.single.issuperset(word)
            groups.setdefault(-(-len(word) // 4) if fits else 0, []).append(word)
        found = []
        for kind, own in groups.items():
            self.numbers.update(zip(own, count(len(self.numbers))))
            if kind:
                found.append(self.many.solve(own))
            else:
                scores, ids, margins = zip(*map(self.segmenter.best, own), strict=True)
                found.append((np.concatenate(ids), [len(i) for i in ids], scores, margins))
        ids, sizes, scores, margins = (np.concatenate(c) for c in zip(*found, strict=True))
        self.ids = np.concatenate([self.ids, ids]).astype(np.int32)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.scores, self.margins = np.concatenate([self.scores, scores]), np.concatenate([self.margins, margins])


def _gather(flat: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The joined parts of ``flat`` with these numbers, and where each starts and ends in the result."""
    sizes = ends[numbers + 1] - ends[numbers]
    places = np.concatenate(([0], np.cumsum(sizes)))
    return flat[np.arange(places[-1]) + np.repeat(ends[numbers] - places[:-1], sizes)], places


class Encoder:
    """Tokenises groups of texts, remembering words between them."""

    def __init__(self, vocabulary: Vocabulary, nbest: int) -> None:
        self.segmenter, self.nbest = Segmenter(vocabulary), nbest
        self.known = _Remembered(self.segmenter)
        self.ranked: dict[str, list] = {}
        spelled = [self.segmenter.bytes.get(i, b"") for i in range(max(self.segmenter.bytes) + 1)]
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.letter_ends = np.concatenate(([0], np.cumsum([len(b) for b in spelled])))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list, list, list]:
        """All ids, where each text's ids start and end, scores, whether decoding restores the text, and alternatives."""
        split = [self.segmenter.words.findall(" " + text) if text else [] for text in texts]
        words = [word for own in split for word in own]
        if len(self.known.numbers) > REMEMBERED:
            self.known.clear()
            self.ranked.clear()
        if new := set(words) - self.known.numbers.keys():
            self.known.add(new)
        numbers = np.fromiter(map(self.known.numbers.__getitem__, words), np.int64, len(words))
        ids, places = _gather(self.known.ids, self.known.ends, numbers)
        bounds = np.concatenate(([0], np.cumsum([len(own) for own in split], dtype=np.int64)))
        letters, spelled = _gather(self.letters, self.letter_ends, ids)
        scores, margins = self.known.scores[numbers], self.known.margins[numbers]
        totals, restored, others = [], [], []
        for text, own, a, b in zip(texts, split, bounds[:-1], bounds[1:], strict=True):
            totals.append(float(scores[a:b].sum()))
            back = letters[spelled[places[a]] : spelled[places[b]]].tobytes()
            restored.append(back[1:] == (text or "").encode())
            more = self.nbest > 1 and own
            others.append(self.alternatives(own, margins[a:b], places[a : b + 1] - places[a], numbers[a:b], totals[-1]) if more else [])
        return ids, places[bounds], totals, restored, others

    def alternatives(self, words: list[str], margins: np.ndarray, places: np.ndarray, numbers: np.ndarray, score: float) -> list:
        """The next best segmentations of a text, as edits of the best one.

        Only the words with the smallest margins, one fewer than segmentations, can take part.
        """
        n = self.nbest
        close = np.argpartition(margins, n - 2)[: n - 1] if len(margins) >= n else np.arange(len(margins))
        chosen: list[tuple[float, tuple]] = [(0.0, ())]
        for at in sorted(close.tolist()):
            if words[at] not in self.ranked:
                first = self.known.ids[self.known.ends[numbers[at]] : self.known.ends[numbers[at] + 1]].tolist()
                found = self.segmenter.ranked(words[at], n)
                self.ranked[words[at]] = [(found[0][0] - s, list(ids)) for s, ids in found if list(ids) != first]
            options = [(0.0, ()), *((worse, ((at, ids),)) for worse, ids in self.ranked[words[at]])]
            chosen = sorted(((a + b, x + y) for a, x in chosen for b, y in options), key=lambda c: c[0])[:n]
        return [
            {
                "score": score - worse,
                "edits": [{"at": int(places[w]), "drop": int(places[w + 1] - places[w]), "ids": ids} for w, ids in changes],
            }
            for worse, changes in chosen[1:]
        ]


def _encode(vocabulary: Vocabulary, n: int, text_col: str, kinds: list[pa.DataType]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, n)
        for batch in batches:
            start = 0
            texts = batch.column("doc").field(text_col).to_pylist()
            for a, b in groups_of(texts):
                ids, bounds, *columns = encoder.encode(texts[a:b])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                part = batch.column("doc").slice(start, b - a)
                yield pa.RecordBatch.from_arrays([part, lists, *arrays], ["doc", "ids", "score", "restored", "others"])
                start = b

    return run


def encode(docs: DataFrame, vocabulary: Vocabulary, nbest: int = 1, text_col: str = "text") -> DataFrame:
    """Tokenise every document.

    Returns ``doc`` (all columns of the document), ``ids`` and ``score`` of the
    best segmentation, ``restored`` (whether decoding gives the text back) and
    ``others``: the next ``nbest`` - 1 segmentations, best first, as edits of the
    first one: at ``at``, ``drop`` ids give way to ``ids``. Among equal scores
    any order may come out, the same in every run. As the pieces expect, a
    space is put before the text and removed by decoding. Characters without a
    piece become bytes. Null and empty texts have no ids.
    """
    edit = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])
    other = pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))])
    kinds = [pa.float64(), pa.bool_(), pa.list_(other)]
    rows = docs.select(F.struct("*").alias("doc"))
    schema = StructType([StructField("doc", rows.schema["doc"].dataType), *StructType.fromDDL(_FIELDS).fields])
    return rows.mapInArrow(_encode(vocabulary, nbest, text_col, kinds), schema)
