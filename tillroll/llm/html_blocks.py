"""Main text of web pages, by labelling every block with a recurrent network.

A page is a sequence of leaf blocks: runs of text without a block element in
between. Each block is described by the elements around it and by its words,
as hashed vectors. A bidirectional LSTM reads the whole sequence both ways, so
whether a block belongs to the article also depends on the rest of the page.
The weights in ``html_blocks.npz`` come from ``train_html_blocks.py``.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from importlib import resources
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import ALPHANUMERIC, groups_of, hash_words, mix

#: Elements inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript|iframe|svg|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_PATH, _OWN, _WORDS = 64, 32, 32


#: Elements whose end tag may be left out: the start tags that end them, and the elements that keep them apart.
_BOXES = ("div", "section", "article", "aside", "main", "nav", "header", "footer", "form", "blockquote", "table", "ul", "ol", "td", "th")
_CLOSES = {
    "p": (("p",), _BOXES),
    "li": (("li",), ("ul", "ol")),
    "option": (("option",), ("select",)),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}


class Block(NamedTuple):
    """Text of a leaf block, the number of its element path, and the share of its characters inside links."""

    text: str
    path: int
    linked: float


class Paths:
    """Numbers for the places in element trees, with a vector for each."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[int, str], int] = {}
        self.names: list[frozenset[str]] = [frozenset()]
        self.vectors: list[np.ndarray] = [np.zeros(_PATH + _OWN)]

    def inside(self, parent: int, element: str) -> int:
        """The place inside an element (its tag and the words of its class, id and role)."""
        if (parent, element) not in self.numbers:
            own = element.split()
            names = self.names[parent] | set(own)
            path = sum(_signs(n, _PATH) for n in sorted(names)) / np.sqrt(len(names))
            tag = sum(_signs(n + ">", _OWN) for n in own) / np.sqrt(len(own))
            self.numbers[parent, element] = len(self.names)
            self.names.append(names)
            self.vectors.append(np.concatenate([path, tag]))
        return self.numbers[parent, element]


def _signs(name: str, size: int) -> np.ndarray:
    """A fixed vector of ones and minus ones for a name."""
    spread = mix(np.array([zlib.crc32(name.encode()) + 1], dtype=np.uint64))
    return np.unpackbits(spread.view(np.uint8))[:size] * 2.0 - 1


def blocks_of(page: str, paths: Paths) -> list[Block]:
    """The leaf blocks of a page in order, without empty ones."""
    found: list[Block] = []
    stack: list[tuple[str, int]] = [("", 0)]  # open elements and the places inside them
    opened: Counter[str] = Counter()
    parts: list[str] = []
    links, linked, place = 0, 0, 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, place, min(1.0, linked / len(text))))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked, place
        if text:
            if text.strip() and not any(p.strip() for p in parts):
                place = next(inside for tag, inside in reversed(stack) if tag not in INLINE)
            parts.append(text)
            linked += len(text) if links else 0

    def leave(tag: str) -> None:
        """Close the innermost element with this tag, and all inside it."""
        last = ""
        while last != tag:
            last = stack.pop()[0]
            opened[last] -= 1

    at = 0
    for m in _MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
            links = 0
        elif tag == "br":
            parts.append(" ")
        if m["end"]:
            if opened[tag]:
                leave(tag)
            links -= tag == "a" and links > 0
        elif tag not in VOID:
            closes, within = _CLOSES.get(tag, ((), ()))
            if any(opened[other] for other in closes):  # perhaps an end tag was left out
                near = next((other for other, _ in reversed(stack) if other in closes or other in within), "")
                if near in closes:
                    leave(near)
            links += tag == "a"
            names = " ".join(re.findall("[a-z]+", " ".join(_NAMES.findall(m["rest"])).lower())) if m["rest"] else ""
            opened[tag] += 1
            stack.append((tag, paths.inside(stack[-1][1], f"{tag} {names}".strip()) if tag not in INLINE else stack[-1][1]))
    add(page[at:])
    close()
    return found


def block_features(blocks: list[Block], paths: Paths) -> np.ndarray:
    """One row for each block: its path, its own element, its words and its shape."""
    texts = [b.text.encode() for b in blocks]
    hashes, bounds = hash_words(texts, ALPHANUMERIC)
    signs = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8)[:, : _WORDS // 8], axis=1)
    sums = np.concatenate([np.zeros((1, _WORDS)), np.cumsum(signs, axis=0, dtype=np.float64)])
    count = np.diff(bounds)
    words = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(count, 1)[:, None] * 2 - 1
    shape = [np.log1p(count) / 3, np.array([b.linked for b in blocks]), np.array([t[-1:] in b".!?:" for t in texts])]
    places = np.array([paths.vectors[b.path] for b in blocks])
    return np.column_stack([places, words * (count > 0)[:, None], *shape]).astype(np.float32)


#: Length of a feature row.
FEATURES = _PATH + _OWN + _WORDS + 3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def lstm_step(gates: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, ...]:
    """New output and cell, and the gates that made them (in, forget, out, new)."""
    size = cell.shape[1]
    opened, new = sigmoid(gates[:, : 3 * size]), np.tanh(gates[:, 3 * size :])
    i, f, o = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
    cell = f * cell + i * new
    return o * np.tanh(cell), cell, i, f, o, new


def label(features: np.ndarray, bounds: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Probability that each block is main text; ``bounds`` says where each page's blocks start and end."""
    order = np.argsort(-np.diff(bounds), kind="stable")
    first, count = bounds[:-1][order], np.diff(bounds)[order]
    active = np.searchsorted(-count, -np.arange(1, count.max(initial=0) + 1), side="right")
    score = np.full(len(features), weights["bias"][0])
    for way in ("forward", "backward"):
        into, again, out = (weights[f"{way}_{name}"] for name in ("in", "again", "out"))
        gates = np.hstack([features, np.ones((len(features), 1), dtype=np.float32)]) @ into
        seen = cell = np.zeros((len(order), again.shape[0]), dtype=np.float32)
        for t, n in enumerate(active):  # the pages that are this long, at once
            at = first[:n] + (t if way == "forward" else count[:n] - 1 - t)
            seen, cell, *_ = lstm_step(gates[at] + seen[:n] @ again, cell[:n])
            score[at] += seen @ out
    return sigmoid(score)


def load_weights() -> dict[str, np.ndarray]:
    stored = np.load(BytesIO(resources.files(__package__).joinpath("html_blocks.npz").read_bytes()))
    return {name: stored[name].astype(np.float32) for name in stored.files}


def main_texts(pages: list[str | None], weights: dict[str, np.ndarray], paths: Paths) -> list[str]:
    """The main text of each page: its blocks, one to a line."""
    out: list[str] = []
    for a, b in groups_of(pages):
        split = [blocks_of(page or "", paths) for page in pages[a:b]]
        flat = [block for own in split for block in own]
        if not flat:
            out += [""] * (b - a)
            continue
        bounds = np.concatenate(([0], np.cumsum([len(own) for own in split])))
        keep = label(block_features(flat, paths), bounds, weights) >= 0.5
        for own, start in zip(split, bounds[:-1], strict=True):
            out.append("\n".join([block.text for k, block in enumerate(own) if keep[start + k]]))
    return out


def extractor(weights: dict[str, np.ndarray]) -> Callable[[pd.Series], pd.Series]:
    """A pandas UDF from HTML to main text; null gives an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:  # few sites share their paths, so they are forgotten after each batch
            yield pd.Series(main_texts(batch.tolist(), weights, Paths()), dtype=object)

    return extract


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; no page is dropped."""
    texts = pages.select("page_id", "url", extractor(load_weights())("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
