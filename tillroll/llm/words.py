"""Words of many texts at once, as 64-bit hashes in numpy.

Splitting a text into Python strings word by word is what makes n-gram jobs
slow. Here the UTF-8 bytes of a whole batch are classified with one table
lookup, and every word becomes the hash of its bytes. A word class is a set
of byte values, so it may treat ASCII characters as it likes and must treat
all other characters alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence, Sized

import numpy as np

#: A to Z become a to z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything except a space and the control characters tab to carriage return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, *range(9, 14)]] = False

#: ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[:48] = ALPHANUMERIC[58:65] = ALPHANUMERIC[91:97] = ALPHANUMERIC[123:128] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20

#: Bytes after which a word's hash is mixed: polynomials of long, regular words would collide.
_PIECE = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def groups_of(texts: Sequence[Sized | None], size: int = _BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes each; a longer text stands alone."""
    start = total = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if total and total + n > size:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(texts):
        yield start, len(texts)


def word_edges(data: np.ndarray, word_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a byte array start and end."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_class[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def hash_words(texts: list[bytes | None], word_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start and end.

    The second array has one entry more than there are texts: the words of
    text i are ``hashes[bounds[i]:bounds[i + 1]]``. A null has no words.
    """
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", dtype=np.uint8)
    ends_of_text = np.cumsum([len(t or b"") + 1 for t in texts])
    starts, ends = word_edges(data, word_class)
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):  # blocks of whole words keep the 8-byte temporaries small
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + _BLOCK)))
        a, b = starts[done:upto], ends[done:upto]
        lengths = b - a
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        letters = LOWER[data[within + np.repeat(a, lengths)]].astype(np.uint64) + np.uint64(1)
        letters *= powers(_BASE, _PIECE)[within % _PIECE]
        pieces = -(-lengths // _PIECE)
        first = np.cumsum(pieces) - pieces
        number = np.arange(pieces.sum()) - np.repeat(first, pieces)
        sums = np.add.reduceat(letters, np.repeat(offsets[:-1], pieces) + number * _PIECE)
        sums = np.where(number > 0, mix(sums + number.astype(np.uint64)), sums)
        hashes[done:upto] = mix(np.add.reduceat(sums, first) + lengths.astype(np.uint64))
        done = upto
    return hashes, np.concatenate(([0], np.searchsorted(starts, ends_of_text)))


def extend_run(run: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The value of a run of items with one more item."""
    return run * _BASE + more


def extend_windows(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest``, a value for every run of so many words; pass it to mix()."""
    out = np.zeros(len(words) + 1, dtype=np.uint64)
    for n in range(1, min(longest, len(words)) + 1):
        out = extend_run(out[:-1], words[n - 1 :])
        yield n, out


def hash_windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words; empty if there are fewer."""
    for length, windows in extend_windows(words, n):
        if length == n:
            return mix(windows)
    return np.empty(0, dtype=np.uint64)
