"""Remove lines that occur elsewhere, word for word or with a few edits.

How many edits near copies may be apart grows with the longer line. Near copies
are found by a segment-partition join. Lines of about the same length form a
band, and each line is cut into one segment more than the band allows edits:
the first half of the segments is placed from its start, the other half from
its end. Two lines within reach have a segment in common with no more edits
before it than there are segments before it, and no more after it than there
are after it. So each line is filed under every substring that lies as far
from a segment's place as those edits can move it.

These substrings grow with the square of the edits, so long lines are filed
under some of their 14-character windows instead. Lines within reach have
a known least number of windows in common. Each window is taken or left by its
hash, at a rate that leaves 16 common ones on average in the worst case; that
none is left has a chance of about one in ten million there.

Candidates are verified with a bit-parallel edit distance that only computes a
band around the diagonal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.linking import link_members, matching, parity_sketches, repeated, written
from tillroll.llm.repeats import filter_of, is_known
from tillroll.llm.words import groups_of, mix

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHOWN = np.array([not chr(c).isspace() for c in range(0x3002)])  # no white space comes after U+3000

#: Near copies may differ by one edit for so many characters of the longer line.
SPACING = 20

#: Most edits for which lines are cut into segments.
SEGMENT_EDITS = 9

#: Characters of a window, and how many common windows lines within reach are filed under on average, at least.
WINDOW, COMMON = 14, 16

#: Bytes of text that are signed at once: their arrays fit the processor's cache.
PART = 1 << 17

#: Pairs of lines that are compared together, and the length from which each is compared alone.
PAIRS, LONG = 256, 2000

#: Rows with shared signatures that a task holds at once.
HELD_ROWS = 1 << 19


def allowed(size: np.ndarray | int, edits: int) -> np.ndarray:
    """How many edits two lines may be apart, by the length of the longer one; ``edits`` are always allowed."""
    return np.maximum(edits, size // SPACING)


def allowed_above(size: np.ndarray | int, edits: int) -> np.ndarray:
    """The same for the longest line that a line of this length can be a near copy of."""
    return allowed(size * SPACING // (SPACING - 1), edits)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Lines:
    """All lines of some texts, with a hash for any part of them in constant time."""

    def __init__(self, texts: list[str | None]) -> None:
        codes = np.frombuffer("\n".join([t or "" for t in texts]).encode("utf-32-le") + b"\n\0\0\0", dtype=np.uint32)
        self.codes = codes
        self.ends = np.flatnonzero(codes == 10)
        self.starts = np.concatenate(([0], self.ends[:-1] + 1))
        self.counts = np.array([(t or "").count("\n") + 1 for t in texts])
        terms = (codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes))
        self.sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)))
        self.back = _powers(_INVERSE, len(codes) + 1)

    def written(self) -> np.ndarray:
        """Which lines hold more than white space."""
        shown = np.concatenate(([0], np.cumsum(_SHOWN[np.minimum(self.codes, 0x3001)])))
        return shown[self.ends] > shown[self.starts]

    def numbered(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each chosen line the place of its text, and its number in that text."""
        ends = np.cumsum(self.counts)
        owner = np.searchsorted(ends, which, side="right")
        return owner, which - (ends - self.counts)[owner]

    def identities(self, which: np.ndarray) -> np.ndarray:
        """A hash of each chosen line that is mixed every 64 characters: polynomials of long, regular lines would collide."""
        start, size = self.starts[which], (self.ends - self.starts)[which]
        pieces = np.maximum(1, -(-size // 64))
        first = np.cumsum(pieces) - pieces
        number = np.arange(pieces.sum()) - np.repeat(first, pieces)
        own = np.minimum(64, np.repeat(size, pieces) - number * 64)
        parts = mix(self.hashes(np.repeat(start, pieces) + number * 64, own) + number.astype(np.uint64))
        return mix(np.add.reduceat(parts, first) if len(first) else parts).view(np.int64)

    def hashes(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.back[start] + size.astype(np.uint64))

    def sums_of(self, start: np.ndarray | slice, size: int) -> np.ndarray:
        """A value for the ``size`` characters from each start, for parts of one size only; pass it to mix()."""
        return (self.sums[size:][start] - self.sums[start]) * self.back[start]


def segment_keys(lines: Lines, which: np.ndarray, edits: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of lines in the band of so many edits, whose shortest line is ``shortest``, and where each starts.

    Both have one row for each chosen line.
    """
    width = shortest // (edits + 1)
    k = np.repeat(np.arange(edits + 1), [2 * min(k, edits - k) + 1 for k in range(edits + 1)])
    shift = np.concatenate([np.arange(-far, far + 1) for far in np.minimum(np.arange(edits + 1), edits - np.arange(edits + 1))])
    from_start = lines.starts[which][:, None] + k * width
    at = np.where(2 * k <= edits, from_start, lines.ends[which][:, None] - (edits + 1 - k) * width) + shift
    return mix(lines.sums_of(at, width) + mix((edits << 32) + k.astype(np.uint64))), at


def repeats_before(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values stand that their owner may hold several times, and how often each came before.

    Most occur once, so only the others are put in order.
    """
    tagged = values + owner
    short = (tagged * np.uint64(_BASE) >> np.uint64(32)).astype(np.uint32)
    in_order = np.sort(short)
    suspects = np.zeros(1 << 20, dtype=bool)
    suspects[in_order[1:][in_order[1:] == in_order[:-1]] >> np.uint32(12)] = True
    again = np.flatnonzero(suspects[short >> np.uint32(12)])
    order = again[np.argsort(tagged[again], kind="stable")]
    held = tagged[order]
    fresh = np.flatnonzero(np.concatenate(([True], held[1:] != held[:-1]))[: len(held)])
    times = np.diff(np.append(fresh, len(held)))
    nth = np.arange(len(held)) - np.repeat(fresh, times)
    several = np.repeat(times > 1, times)
    return order[several], nth[several]


def window_keys(lines: Lines, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of long lines, for each the place of its line in ``which``, and where it starts (-1: at several places)."""
    start, size = lines.starts[which], (lines.ends - lines.starts)[which]
    if not len(which):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    shared = size * (1 - WINDOW / SPACING) - (WINDOW - 1)
    # Every place of the texts gets the rate of its line; where no chosen window starts, it is 0.
    number, rate = np.full(len(lines.starts), len(which)), np.zeros(len(lines.starts), dtype=np.uint64)
    place = np.searchsorted(lines.starts, start)
    number[place], rate[place] = np.arange(len(which)), (COMMON / shared * 2.0**64).astype(np.uint64)
    sizes = lines.ends - lines.starts + 1
    most = np.repeat(rate, sizes)
    for back in range(1, WINDOW + 1):
        most[np.maximum(lines.ends[place] + 1 - back, 0)] = 0
    values = lines.sums_of(np.s_[: max(0, len(most) - WINDOW)], WINDOW)
    most = most[: len(values)]
    # A window that a line holds several times counts as often: the first, the second and so on are told apart.
    own = np.repeat(mix(np.arange(len(sizes), dtype=np.uint64) + np.uint64(1)), sizes)[: len(values)]
    again, nth = repeats_before(values, own)
    values[again] += mix(nth.astype(np.uint64))
    spread = values * np.uint64(_INVERSE)
    spread ^= spread >> np.uint64(32)
    spread *= np.uint64(_BASE)
    taken = np.flatnonzero(spread < most)
    several = np.zeros(len(values), dtype=bool)
    several[again] = True
    keys, at = mix(spread[taken]), np.where(several[taken], -1, taken)
    owner = number[np.searchsorted(lines.starts, taken, side="right") - 1]
    # Lines of very different length are kept apart; one just below the next band is in both.
    band, above = (np.floor(np.log(n) / np.log(1.5)).astype(np.uint64) for n in (size, size * SPACING // (SPACING - 1)))
    both = (band != above)[owner]
    tagged = [mix(keys ^ mix(band + np.uint64(1))[owner]), mix(keys[both] ^ mix(above + np.uint64(1))[owner[both]])]
    return np.concatenate([owner, owner[both]]), np.concatenate(tagged), np.concatenate([at, at[both]])


def placed_signatures(lines: Lines, which: np.ndarray, least: int, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``signatures`` returns, and where in its line each signature starts (-1: at several places)."""
    size = (lines.ends - lines.starts)[which]
    own, above, most = allowed(size, edits), allowed_above(size, edits), max(edits, SEGMENT_EDITS)
    long = np.flatnonzero(above > most)
    owner, keys, at = window_keys(lines, which[long])
    owners, found, places = [long[owner]], [keys], [at]
    for n in range(edits, most + 1):
        rows = np.flatnonzero((own <= n) & (above >= n))  # a line just below the next band is in both
        keys, at = segment_keys(lines, which[rows], n, least if n == edits else max(least, n * (SPACING - 1)))
        owners.append(np.repeat(rows, keys.shape[1]))
        found.append(keys.ravel())
        places.append(at.ravel())
    owner, at = np.concatenate(owners), np.concatenate(places)
    return owner, np.concatenate(found), np.where(at < 0, -1, at - lines.starts[which][owner])


def signatures(lines: Lines, which: np.ndarray, least: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the chosen lines, and for each the place of its line in ``which``; lines within reach have one in common."""
    return placed_signatures(lines, which, least, edits)[:2]


def _table(texts: list[str], before: int, length: int, blank: int) -> np.ndarray:
    """One column of characters for each text, after so many blanks and filled up with more."""
    out = np.full((len(texts), length), blank, dtype=np.uint32)
    for row, text in zip(out, texts, strict=True):
        row[before : before + len(text)] = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.ascontiguousarray(out.T)


def all_within(ones: Sequence[str], twos: Sequence[str], edits: np.ndarray) -> np.ndarray:
    """``within`` for many pairs, each with its own number of edits. Pairs of about the same length are compared together."""
    near = np.zeros(len(ones), dtype=bool)
    size, other = (np.array([len(x) for x in texts], dtype=np.int64) for texts in (ones, twos))
    rows = np.flatnonzero(np.abs(size - other) <= edits)
    rows = rows[np.argsort(size[rows], kind="stable")]
    while len(rows):
        part = rows[: min(PAIRS, np.searchsorted(size[rows], size[rows[0]] * 5 // 4, side="right"))]
        rows = rows[len(part) :]
        if len(part) < 32 or size[part[-1]] > LONG:
            near[part] = [within(ones[k], twos[k], int(edits[k])) for k in part]
            continue
        far, last = int(edits[part].max()), int(size[part].max())
        one = _table([ones[k] for k in part], 0, last, 0x110000)
        two = _table([twos[k] for k in part], far, last + 2 * far + 1, 0x110001)
        # Row d is the diagonal d - far; it holds the distance less d, so an insertion costs nothing.
        cost = np.full((2 * far + 1, len(part)), 1 << 14, dtype=np.int16)
        cost[far:] = -far
        ends = size[part]
        for i in range(last + 1):
            if i:
                step = cost + (two[i - 1 : i + 2 * far] != one[i - 1])
                np.minimum(step[:-1], cost[1:] + np.int16(2), out=step[:-1])
                shift = 1
                while shift <= 2 * far:
                    step[shift:] = np.minimum(step[shift:], step[:-shift])
                    shift *= 2
                cost = step
            done = np.flatnonzero(ends == i)
            if len(done):
                d = (other - size)[part[done]] + far
                near[part[done]] = cost[d, done] + d <= edits[part[done]]
    return near


def _runs(values: np.ndarray) -> np.ndarray:
    """Where a new value starts."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])


def in_place(keys: np.ndarray, ids: np.ndarray, at: np.ndarray, after: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups, as name and id, of the rows that share a signature at about the same place of their lines.

    ``at`` and ``after`` count the characters before and after the signature's start. No more edits than a line
    allows can move it, so a group falls apart where the gap between neighbours is wider. Groups with a signature
    that stands at several places of a line (``at`` is -1) stay whole.
    """
    order = np.argsort(keys, kind="stable")
    keys, ids, at, after = keys[order], ids[order], at[order], after[order]
    first = _runs(keys)
    size = np.diff(np.append(first, len(keys)))
    whole = np.repeat(np.minimum.reduceat(at, first) < 0, size)
    reach = np.repeat(np.maximum.reduceat(allowed_above(at + after, edits), first), size)
    at, after = np.where(whole, 0, at), np.where(whole, 0, after)
    group = np.repeat(np.arange(len(first)), size)
    for place in (at, after, at + after, at, after):
        order = np.argsort(group << 32 | place)
        owner, sorted_place = group[order], place[order]
        cut = (owner[1:] != owner[:-1]) | (sorted_place[1:] - sorted_place[:-1] > reach[order][1:])
        group[order] = np.cumsum(np.concatenate(([0], cut)))
    order = np.lexsort((ids, group))
    order = order[np.concatenate(([True], (ids[order][1:] != ids[order][:-1]) | (group[order][1:] != group[order][:-1])))]
    group, ids, at, after, whole = (x[order] for x in (group, ids, at, after, whole))
    first = _runs(group)
    size = np.diff(np.append(first, len(group)))
    two = first[size == 2]
    moved = np.abs(at[two] - at[two + 1]) + np.abs(after[two] - after[two + 1])
    fit = size > 1
    fit[size == 2] = whole[two] | (moved <= np.minimum(*(allowed_above(at[x] + after[x], edits) for x in (two, two + 1))))
    kept = np.repeat(fit, size)
    # What is left of a group is named after its rows: near copies share many groups of the very same rows.
    names = mix(np.add.reduceat(mix(ids.view(np.uint64)), first))
    names, ids = np.repeat(names, size)[kept], ids[kept]
    once = np.unique(mix(names) ^ ids.view(np.uint64), return_index=True)[1]
    return names[once], ids[once]


def within(one: str, two: str, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``; bits hold a column of differences around the diagonal."""
    if abs(len(one) - len(two)) > edits:
        return False
    spare = min(len(one), len(two)) - edits - 1
    if spare < 0:
        one, two, spare = one + "\0" * (1 - spare), two + "\0" * (1 - spare), 0
    same = 0
    while same < spare and one[same] == two[same]:
        same += 1
    one, two, spare = one[same:], two[same:], spare - same
    while spare > 0 and one[-1] == two[-1]:
        one, two, spare = one[:-1], two[:-1], spare - 1
    codes = np.frombuffer(one.encode("utf-32-le"), dtype=np.uint32)
    places = {c: int.from_bytes(np.packbits(codes == ord(c), bitorder="little").tobytes(), "little") for c in set(one) & set(two)}
    width = 2 * edits + 2
    full = (1 << width) - 1
    up, down = full ^ ((1 << (width - edits - 1)) - 1), 0  # rows 0 to edits of the first column
    apart, bottom = edits, width - 1
    for j, letter in enumerate(two, 1):
        top = j + edits - width  # the band's first row, as an index into one
        match = places.get(letter, 0)
        match = (match >> top if top > 0 else match << -top) & full
        flat = ((((match & up) + up) ^ up) | match | down) & full
        right_up, right_down = down | (full & ~(flat | up)), flat & up
        if j + edits <= len(one):
            apart += not flat >> (width - 1) & 1
            if apart > 2 * edits + len(two) - len(one):  # it never falls on this diagonal, and by one a column after it
                return False
        else:  # the last row moves up through the band
            bottom -= 1
            apart += (right_up >> bottom & 1) - (right_down >> bottom & 1)
        flat >>= 1
        up, down = right_down | (full & ~(flat | right_up)), flat & right_up
    return apart <= edits


def _in_place(edits: int) -> Callable:
    """``in_place`` for rows in the order of their signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, vast = [], None

        def groups(rows: list[np.ndarray]) -> pa.RecordBatch:
            keys, ids, place = rows
            # A signature of very many lines is not held at once; its group stays whole.
            found = (keys, ids) if vast is not None else in_place(keys, ids, place >> 32, place & 0xFFFFFFFF, edits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["signature", "id"])

        for batch in batches:
            held.append([column.to_numpy() for column in batch.columns])
            if sum(len(rows[0]) for rows in held) < HELD_ROWS:
                continue
            rows = [np.concatenate(parts) for parts in zip(*held, strict=True)]
            if vast is not None:
                same = int(np.searchsorted(rows[0], vast, side="right"))
                yield groups([x[:same] for x in rows])
                rows = [x[same:] for x in rows]
                vast = vast if not len(rows[0]) else None
            if len(rows[0]):
                last = int(np.searchsorted(rows[0], rows[0][-1]))
                if last:
                    yield groups([x[:last] for x in rows])
                    rows = [x[last:] for x in rows]
                elif len(rows[0]) >= HELD_ROWS:
                    vast = rows[0][-1]
            held = [rows]
        rows = [np.concatenate(parts) for parts in zip(*held, strict=True)]
        if rows and vast is not None:
            same = int(np.searchsorted(rows[0], vast, side="right"))
            yield groups([x[:same] for x in rows])
            rows, vast = [x[same:] for x in rows], None
        if rows and len(rows[0]):
            yield groups(rows)

    return run


def _place_keys(ids: np.ndarray, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash for the place of a line: its document's id and mark, and its number in the text."""
    return mix(ids.view(np.uint64) + mix(marks.view(np.uint64) + mix(at.astype(np.uint64))))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the lines that are not blank stand, with their hashes."""
    for batch, lines in _parts(batches):
        shown = np.flatnonzero(lines.written())
        owner, at = lines.numbered(shown)
        owners = batch.select(["id", "mark"]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays([*owners.columns, pa.array(at), pa.array(lines.identities(shown))], ["id", "mark", "at", "line"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        for a, b in groups_of([range(n) for n in sizes], PART):
            part = batch.slice(a, b - a)
            yield part, Lines(part.column("text").to_pylist())


def similar_lines(rows: DataFrame, lines: DataFrame, least: int, edits: int) -> DataFrame:
    """Components of lines linked by as many edits as their length allows: id (the line's hash) and component.

    ``rows`` has the texts with their id and mark. ``lines`` lists the hashes of
    all lines with their number ``n`` and ``first`` place. A line is filed where it
    stands first, so that copies don't look like near copies.
    """
    copied = filter_of(lines.where("n > 1").select("line"))

    def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line, *place = (column.to_numpy() for column in batch.columns)
            hit = is_known(copied, line.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(_place_keys(*place)[hit].view(np.int64))], ["place"])

    firsts = filter_of(lines.select("line", "first.*").mapInArrow(first_places, "place long"))

    def each_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Lines, np.ndarray, np.ndarray]]:
        for part, found in _parts(batches):
            which = np.flatnonzero(found.ends - found.starts >= least)
            line = found.identities(which)
            again = np.flatnonzero(is_known(copied, line.view(np.uint64)))
            owner, at = found.numbered(which[again])
            first = is_known(firsts, _place_keys(*(part.column(n).to_numpy()[owner] for n in ("id", "mark")), at))
            own = np.ones(len(which), dtype=bool)
            own[again] = first
            yield found, line[own], which[own]

    def sign(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for found, line, which in each_once([batch]):
            owner, keys, at = placed_signatures(found, which, least, edits)
            after = (found.ends - found.starts)[which][owner] - np.maximum(at, 0)
            yield line[owner], keys, at << 32 | after

    def contents_of(ids: DataFrame) -> DataFrame:
        listed = filter_of(ids)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for found, line, which in each_once(batches):
                hit = is_known(listed, line.view(np.uint64))
                spans = zip(found.starts[which[hit]], found.ends[which[hit]], strict=True)
                texts = [found.codes[start:end].tobytes().decode("utf-32-le") for start, end in spans]
                yield pa.RecordBatch.from_arrays([pa.array(line[hit]), pa.array(texts, pa.string())], ["id", "content"])

        return matching(rows.mapInArrow(run, "id long, content string"), ids, "id").distinct()

    held = []

    def contents(ids: DataFrame) -> DataFrame:
        return matching(held[0], ids, "id")

    def describe(ids: DataFrame) -> DataFrame:
        def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("content").to_pylist()
                for a, b in groups_of(texts, 1 << 18):
                    size = np.array([len(line) for line in texts[a:b]])
                    codes = np.frombuffer("".join(texts[a:b]).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
                    pairs = mix(codes[:-1] << np.uint64(32) | codes[1:])
                    runs = mix(pairs[:-2] + mix(pairs[2:]))
                    counts = np.maximum(0, size - 3)
                    at = np.arange(counts.sum()) + np.repeat(np.cumsum(size) - size - np.cumsum(counts) + counts, counts)
                    more = [parity_sketches(runs[at], counts), pa.array(4 * allowed_above(size, edits), pa.int64())]
                    yield pa.RecordBatch.from_arrays([batch.column("id")[a:b], *more], ["id", "sketch", "reach"])

        held.append(written(contents_of(ids)))
        # An edit changes at most eight runs of four characters; each side answers for half.
        return held[0].mapInArrow(sketched, "id long, sketch array<long>, reach long")

    def similar(ones: Sequence[str], twos: Sequence[str]) -> np.ndarray:
        longer = np.array([max(len(x), len(y)) for x, y in zip(ones, twos, strict=True)], dtype=np.int64)
        return all_within(ones, twos, allowed(longer, edits))

    shared = repeated(rows, sign, ["place"]).repartition("signature").sortWithinPartitions("signature")
    members = shared.mapInArrow(_in_place(edits), "signature long, id long").distinct()
    return link_members(members, describe, contents, similar)


def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """The texts without the lines at these places."""
    out = []
    for text, gone in zip(texts, dropped, strict=True):
        if gone is not None and len(gone):
            away = set(gone)
            text = "\n".join([line for k, line in enumerate(text.split("\n")) if k not in away])
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(
    docs: DataFrame, least: int = 40, edits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one occurrence of every line that is not blank, and drop its copies.

    Near copies are dropped too among lines of ``least`` characters or more:
    lines that are apart by one edit for 20 characters of the longer one, or by
    ``edits`` if that is more. Lines linked through others count as copies. The occurrence in the
    document with the smallest id stays (null ids come last), and the first in
    it. Returns all documents with all columns; only the text changes, and may
    become empty. Lines end at a newline; blank ones stay.
    Rows with the same id and text are treated alike. Null texts stay null.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(key.alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    places = written(rows.mapInArrow(_places, "id long, mark long, at long, line long"))
    place = F.struct("id", "mark", "at")

    lines = written(places.groupBy("line").agg(F.count("*").alias("n"), F.min(place).alias("first")))
    lines = lines.join(similar_lines(rows, lines, least, edits).withColumnRenamed("id", "line"), "line", "left")
    lines = written(lines.withColumn("component", F.coalesce("component", "line")))
    kept = lines.groupBy("component").agg(F.sum("n").alias("n"), F.min("first").alias("first")).where("n > 1")
    copied = lines.select("line", "component").join(kept.select("component", "first"), "component").select("line", "first")
    dropped = matching(places, copied.checkpoint(), "line", "inner").where(place != F.col("first"))
    dropped = dropped.groupBy("id", "mark").agg(F.collect_set("at").alias("gone")).checkpoint()

    whole = docs.select(F.struct("*").alias("doc"), key.alias("id"), F.xxhash64(text_col).alias("mark"))
    whole = matching(whole, dropped, ["id", "mark"], "left")
    text = F.pandas_udf(_without, "string")(f"doc.{text_col}", "gone")
    return whole.select(F.col("doc").withField(text_col, text).alias("doc")).select("doc.*")
