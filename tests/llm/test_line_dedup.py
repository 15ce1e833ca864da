"""Repeated lines against a comparison of all pairs with a plain edit distance."""

import random

import numpy as np
import pyarrow as pa

from tillroll.llm import line_dedup
from tillroll.llm.line_dedup import Lines, all_within, drop_repeated_lines, in_place, signatures, within
from tillroll.llm.linking import parity_sketch, parity_sketches


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(r, line, edits):
    line = list(line)
    for _ in range(edits):
        at = r.randrange(len(line) + 1)
        line[at : at + r.randrange(2)] = r.choice(["", "x", "é", "a"])
    return "".join(line)


def test_banded_distance_matches_the_full_table():
    r = random.Random(1)
    for _ in range(4000):
        one = "".join(r.choices("aé", k=r.randrange(14)))
        two = edited(r, one, r.randrange(5)) if r.random() < 0.8 else "".join(r.choices("aé", k=r.randrange(14)))
        for edits in range(4):
            assert within(one, two, edits) == (distance(one, two) <= edits), (one, two, edits)


def test_many_distances_match_those_of_each_pair():
    r = random.Random(3)
    ones = ["".join(r.choices("aé", k=r.randrange(60))) for _ in range(1500)]
    twos = [edited(r, one, r.randrange(7)) for one in ones]
    edits = np.array([r.randrange(5) for _ in ones])
    got = all_within(ones, twos, edits)
    assert got.tolist() == [distance(*pair) <= n for *pair, n in zip(ones, twos, edits, strict=True)]


def grouped(names, ids):
    groups = {}
    for name, i in zip(names.tolist(), ids.tolist(), strict=True):
        groups.setdefault(name, set()).add(i)
    return sorted(map(sorted, groups.values()))


def test_a_phrase_at_different_places_makes_no_candidates():
    """Lines of 300 characters may be 15 edits apart, so a phrase they share can't have moved further."""
    at = np.array([10, 100, 20, 200, 0, 5])
    after = np.array([290, 200, 285, 100, 300, 500])
    keys, ids = np.array([7, 7, 7, 7, 8, 8], dtype=np.uint64), np.arange(6)
    assert grouped(*in_place(keys, ids, at, after, 2)) == [[0, 2]]
    at[1] = -1  # it stands at several places of this line, so nothing is known
    assert grouped(*in_place(keys, ids, at, after, 2)) == [[0, 1, 2, 3]]


def test_groups_that_do_not_fit_a_task_stay_whole(monkeypatch):
    monkeypatch.setattr(line_dedup, "HELD_ROWS", 10)
    keys = np.repeat([1, 2, 3, 4, 5], [3, 50, 4, 25, 2])
    place = pa.array(np.full(len(keys), 10 << 32 | 90))
    batch = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.arange(len(keys))), place], ["signature", "id", "place"])
    for step in (1, 4, 7, 84):
        out = list(line_dedup._in_place(2)(batch[k : k + step] for k in range(0, len(keys), step)))
        got = grouped(*(np.concatenate([b.column(n).to_numpy() for b in out]) for n in ("signature", "id")))
        assert got == [np.flatnonzero(keys == k).tolist() for k in range(1, 6)], step
    assert list(line_dedup._in_place(2)(iter([]))) == []


def brute_force(docs, least, edits):
    places = [(i, k, line) for i, text in docs for k, line in enumerate((text or "").split("\n")) if line.strip()]
    lines = sorted({line for *_, line in places})
    group = {line: line for line in lines}

    def find(line):
        while group[line] != line:
            line = group[line]
        return line

    for n, a in enumerate(lines):
        for b in lines[n + 1 :]:
            most = max(edits, max(len(a), len(b)) // 20)
            if min(len(a), len(b)) >= least and abs(len(a) - len(b)) <= most and distance(a, b) <= most:
                group[find(a)] = find(b)
    first = {}
    for i, k, line in sorted(places):
        first.setdefault(find(line), (i, k))
    gone = {(i, k) for i, k, line in places if first[find(line)] != (i, k)}
    return {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in docs}


def test_documents_match_brute_force(spark):
    r = random.Random(2)
    pool = ["".join(r.choices("abcdé ", k=r.randrange(8, 40))) for _ in range(25)]
    docs = []
    for i in range(60):
        lines = [edited(r, r.choice(pool), r.choice([0, 0, 1, 2, 3])) for _ in range(r.randrange(6))]
        docs.append((i, "\n".join(lines)))
    docs += [(60, None), (61, ""), (62, "\n\n"), (63, "y" * 900), (64, "y" * 899 + "z")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS mark", "'u' AS id", "2 AS gone")
    got = drop_repeated_lines(frame, least=10, edits=2)
    assert got.columns == frame.columns
    assert {row.doc_id: row.text for row in got.collect()} == brute_force(docs, 10, 2)


def test_edits_grow_with_the_line(spark):
    r = random.Random(4)
    docs = []
    for size in [58, 62, 79, 81, 98, 103, 119, 150, 230, 420]:
        base = "".join(r.choices("abcdefgh ", k=size)).replace("  ", "ab")
        docs.append(base)
        for edits in (size // 20, size // 20 + 3):  # evenly spread, so that only short runs stay
            line = list(base)
            for k in range(edits):
                line[(2 * k + 1) * size // (2 * edits)] = r.choice(["", "X", "Xé"])
            docs.append("".join(line))
    docs = list(enumerate(docs))
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {row.doc_id: row.text for row in got.collect()} == brute_force(docs, 40, 2)


def test_odd_rows_and_empty_table(spark):
    line = "A line that is long enough to be looked at twice."
    blank = " \u3000\n\n \u3000"
    rows = [(None, line), (5, line), (5, line), (4, "short"), (6, "short"), (7, blank)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in drop_repeated_lines(frame).collect()), key=str)
    assert got == sorted([(None, ""), (5, line), (5, line), (4, "short"), (6, ""), (7, blank)], key=str)
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_long_regular_lines_are_told_apart(spark):
    """Two letters in an order that polynomial hashes cannot tell from the swapped one."""
    line = "".join("ab"[bin(n).count("1") % 2] for n in range(4096))
    docs = [(1, line), (2, line.translate(str.maketrans("ab", "ba"))), (3, line)]
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: len(r.text) for r in got} == {1: 4096, 2: 4096, 3: 0}


def test_lines_within_reach_share_a_signature():
    """Random edits at random places, for lines around the ends of all bands."""
    r = random.Random(9)
    for _ in range(3000):
        size = r.choice([40, 41, 57, 59, 60, 61, 76, 79, 80, 99, 118, 140, 179, 189, 199, 230])
        one = "".join(r.choices("abcdefghij", k=size))
        two = edited(r, one, r.randrange(1 + max(2, size // 20)))
        if min(len(one), len(two)) >= 40 and within(one, two, max(2, max(len(one), len(two)) // 20)):
            owner, keys = signatures(Lines([one + "\n" + two]), np.arange(2), 40, 2)
            assert set(keys[owner == 0]) & set(keys[owner == 1]), (one, two)


def test_sketches_of_many_sets_match_those_of_each():
    counts = np.array([0, 1, 5, 511, 512, 513, 3000, 0])
    hashes = np.random.default_rng(1).integers(0, 1 << 63, counts.sum()).astype(np.uint64)
    each = np.split(hashes, np.cumsum(counts)[:-1])
    assert parity_sketches(hashes, counts).to_pylist() == [parity_sketch(one).tolist() for one in each]
