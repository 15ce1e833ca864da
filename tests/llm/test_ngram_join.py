"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tillroll.llm import linking
from tillroll.llm.ngram_join import drop_near_duplicates, near_duplicates, shingle_sets


def brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = max(1, min(words, len(w)))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * len(sets[a] | sets[b]):
                    x, y = find(a), find(b)
                    group[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def varied_copies(seed, groups, copies, length, vocabulary=400):
    """Made-up texts: copies of random base texts with a few words changed."""
    r = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{r.randrange(vocabulary)}" for _ in range(r.choice(length))]
        for _ in range(copies):
            text = list(base)
            for _ in range(r.randrange(1 + len(text) // 25)):
                text[r.randrange(len(text))] = f"w{r.randrange(vocabulary)}"
            rows.append(" ".join(text))
    r.shuffle(rows)
    return list(enumerate(rows, 10))


def check(spark, rows, words, percent):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, words=words, percent=percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_groups_match_brute_force(spark):
    rows = varied_copies(1, 12, 12, [3, 8, 20, 60, 150, 400])
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "ONE"), (6, "a b c d"), (7, "A  b\nc d"), (8, "é É")]
    check(spark, rows, 4, 85)


def test_groups_larger_than_a_block_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    monkeypatch.setattr(linking, "BROADCAST_ROWS", 0)
    check(spark, varied_copies(2, 2, 90, [120]), 5, 80)


def test_rows_stored_twice_match_brute_force(spark):
    rows = varied_copies(8, 150, 4, [40, 60], vocabulary=5000)
    df = spark.createDataFrame(rows + rows, "doc_id long, text string")
    got = near_duplicates(df, words=4, percent=80).collect()
    assert len(got) == 2 * len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 4, 80)


def test_a_large_group_returns_few_links(spark):
    """Thousands of rows around one text, in which each row is close to many others but not to all."""
    r = random.Random(6)
    base = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(2500):
        text = list(base)
        for _ in range(r.randrange(3)):
            text[r.randrange(60)] = f"x{r.randrange(10**6)}"
        rows.append((i, " ".join(text)))

    def similar(one, two):
        shared = len(np.intersect1d(one, two))
        return 100 * shared >= 85 * (len(one) + len(two) - shared)

    sets = dict(zip((i for i, _ in rows), shingle_sets([t.encode() for _, t in rows], 4), strict=True))
    members = [{"id": i, "reach": 15 * len(s), "sketch": linking.parity_sketch(s), "component": i, "block": 0, "unit": 185} for i, s in list(sets.items())[:400]]
    table = pa.table({
        "crossed": [False] * 400, "member": pa.array(members), "content": pa.array([sets[m["id"]].view(np.int64) for m in members]),
    })
    links = linking._join_rows(similar)(table)
    assert 0 < links.num_rows < 400
    check(spark, rows[:400] + rows[:50], 4, 85)
    groups = Counter(r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).collect())
    assert groups.total() == 2500
    assert groups.most_common(1)[0][1] > 1600  # all rows with one changed word or none


def test_long_regular_words_are_told_apart(spark):
    """A word of two letters in an order that polynomial hashes cannot tell from the swapped one."""
    order = ["ab"[bin(n).count("1") % 2] for n in range(4096)]
    word = "".join(order)
    check(spark, [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word)], 4, 85)


def test_empty_table_and_extra_columns(spark):
    schema = "doc_id long, text string, id int, size int, component string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", 9, 9, "x"), (1, "a b c d e f", 9, 9, "x"), (None, "a b c d e f", 1, 1, "y"), (None, "q", 1, 1, "")]
    got = sorted(near_duplicates(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, 1), (1, 2, 1), (None, 1, None), (None, 2, 1)]


def test_rows_that_repeat_an_id_are_compared_by_their_own_text(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "xyz"]
    rows = [(3, texts[0] + " end"), (5, texts[0]), (5, texts[1]), (9, texts[1] + " end"), (7, texts[2])]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (5, 3), (5, 5), (7, 7), (9, 5)]


def test_one_document_of_each_group_stays(spark):
    a, b = (" ".join(f"{name}{k}" for k in range(60)) for name in "xy")
    rows = [(3, a, 1), (5, a + " end", 2), (5, b, 3), (5, b, 3), (None, b, 4), (8, None, 5), (9, None, 6), (4, "", 7), (4, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r["row"] for r in got.collect()) == [1, 3, 5, 6, 7, 7]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "a long, b long")
    got = {r.id: r.component for r in linking.components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_sketches_never_differ_more_than_the_sets(spark):
    r = np.random.default_rng(0)
    rows, most = [], []
    for n in range(40):
        a = np.unique(r.integers(0, 2**63, 60 + 40 * n).astype(np.uint64))
        b = np.unique(np.concatenate([a[r.integers(0, 20) :], r.integers(0, 2**63, 9).astype(np.uint64)]))
        rows.append((n, linking.parity_sketch(a).tolist(), linking.parity_sketch(b).tolist()))
        most.append(len(np.setxor1d(a, b)))
    frame = spark.createDataFrame(rows, "n int, a array<long>, b array<long>")
    for row in frame.select("n", linking._apart(frame.a, frame.b).alias("apart")).collect():
        assert most[row.n] - 12 <= row.apart <= most[row.n]
