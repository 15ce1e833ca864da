"""Benchmark passages in documents against a search over all windows."""

import random
import re

from tillroll.llm.decontamination import contamination_report, cut_overlaps, drop_contaminated, find_overlaps


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=13):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        n = min(window, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i : i + n] == own[k : k + n]:
                    hit |= set(range(i, i + n))
                    names.add("" if name is None else str(name))
    return len(words), sorted(hit), sorted(names)


def made_up(seed=3):
    r = random.Random(seed)
    say = lambda n: [f"{r.choice('aéB')}{r.randrange(60)}" for _ in range(n)]
    items = [(i, " ".join(say(r.choice([2, 5, 13, 14, 40])))) for i in range(12)] + [(12, None), (13, "--"), (None, "zz ZZ zz")]
    items += [items[4], (99, items[5][1])]
    docs = []
    for i in range(60):
        text = say(r.choice([0, 3, 30, 200]))
        for _ in range(r.randrange(3)):
            own = (r.choice(items)[1] or "").split()
            cut = r.randrange(4)
            at = r.randrange(len(text) + 1)
            text[at:at] = [w.upper() for w in own[cut:]]
        docs.append((i, r.choice([" ", "\n", "... "]).join(text)))
    return docs + [(60, None), (60, ""), (None, "zz, zz-zz")], items


def test_hits_match_brute_force_in_one_or_more_blocks(spark):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS hits")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 200):
        got = find_overlaps(frame, bench, block_bytes=block).collect()
        found = sorted(
            (str(r.doc.doc_id), r.doc.text or "", r.n_words, [i for s in r.hits for i in range(s.start, s.end)], r.items)
            for r in got
        )
        assert found == sorted((str(i), text or "", *brute_force(text, items)) for i, text in docs)


def test_documents_and_spans_are_removed(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    filler = " ".join(f"w{i}" for i in range(400))
    docs = [(1, f"Well: {passage.upper()}!"), (2, f"{filler} ({passage}) end"), (3, "fine"), (4, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert sorted(r.doc_id for r in drop_contaminated(frame, bench).collect()) == [2, 3, 4]
    assert {r.doc_id: r.text for r in cut_overlaps(frame, bench).collect()} == {
        1: "Well: !", 2: f"{filler} () end", 3: "fine", 4: None,
    }
    report = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination_report(frame, bench).collect()}
    assert report == {1: (14, 13, 1, True), 2: (414, 13, 1, False), 3: (1, 0, 0, False), 4: (0, 0, 0, False)}


def test_empty_tables(spark):
    docs, bench = "doc_id long, text string", "item_id long, text string"
    assert find_overlaps(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], bench)).count() == 0
    [row] = find_overlaps(spark.createDataFrame([(1, "a")], docs), spark.createDataFrame([], bench)).collect()
    assert (row.n_words, row.hits, row["items"]) == (1, [], [])
