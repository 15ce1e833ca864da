"""The miner against plain counting of all runs of words, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import collocations
from tillroll.llm.collocations import count_phrases, split_words

SCHEMA = "text string, lang string, phrase long"


def made_up(seed=5, texts=300):
    r = random.Random(seed)
    words = ["Élan", "new", "York", "city", "of", "the", "a,b", "stop.", "tab\tbed", "x" * 300, "new york city hall", "ÉLAN"]
    rows = [(" ".join(r.choices(words, weights=range(1, 13), k=r.randrange(40))), r.choice(["en", "de", None]), 1) for _ in range(texts)]
    return [*rows, *rows[:20], (None, "en", 1), ("", "fr", 1), ("...", "fr", 1), ("solo", "it", None)]


def brute_force(rows, least, percent, top):
    total, runs = Counter(), {}
    for text, lang, _ in rows:
        own = runs.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n\v\f\r]", text or ""):
            words = re.findall(r"[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in runs.items():
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in chosen.items():
            inside = (f for q, f in chosen.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * f >= percent * a for f in inside):
                continue
            cuts = [(counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_plain_counting(spark, top):
    rows = made_up()
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), top=top).collect()
    want = brute_force(rows, 30, 80, top)
    assert len(want) > 10
    assert sorted(map(tuple, got)) == want


def test_results_do_not_depend_on_the_filter(spark, monkeypatch):
    rows = made_up(6)
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(collocations, "FILTER_BITS", 7)  # nearly every rare run is a false hit
    assert sorted(map(tuple, collocations.collocations(docs, least=5).collect())) == brute_force(rows, 5, 80, 2000)


def test_runs_with_equal_fingerprints_are_told_apart():
    words = split_words([b"a b a b c a b"], ["en"])
    at = np.arange(6)
    found = Counter()
    for pointer, times in count_phrases(words, at, np.zeros(6, dtype=np.uint64), 2):
        found.update({tuple(words.vocabulary[int(i)].as_py() for i in words.ids[p : p + 2]): n for p, n in zip(pointer, times, strict=True)})
    assert found == {(b"a", b"b"): 3, (b"b", b"a"): 1, (b"b", b"c"): 1, (b"c", b"a"): 1}


def test_each_run_is_counted_at_its_first_occurrence():
    words = split_words([None, b"B a\tb A", b"", b"..,", "b A É é".encode()], ["en", "en", "fr", "fr", "de"])
    assert words.vocabulary.to_pylist() == [b"b", b"a", "É".encode(), "é".encode()]
    runs = {}
    for n, at, prints in collocations._runs(words, collocations.new_filter(7), 0, 4):
        (pointer, times), = count_phrases(words, at, prints, n)
        runs[n] = list(zip(pointer.tolist(), times.tolist(), strict=True))
    assert runs[1] == [(0, 2), (1, 2), (4, 1), (5, 1), (6, 1), (7, 1)]  # languages are counted apart
    assert runs[2] == [(0, 2), (1, 1), (4, 1), (5, 1), (6, 1)]
    assert runs[4] == [(0, 1), (4, 1)]
    assert not list(collocations._runs(split_words([None, b""], ["en", "fr"]), collocations.new_filter(7), 0, 4))


def test_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([("go on " * 400_000, None, 1)], SCHEMA)
    (row,) = collocations.collocations(docs, longest=2).where("phrase = 'go on'").collect()
    assert (row.lang, row.a, row.l, row.r, row.n) == ("und", 400_000, 400_000, 400_000, 800_000)
    assert collocations.collocations(docs.limit(0)).count() == 0
