"""Secrets in made-up texts against Python's own regular expressions."""

import hashlib
import random
import re

from tillroll.llm.secret_scan import RULES, Rule, find_secrets, secret_report, trigram_query


def plain_spans(text):
    out = []
    for n, (pattern, group, least) in enumerate([(RULES[0].pattern, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]):
        found = re.finditer(pattern, text or "", re.ASCII)
        out += [(m.start(), n, m.end()) for m in found if len(m[group]) >= least]
    return sorted(out)


def made_up(seed=5):
    """Texts of fragments of credentials, all invented for this test."""
    r = random.Random(seed)
    parts = ["token", "PassWord", "api_key", "apikey", "secret", '"', "'", " ", "  ", ":", "=", "é😀", "\n", "abc", "hunter2hunter2"]
    parts += ["AKIA", "AKIA0123456789AB", "XAKIAQQ", "deadbeef", "0" * 31, "f" * 33, "passwd = 'a.b+c/d=e'", "Api_Key:"]
    return ["".join(r.choices(parts, k=r.randrange(40))) for _ in range(400)]


def test_spans_match_plain_expressions(spark):
    texts = [*made_up(), None, "", "token=token: abcdefghijk", "x" * 200_000 + " secret=abcdefgh", "secret=abcdefgh"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[-1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS spans")
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(frame).collect()), key=str)
    assert got == sorted(((i, plain_spans(t)) for i, t in rows), key=str)
    assert sum(len(s) for _, s in got) > 100


def test_report_and_empty_table(spark):
    # The token is made up for this test.
    frame = spark.createDataFrame([(1, 'a token: "abcd1234"'), (2, "b")], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in secret_report(frame).collect()}
    said = "assign:2:18"
    assert got[1] == (1, 0, 0, hashlib.sha256(said.encode()).hexdigest(), said)
    assert got[2] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert secret_report(frame.limit(0)).count() == 0


def test_queries_hold_for_every_match():
    assert trigram_query(RULES[1].pattern) == [{"aki", "kia"}]
    assert trigram_query(RULES[2].pattern) == []
    for text in made_up():
        for m in re.finditer(RULES[0].pattern, text):
            low = m[0].lower()
            assert any(all(t in low for t in wanted) for wanted in trigram_query(RULES[0].pattern))
    assert trigram_query("ab|abcd") == []
    assert trigram_query("x(abc)+d?efg") == [{"xab", "abc", "efg"}, {"xab", "abc", "def", "efg"}]


def test_rules_without_trigrams_search_everything(spark):
    frame = spark.createDataFrame([(1, "a11"), (2, "b")], "doc_id long, text string")
    got = find_secrets(frame, rules=[Rule("number", "[0-9]+", 0, 1)]).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in got} == {1: [(1, 0, 3)], 2: []}
