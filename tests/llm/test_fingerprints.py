"""Exact duplicate groups against plain comparison of the texts."""

import hashlib
import re
from collections import defaultdict

from tillroll.llm.fingerprints import CHUNK, combine, exact_duplicates, fingerprint


def plain_groups(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0))
    out = []
    for text, members in groups.items():
        best = min(members)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(None if m[1] else m[2], None if best[1] else best[2], len(members), digest) for m in members]
    return sorted(out, key=str)


ROWS = [
    (1, "a b c"), (2, "abc"), (3, " a b\nc"), (4, "ab c"), (5, None), (6, ""), (7, " \t\r\n"), (8, "é x"), (9, "éx "),
    (2, "abc"), (2, "other"), (None, "a  b  c  d"), (None, "abcd"), (10, "ABC"), (11, "xy" * 200_000), (12, "xy " * 200_000),
    (13, "xy" * 199_999 + "yx"),
]


def check(spark, **how):
    df = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS bytes")
    got = exact_duplicates(df, **how).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == plain_groups(ROWS)
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_groups_match_plain_comparison(spark):
    check(spark)
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_colliding_fingerprints_do_not_join_different_texts(spark):
    check(spark, hashed=lambda text: (1, 1))


def test_fingerprints_combine():
    text = bytes(range(256)) * 5000
    for cut in (0, 1, CHUNK, 777_777, len(text)):
        assert combine(fingerprint(text[:cut]), fingerprint(text[cut:]), len(text) - cut) == fingerprint(text)
    assert fingerprint(text) != fingerprint(text[:-2] + text[-1:] + text[-2:-1])
