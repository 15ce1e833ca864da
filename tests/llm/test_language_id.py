"""Phrase counts against a plain search in the samples, and accuracy on rows never learned from."""

import os
import random

from tillroll.llm import language_id
from tillroll.llm.language_id import count_phrases, learn, letters_of, predict_languages


def plain_count(text, sample):
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    return phrases


def test_phrases_match_a_plain_search(monkeypatch):
    r = random.Random(3)
    samples = {name: ["".join(r.choices(letters, k=400))] for name, letters in (("a", "ab c"), ("b", "abcdé ")) }
    texts = ["".join(r.choices("abcdéx 1", k=n)) for n in (0, 1, 2, 30, 200, 1000)]
    known = learn(samples, size=600)
    for piece in (10_000, 7):
        monkeypatch.setattr(language_id, "PIECE", piece)
        got = count_phrases(texts, known)
        for text, counts in zip(texts, got, strict=True):
            data = letters_of([text])[0].tobytes()
            parts = [data[i : i + piece] for i in range(0, len(data), piece)]
            for name, count in zip(known.names, counts, strict=True):
                sample = letters_of(samples[name])[0].tobytes()[:300]
                assert count == sum(plain_count(part, sample) for part in parts)


def test_held_out_documents_are_told_right(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    got = predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(got) == docs.count()
    held = got[got.held_out & got.lang.notna()]
    assert len(held) > 1000
    assert (held.lang == held.lang_pred).mean() > 0.98


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, "the cat and the dog" if i % 2 else "le chat et le chien", "en" if i % 2 else "fr", "") for i in range(1, 20)]
    odd = [(50, None, "en", ""), (51, "", "en", ""), (52, "12 !? …", None, ""), (None, "le chat", None, ""), (54, "the dog " * 200_000, None, ""), (54, "the dog", None, ""), (55, "漢字", None, "")]
    docs = spark.createDataFrame([*rows, *odd], schema)
    got = predict_languages(docs).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= row.score <= 1 for row in got)
    told = {(row.doc_id, row.lang_pred) for row in got}
    assert {(50, "und"), (51, "und"), (52, "und"), (None, "fr"), (54, "en")} <= told
    assert {row.lang_pred for row in predict_languages(docs.drop("lang").selectExpr("*", "CAST(NULL AS string) lang")).collect()} == {"und"}
    assert predict_languages(docs.limit(0)).count() == 0
