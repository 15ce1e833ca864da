"""The line model against plain sums over all labellings, and its accuracy on rows it never saw."""

import itertools
import os

import numpy as np

from tillroll.llm.line_quality import LineModel, held_out, messages, quality_scores, score_texts, train


def test_marginals_match_a_sum_over_all_labellings():
    r = np.random.default_rng(1)
    steps, bounds = r.normal(size=(2, 2)), np.array([0, 1, 5, 7])
    evidence = r.normal(size=7) * 2
    got = 1 / (1 + np.exp(-sum(messages(evidence, bounds, steps))))
    for a, b in itertools.pairwise(bounds):
        weight = {}
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            total = sum(e for e, y in zip(evidence[a:b], labels, strict=True) if y)
            weight[labels] = np.exp(total + sum(steps[p, q] for p, q in itertools.pairwise(labels)))
        for t in range(b - a):
            good = sum(w for labels, w in weight.items() if labels[t])
            assert np.isclose(got[a + t], good / sum(weight.values()))


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_scores(docs, labels)
    assert scored.count() == docs.count()
    got = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert len(got) > 500
    assert (got.predicted == got.quality).mean() > 0.97
    ranks, good = got.score.rank(), got.quality == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.98


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string"
    rows = [(1, None, "x"), (1, None, "x"), (2, "", ""), (None, "a\n\nb" * 20_000, ""), (4, "Fine words here.", "")]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (1, 0, 0), (None, 1, 0), (9, 0, 0)], "doc_id long, quality int, toxic int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert quality_scores(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert [r.h for r in docs.select(held_out().alias("h")).collect()].count(None) == 0


def test_an_untrained_model_is_undecided(spark):
    model = train(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int"))
    assert isinstance(model, LineModel)
    assert score_texts([b"a", b""], model)[0].tolist() == [0.5, 0.5]
