"""Segmentations against an enumeration of all of them, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from tillroll.llm.pieces import Segmenter, Vocabulary, encode, load_vocabulary


def toy(seed, spaces=False):
    r = random.Random(seed)
    pieces = {"a", "b", " ", "é"} | {"".join(r.choices("abcé", k=r.randrange(1, 5))) for _ in range(25)} | {" a", " ab", "  "}
    pieces |= {"a b"} if spaces else set()
    return Vocabulary({p: (i + 256, -float(r.randrange(1, 40))) for i, p in enumerate(sorted(pieces))}, list(range(256)), -100.0)


def all_scores(text, vocabulary):
    if not text:
        return [0.0]
    firsts = [(len(p), s) for p, (_, s) in vocabulary.pieces.items() if text.startswith(p)]
    if text[0] not in vocabulary.pieces:
        firsts.append((1, vocabulary.unknown))
    return sorted((s + rest for n, s in firsts for rest in all_scores(text[n:], vocabulary)), reverse=True)


@pytest.mark.parametrize("seed", range(6))
def test_ranked_segmentations_match_an_enumeration(seed):
    vocabulary, r = toy(seed), random.Random(seed)
    segmenter = Segmenter(vocabulary)
    for _ in range(40):
        word = "".join(r.choices("abcéx", k=r.randrange(1, 9)))
        want = all_scores(word, vocabulary)
        got = segmenter.ranked(word, 7)
        assert [s for s, _ in got] == want[:7] and len({ids for _, ids in got}) == len(got)
        score, ids, margin = segmenter.best(word)
        assert score == want[0] and segmenter.decode([vocabulary.pieces[" "][0], *ids]) == word
        assert margin == (want[0] - want[1] if len(want) > 1 else float("inf"))


@pytest.mark.parametrize("spaces", [False, True])
def test_texts_get_their_best_segmentations(spark, spaces):
    vocabulary, r = toy(9, spaces), random.Random(9)
    rows = [(i, "".join(r.choices("aabcé x", k=r.randrange(1, 11)))) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids")
    scores = {i: s for i, s in vocabulary.pieces.values()}
    for row in encode(frame, vocabulary, nbest=5).collect():
        want = all_scores(" " + row.doc.text, vocabulary)[:5]
        assert row.restored and [row.score, *(o.score for o in row.others)] == want
        for other in row.others:
            ids = list(row["ids"])
            for e in reversed(other.edits):
                ids[e["at"] : e["at"] + e["drop"]] = e["ids"]
            assert Segmenter(vocabulary).decode(ids) == row.doc.text
            if all(i > 255 for i in ids):
                assert sum(scores[i] for i in ids) == other.score


def test_round_trip_with_a_public_vocabulary(spark):
    texts = ["Hello  world", " \t\r\n x ", "▁ ▁a", "日本語 😀\x00", "<s> </s> <0x41>", "x" * 50_000, "word " * 20_000, "", None]
    frame = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    rows = encode(frame, load_vocabulary(), nbest=3).collect()
    assert len(rows) == 10 and all(r.restored for r in rows)
    assert len(rows[0].others) == 2 and not rows[2].others  # only one way to cut the latter
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert model.decode(rows[0]["ids"]) == texts[0]
    assert encode(frame.limit(0), load_vocabulary()).count() == 0
