"""Toxicity by accuracy on texts that the classifier hasn't seen; the texts are made up for the test."""

import random

import numpy as np

from tidewater.llm import toxicity

CALM = "the river runs past the old mill and on to the sea with all its boats by night".split()
RUDE = ["blorgish", "snarfing", "grumblot"]


def text(seed, rude, n=60):
    rnd = random.Random(seed)
    words = rnd.choices(CALM, k=n)
    for _ in range(3 * rude):
        words[rnd.randrange(n)] = rnd.choice(["un", "so", ""]) + rnd.choice(RUDE)
    return " ".join(words)


def scores(spark, texts, model):
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id int, text string, score string")
    return [r[0] for r in rows.repartition(2).select(toxicity.score("text", model), "id").orderBy("id").collect()]


def test_unseen_texts(spark, scratch):
    rows = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1), ("no label", None), ("", 0)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int").repartition(3), scratch)
    found = scores(spark, [text(1000 + i, i % 2) for i in range(200)], model)
    assert np.mean([(s >= 0.5) == i % 2 for i, s in enumerate(found)]) > 0.97
    spaced = " ".join(CALM * 200)
    null, empty, long, rude, upper = scores(
        spark, [None, "", spaced * 100, spaced * 100 + " blorgish snarfing", "BLORGISH SNARFING GRUMBLOT"], model)
    assert null == empty < 0.5 and long < rude and upper > 0.5


def test_pieces_of_a_long_text_hold_all_ngrams(monkeypatch):
    whole = text(1, True, 500)
    once = {int(h) for part in toxicity.ngrams(whole) for h in part}
    monkeypatch.setattr(toxicity, "PIECE", 100)
    assert {int(h) for part in toxicity.ngrams(whole) for h in part} == once


def test_few_labels(spark, scratch):
    rows = spark.createDataFrame([("a text", 1)] * 3, "text string, toxic int")
    assert scores(spark, ["a text", None], toxicity.fit(rows, scratch + "/a")) == [1.0, 1.0]
    assert max(scores(spark, ["a text", None], toxicity.fit(rows.limit(0), scratch + "/b"))) < 1e-9
    both = rows.union(rows.selectExpr("text", "0"))
    assert scores(spark, ["a text"], toxicity.fit(both, scratch + "/c")) == [0.5]


def test_labelled_documents(spark):
    docs = spark.createDataFrame([(i, f"text {i}", 7) for i in [*range(50), 3]] + [(None, "x", 7)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame(
        [(i, i % 2, 1) for i in range(40)] + [(4, 1, 1), (6, None, 1), (None, 1, 1)], "doc_id long, toxic int, quality int")
    found = sorted(map(tuple, toxicity.labelled_documents(docs, labels).select("doc_id", "toxic").collect()))
    kept = {r[0] for r in docs.where(~toxicity.held_out(docs.doc_id)).collect()}
    assert found == sorted((i, int(i % 2 or i == 4)) for i in [*range(40), 3] if i in kept)
