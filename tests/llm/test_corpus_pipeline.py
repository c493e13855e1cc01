"""The whole pipeline over documents made up for the test: what must go goes, clean documents stay."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no vocabulary")

WORDS = """the a of and to in is was it that with for on as by at from river mill boat field stone winter market
letter garden window teacher music village bread summer station morning engine paper forest island doctor bridge
carries follows paints builds forgets repairs welcomes measures""".split()
BENCHMARK = "which of these seven old harbours was closed when the northern railway reached the coast in spring"


def prose(seed, n=120):
    rnd = random.Random(seed)
    return ". ".join(" ".join(rnd.sample(WORDS, 8)) for _ in range(n // 8)) + "."


def run(spark, folder, rows, items):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return Counter(r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect())


def test_each_stage_removes_its_own(spark, scratch):
    clean = {i: prose(i) for i in range(40)}
    texts = [*clean.items(), *((100 + i, clean[7]) for i in range(5)), (7, clean[7]), (None, prose(99)),
             (200, None), (201, ""), (202, " \n"), (203, "too short"), (204, "## $$ %% && ** " * 40),
             (205, "again and again the same " * 60), (206, f"{prose(206)} {BENCHMARK} {prose(207)}"),
             (208, "12 34 56 78 90 11 22 33 44 55 66 77 88")]
    kept = run(spark, scratch, [(i, t, None if i == 3 else "en", None, None) for i, t in texts],
               [(1, BENCHMARK), (2, None), (3, "")])
    copies = {7, *range(100, 105)}
    assert sum(kept[i] for i in copies) == 1
    assert {i: n for i, n in kept.items() if i not in copies} == {
        **{i: 1 for i in clean if i != 7}, None: 1}


def test_no_documents(spark, scratch):
    assert not run(spark, scratch, [], [])
