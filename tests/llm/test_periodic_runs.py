"""Periodic runs against a search of every period, on made-up words."""

import random

from tidewater.llm.periodic_runs import collapsed, repeated_runs, runs


def every_run(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(6, 4 * period) and not any((start, length, p) in found for p in range(1, period)):
                found.add((start, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(seed):
    """Random words with stretches that repeat 3 to 7 times, some of them nested."""
    rnd = random.Random(seed)
    kinds = rnd.choice([1, 2, 3, 5, 30, 300])
    words = [rnd.randrange(kinds) for _ in range(rnd.randrange(90))]
    for _ in range(rnd.randrange(4)):
        unit = [rnd.randrange(kinds) for _ in range(rnd.choice([1, 1, 2, 3, 5, 8, 9, 13, 20]))]
        unit = unit[:2] * 5 + unit if rnd.random() < 0.3 else unit
        at = rnd.randrange(len(words) + 1)
        words[at:at] = (unit * 8)[:rnd.randrange(3 * len(unit), 7 * len(unit) + 1)]
    return words


def test_runs_equal_a_search_of_every_period():
    found = 0
    for seed in range(1500):
        words = made_up_words(seed)
        assert runs(words) == every_run(words), words
        found += len(runs(words))
    assert found > 1000


def test_long_texts():
    assert runs([0] * 100_000) == [(0, 100_000, 1)]
    assert runs([*range(5000)] * 5 + [1, 2]) == [(0, 25_000, 5000)]
    nested = runs(([0] * 6 + [1]) * 5000)
    assert len(nested) == 5001 and nested[:2] == [(0, 6, 1), (0, 35_000, 7)]
    assert runs([*range(20_000)]) == []


def test_collapsed_keeps_the_first_period():
    words = "x a b a b a b a b a y".split()
    assert runs(words) == [(1, 9, 2)]
    assert collapsed(words, runs(words)) == "x a b y".split()


def test_column(spark):
    rows = [(1, "go on " * 4 + "\n\tend"), (2, None), (3, ""), (4, " \n"), (5, "ha ha " * 6), (5, "ha ha " * 6)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, runs string").repartition(2)
    out = {r.doc_id: r.f for r in docs.select("doc_id", repeated_runs("text").alias("f")).collect()}
    assert [tuple(r) for r in out[1].runs] == [(0, 8, 2)] and out[1].collapsed == "go on end"
    assert all(out[k].runs == [] and out[k].collapsed == "" for k in (2, 3, 4))
    assert [tuple(r) for r in out[5].runs] == [(0, 6, 1)] and out[5].collapsed == "ha ha"
    assert docs.limit(0).select(repeated_runs("text")).count() == 0
