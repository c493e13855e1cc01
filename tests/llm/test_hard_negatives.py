"""Hard negatives against scores of all rows, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def all_scores(rows, step, scale=256):
    """The same result from every pair of an anchor and a row."""
    kept = {}
    for i, x, label, _ in rows:
        if i is not None and x is not None and label is not None and all(c is not None and np.isfinite(c) for c in x):
            row = (label, [int(np.floor(float(np.float32(c)) * scale)) for c in x])
            kept[i] = min(kept.get(i, row), row)
    size = max((len(x) for _, x in kept.values()), default=0)
    vectors = {i: np.array(x + [0] * (size - len(x))) for i, (_, x) in kept.items()}
    out = []
    for a in kept:
        if a % step:
            continue
        scores = sorted((-int(vectors[a] @ vectors[i]), i) for i in kept if i != a)
        for p, positive in [s for s in scores if kept[s[1]][0] == kept[a][0]][:5]:
            fit = [s for s in scores if kept[s[1]][0] != kept[a][0] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit[:5], 1)]
    return sorted(out)


def found(spark, scratch, rows, step):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, hn.hard_negatives(vectors, F.col("vec_id") % step == 0, scratch).collect()))


def made_up_rows(n, spread, seed=1):
    """Vectors around eight centres, rounded so that scores tie."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(8, 6))
    return [(i, np.round(centres[i % 8] + spread * rnd.normal(size=6), 1).tolist(), int(rnd.integers(3)), "own")
            for i in range(n)]


def test_equals_all_scores(spark, scratch, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 40)
    odd = [(3000, None, 1, ""), (3010, [1.0] * 6, None, ""), (None, [1.0] * 6, 1, ""), (3020, [1.0, None], 1, ""),
           (3030, [float("nan")] * 6, 1, ""), (3040, [float("inf")] * 6, 1, ""), (3050, [], 1, ""),
           (3060, [2.0], 2, ""), (3070, [0.0] * 6, 0, ""), (10, [9.0] * 6, 0, ""), (10, [9.0] * 6, 0, "")]
    rows = made_up_rows(900, 0.2) + odd + [(4000 + i, [0.5] * 6, i % 2, "") for i in range(300)]
    result = found(spark, scratch, rows, 10)
    assert len(result) > 1000 and result == all_scores(rows, 10)


def test_tables_without_results(spark, scratch):
    rows = made_up_rows(20, 0.2)
    assert found(spark, scratch + "/a", [], 10) == []
    assert found(spark, scratch + "/b", rows, 1000) == all_scores(rows, 1000)
    assert found(spark, scratch + "/c", [r for r in rows if r[0]], 1000) == []
    assert found(spark, scratch + "/d", [(i, x, 1, s) for i, x, _, s in rows], 10) == []


def test_search_of_clustered_rows_stops_early():
    rows = np.array([x for _, x, _, _ in made_up_rows(20_000, 0.05)]) * 256
    cells = hn.Cells(rows, [hn.codebook(half) for half in np.split(rows[:1000], 2, axis=1)])
    best, visited = hn.Best(5), 0
    for bound, places in cells.visit(rows[0]):
        if bound < best.least():
            break
        visited += len(places)
        best.add(rows[places] @ rows[0], places)
    assert visited < 10_000
    assert best.scores.tolist() == sorted(rows @ rows[0], reverse=True)[:5]
