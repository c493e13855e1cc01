"""Approximate jobs against exact answers, ordering operators against brute force, and the
classifier against the majority-class baseline on held-out enrolments."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.operators import search
from tidewater.operators.ordering import position_by_key, range_buckets, running_sum_by_key
from tidewater.plans import catalogue, classifier, listening
from tidewater.sources.tables import read_table


def test_approx_listeners_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    plays, tracks = read_table(spark, base, "plays"), read_table(spark, base, "tracks")
    est = catalogue.approx_daily_genre_listeners(plays, tracks)
    exact = (plays.join(tracks.select("track_id", "track_genre"), "track_id")
             .groupBy("track_genre", F.to_date("listen_time").alias("listen_date"))
             .agg(F.count_distinct("user_id").alias("exact")))
    both = est.join(exact, ["track_genre", "listen_date"], "full").collect()
    assert all(r.listeners is not None and r.exact is not None for r in both)
    close = sum(abs(r.listeners - r.exact) <= 0.05 * r.exact for r in both)
    assert close >= 0.95 * len(both)
    assert all(0.5 * r.exact <= r.listeners <= 2 * r.exact for r in both)


def test_approx_quantiles_rank_condition(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    plays, tracks = read_table(spark, base, "plays"), read_table(spark, base, "tracks")
    got = {r.track_genre: r for r in catalogue.approx_listen_quantiles(plays, tracks).collect()}
    values = defaultdict(list)
    genres = defaultdict(list)
    for r in tracks.select("track_id", "track_genre").collect():
        genres[r.track_id].append(r.track_genre)
    for r in plays.filter(F.col("listened_ms").isNotNull()).select("track_id",
                                                                   "listened_ms").collect():
        for g in genres.get(r.track_id, []):
            values[g].append(r.listened_ms)
    assert set(got) == set(values)
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[g].n == n
        for q, v in ((0.5, got[g].p50), (0.9, got[g].p90), (0.99, got[g].p99)):
            below = sum(x < v for x in vs)
            at_or_below = sum(x <= v for x in vs)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_positions_do_not_depend_on_partitioning(spark, data_root):
    visits = read_table(spark, os.path.join(data_root, "sf0.01"), "venue_visits")
    local = sorted((r.id, r.people) for r in visits.collect())
    expected_pos = {i: k + 1 for k, (i, _) in enumerate(local)}
    total, expected_run = 0, {}
    for i, p in local:
        total += p
        expected_run[i] = total
    for parts, per_bucket in ((1, 1 << 17), (7, 1 << 17), (3, 50), (5, 7)):
        df = visits.repartition(parts)
        pos = {r.id: r.position
               for r in position_by_key(df, "id", rows_per_bucket=per_bucket).collect()}
        run = {r.id: r.running_total
               for r in running_sum_by_key(df, "id", "people",
                                           rows_per_bucket=per_bucket).collect()}
        assert pos == expected_pos and run == expected_run


def test_random_sample_is_repeatable_and_distinct(spark, data_root):
    listeners = read_table(spark, os.path.join(data_root, "odd"), "listeners")
    a = sorted(map(str, listening.random_rows(listeners.repartition(3), 100, 5).collect()))
    b = sorted(map(str, listening.random_rows(listeners.repartition(11), 100, 5).collect()))
    assert a == b and len(set(a)) == len(a) == min(100, listeners.distinct().count())
    c = sorted(map(str, listening.random_rows(listeners, 100, 6).collect()))
    assert c != a


def test_classifier_beats_majority_class(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    out = classifier.final_result_classifier_job(spark, base).collect()
    assert len(out) > 100
    accuracy = sum(r.correct for r in out) / len(out)
    majority = Counter(r.final_result for r in out).most_common(1)[0][1] / len(out)
    assert accuracy > majority


def test_exact_quantiles_match_python(spark):
    import math

    from tidewater.operators.quantiles import exact_quantiles

    def interpolate(vals, p):
        vals = sorted(vals)
        pos = p * (len(vals) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)

    groups = {"a": [5.0, 1.0, 1.0, 3.0, -2.5, 0.0, 1e9, -1e-9, 7.25],
              None: [2.0], "b": [4.0, 4.0, 4.0, 4.0], "c": [-3.0, 10.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("d", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g].n == len(vs)
        for i, p in enumerate(probs):
            assert math.isclose(got[g][f"q{i}"], interpolate(vs, p), rel_tol=1e-12, abs_tol=1e-12)


def test_crowded_keys_are_spread_over_buckets(spark):
    """99% of the keys lie in a hundredth of their range, a twentieth are one key, and some are null."""
    keys = [i / 50 for i in range(9_400)] + [77.0] * 500 + [200.0 * i for i in range(1, 101)]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 10, "k double")
    buckets = range_buckets(df, "k", rows_per_bucket=200).where("k is not null").groupBy("__bucket").agg(
        F.count("*").alias("n"), F.min("k").alias("low"), F.max("k").alias("high")).orderBy("__bucket").collect()
    assert len(buckets) > 30 and max(b.n for b in buckets) < 1000
    assert all(a.high < b.low for a, b in zip(buckets, buckets[1:]))
    positions = position_by_key(df.where("k is not null").distinct(), "k", rows_per_bucket=200).orderBy("k").collect()
    assert [r.position for r in positions] == list(range(1, len(set(keys)) + 1))


def test_search_reads_only_the_terms_of_the_query(spark, scratch):
    docs = spark.createDataFrame([(i, f"word{i} common Été", "x") for i in range(50)] + [(50, None, "x"), (51, "!", "x")],
                                 "id int, text string, term string")
    search.build_index(docs, "text", scratch + "/index")
    hits = search.match_text(spark, scratch + "/index", "ÉTÉ, word7", 3, ["id"]).collect()
    assert [(r["rank"], r.id) for r in hits] == [(1, 7), (2, 0), (3, 1)] and hits[0].score > hits[1].score == hits[2].score
    plan = search.postings_of(spark, scratch + "/index", ["word7"])._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,word7)]" in plan or "In(term, [word7])" in plan
    for nothing in (None, "", "?!", "unheard"):
        assert search.match_text(spark, scratch + "/index", nothing).count() == 0
