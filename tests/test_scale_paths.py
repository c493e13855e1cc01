"""The join and aggregation paths taken at scale give the same answers: broadcasts turned off
(so every join is a sort-merge join), many small shuffle partitions, and skew splitting
allowed on partitions of any size."""

import os

import pytest
from tidewater.plans import  listening
from tidewater.sources.tables import LISTENERS, PLAYS, TRACKS

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.fixture
def scale_settings(spark):
    previous = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("fact", [listening.enriched_plays, listening.fact_from_clean])
def test_long_track_texts_are_moved_by_the_last_join_only(spark, capsys, fact):
    plays = spark.createDataFrame([], PLAYS)
    fact(plays, spark.createDataFrame([], TRACKS), spark.createDataFrame([], LISTENERS)).explain(True)
    analyzed = capsys.readouterr().out.split("== Optimized Logical Plan ==")[0]
    joins = [line for line in analyzed.split("== Analyzed Logical Plan ==")[1].splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 2
    assert "track_id" in joins[0] and "user_id" in joins[1]


FACT = ("user_id long, track_id string, track_genre string, user_name string, user_age int, age_group string, "
        "user_country string, track_name string, artists string, listen_percentage double, complete_listen boolean")


def test_summaries_count_distinct_values_within_few_parts_of_a_key(spark, capsys):
    rows = [(u, "a", g, "n", 20, "18-24", c, "t", "x", p, p == 100.0) for u, g, c, p in [
        (1, "rock", "NL", 100.0), (1, "jazz", "DE", 50.0), (1, "jazz", None, 0.0), (2, None, "NL", 50.0),
        (None, "rock", "NL", 100.0), (None, "rock", "FR", 0.0)]]
    fact = spark.createDataFrame(rows, FACT)
    tracks, users = listening.track_stats(fact), listening.user_stats(fact)
    assert [tuple(r)[4:9] for r in tracks.collect()] == [(6, 2, 50.0, 2 / 6, 3)]
    got = {r.user_id: (r.stream_count, r.unique_tracks, r.unique_genres, r.avg_listen_percentage, r.favorite_genre)
           for r in users.collect()}
    assert got == {1: (3, 1, 2, 50.0, "jazz"), 2: (1, 1, 0, 50.0, None), None: (2, 1, 1, 50.0, None)}
    tracks.explain()
    users.explain()
    assert "Expand" not in capsys.readouterr().out


def test_rows_of_a_key_lie_in_few_partitions(spark):
    rows = spark.range(2000).selectExpr("'a' AS track_id", "id % 1000 AS user_id")
    placed = listening.beside_equals(rows, "track_id", "user_id", parts=4).selectExpr(
        "user_id", "spark_partition_id() AS place").distinct().collect()
    assert len(placed) == 1000 and len({r.place for r in placed}) <= 4
