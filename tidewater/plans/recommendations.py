"""Recommends tracks that listeners with the same taste play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ordering import ordered_position
from tidewater.session import with_small_tasks
from tidewater.sources.tables import read_table

#: Plays by everyone that weigh as much as a taste group's own, so that small groups follow the crowd.
CROWD_PLAYS = 1000


def _ranked(tracks: DataFrame) -> DataFrame:
    """Each list's tracks numbered from the highest score, ties by track id, in many tasks."""
    return ordered_position(tracks, F.struct(-F.col("score"), F.substring("track_id", 1, 2)),
                            [F.desc("score"), "track_id"], "place", ["list"])


def recommend_tracks(plays: DataFrame, tracks: DataFrame, before: str, count: int = 10) -> DataFrame:
    """``count`` tracks for each listener that they hadn't played ``before`` a moment, best first.

    Listeners whose most played genre is the same form a taste group.  A track's score in a group is the
    group's plays of it plus its share of all plays times ``CROWD_PLAYS``.  Only plays before the moment and of
    catalogued tracks are used.

    A listener who has played n tracks finds their best new ones among the first n + ``count`` of the group's
    own tracks and the first n + ``count`` of all tracks: what the group never played is ordered as for
    everyone.  So the candidates grow with the plays, not with listeners times tracks.
    """
    genres = tracks.groupBy("track_id").agg(F.min("track_genre").alias("genre"))
    played = (plays.where(F.col("listen_time") < F.lit(before).cast("timestamp_ntz"))
              .groupBy("user_id", "track_id").agg(F.count("*").alias("plays")).join(genres, "track_id"))
    listeners = played.groupBy("user_id", "genre").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("tracks")).groupBy("user_id").agg(
        F.max_by("genre", F.struct("plays", "genre")).alias("taste"), F.sum("tracks").alias("tracks"))

    total = played.agg(F.sum("plays").alias("all_plays"))
    crowd = (played.groupBy("track_id").agg(F.sum("plays").alias("plays")).crossJoin(F.broadcast(total))
             .select("track_id", (F.col("plays") * CROWD_PLAYS / F.col("all_plays")).alias("crowd")))
    own = (played.join(listeners.select("user_id", "taste"), "user_id").groupBy("taste", "track_id")
           .agg(F.sum("plays").alias("plays")).join(crowd, "track_id")
           .select(F.concat(F.lit("taste "), "taste").alias("list"), "track_id",
                   (F.col("plays") + F.col("crowd")).alias("score")))
    lists = _ranked(own.unionByName(crowd.select(F.lit("everyone").alias("list"), "track_id", F.col("crowd").alias("score"))))

    wanted = listeners.select(
        "user_id", F.explode(F.array(F.concat(F.lit("taste "), "taste"), F.lit("everyone"))).alias("list"), "tracks")
    wanted = wanted.select("user_id", "list", F.explode(F.sequence(F.lit(1).cast("long"), F.col("tracks") + count)).alias("place"))
    new = (wanted.join(lists, ["list", "place"]).join(played.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti")
           .groupBy("user_id", "track_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "track_id")
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("user_id", "rank", "track_id"))


def recommend_tracks_job(spark: SparkSession, base: str, before: str = "2024-12-01 00:00:00") -> DataFrame:
    spark = with_small_tasks(spark, partitions=1000)
    return recommend_tracks(read_table(spark, base, "plays"), read_table(spark, base, "tracks"), before)
