"""Listening sessions: a listener's plays without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def _first_since_pause(start: Column, end_before: Column, pause: str) -> Column:
    """``start`` where it is more than ``pause`` after ``end_before``, or nothing was before."""
    goes_on = start <= end_before + F.expr(f"interval {pause}")
    return F.when(~F.coalesce(goes_on, F.lit(False)), start)


def listening_sessions(plays: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """One row per session with its plays, distinct tracks and time listened.

    A play more than ``pause`` after the listener's previous one begins a session.  Repeated rows
    count once.  Plays are put together within each day first and the days' parts per listener
    afterwards, so no task orders all plays of an account that many people share.
    """
    in_day = Window.partitionBy("user_id", "day").orderBy("listen_time")
    # Repeated rows meet where their day is put in order, so plays are moved once.
    rows = (plays.withColumn("day", F.to_date("listen_time")).repartition("user_id", "day").distinct())
    rows = rows.withColumn("first", _first_since_pause(
        F.col("listen_time"), F.lag("listen_time").over(in_day), pause))
    rows = rows.withColumn("part", F.max("first").over(
        in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Each part's tracks are counted once; a session of several parts adds them up by track below.
    tracks = rows.groupBy("user_id", "part", "track_id").agg(
        F.max("listen_time").alias("end"), F.count("*").alias("plays"),
        F.sum("listened_ms").alias("listened_ms"))
    by_time = Window.partitionBy("user_id").orderBy("part")
    parts = tracks.groupBy("user_id", "part").agg(F.max("end").alias("end"))
    parts = parts.withColumn("first", _first_since_pause(
        F.col("part"), F.lag("end").over(by_time), pause))
    sessions = parts.select("user_id", "part", F.max("first").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("session_start"))
    return (tracks.join(sessions, ["user_id", "part"])
            .groupBy("user_id", "session_start", "track_id")
            .agg(F.max("end").alias("end"), F.sum("plays").alias("plays"),
                 F.sum("listened_ms").alias("listened_ms"))
            .groupBy("user_id", "session_start")
            .agg(F.max("end").alias("session_end"), F.sum("plays").alias("plays"),
                 F.count("track_id").alias("tracks"), F.sum("listened_ms").alias("listened_ms")))


def listening_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return listening_sessions(read_table(spark, base, "plays"))


LISTENING_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(listen_time > lag(listen_time) OVER w + INTERVAL 30 MINUTE, true) AS begins
  FROM (SELECT DISTINCT * FROM plays) WINDOW w AS (PARTITION BY user_id ORDER BY listen_time)),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY listen_time) AS session FROM marked)
SELECT user_id, min(listen_time) AS session_start, max(listen_time) AS session_end,
       count(*) AS plays, count(DISTINCT track_id) AS tracks,
       CAST(sum(listened_ms) AS BIGINT) AS listened_ms
FROM numbered GROUP BY user_id, session
"""
