"""Accounts that several people use at once, found by plays that overlap in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import with_small_tasks
from tidewater.sources.tables import read_table

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _microseconds(time: str) -> Column:
    """Microseconds from 1970 to a time without a zone, whatever the session's zone is."""
    day = F.unix_date(F.to_date(time)).cast("long")
    second = F.expr(f"cast(extract(second from {time}) * {SECOND} as bigint)")
    return ((day * 24 + F.hour(time)) * 60 + F.minute(time)) * (60 * SECOND) + second


def shared_accounts(plays: DataFrame) -> DataFrame:
    """Listeners with overlapping plays: how many, how many at once, and for how long in all.

    A play runs from its start up to, but not including, its end.  Repeated deliveries of a play count once,
    and plays without a listening time don't count.

    Starts and ends are counted per moment, and the number of running plays is their running total.  Each hour
    of an account is summed by itself and continued from the hours before, so no task orders all plays of an
    account that many people use.  A play runs alone if nothing else runs at its start and the next thing that
    happens is its end.
    """
    counted = plays.where("listened_ms > 0").select("user_id", "track_id", "listen_time", "listened_ms").distinct()
    start = _microseconds("listen_time")
    turns = F.explode(F.array(
        F.struct(start.alias("time"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct((start + F.col("listened_ms") * 1000).alias("time"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))))
    moments = (counted.select("user_id", turns.alias("turn")).groupBy("user_id", "turn.time")
               .agg(F.sum("turn.starts").alias("starts"), F.sum("turn.ends").alias("ends"))
               .withColumn("hour", F.floor(F.col("time") / HOUR))
               .withColumn("change", F.col("starts") - F.col("ends")))

    by_hour = Window.partitionBy("user_id").orderBy("hour")
    hours = moments.groupBy("user_id", "hour").agg(
        F.sum("change").alias("change"), F.min(F.struct("time", "ends")).alias("first")).select(
        "user_id", "hour", F.lead("first").over(by_hour).alias("next_hour"),
        F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    by_time = Window.partitionBy("user_id", "hour").orderBy("time")
    moments = (moments.withColumn("within", F.sum("change").over(by_time))
               .withColumn("next", F.lead(F.struct("time", "ends")).over(by_time))
               .join(hours, ["user_id", "hour"])
               .select("user_id", "time", "starts", (F.col("before") + F.col("within")).alias("running"),
                       F.coalesce("next", "next_hour").alias("next")))

    alone = (F.col("running") == 1) & (F.col("starts") > 0) & (F.col("next.ends") > 0)
    shared = F.when(F.col("running") > 1, F.col("next.time") - F.col("time")).otherwise(0)
    return (moments.groupBy("user_id")
            .agg(F.sum("starts").alias("plays"), (F.sum("starts") - F.count_if(alone)).alias("overlapping_plays"),
                 F.max("running").alias("most_at_once"), (F.sum(shared) / SECOND).alias("shared_seconds"))
            .where("overlapping_plays > 0"))


def shared_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return shared_accounts(read_table(with_small_tasks(spark, partitions=1000), base, "plays"))


SHARED_ACCOUNTS_SQL = """
WITH p AS (
  SELECT *, row_number() OVER () AS id, listen_time + to_milliseconds(listened_ms) AS stop
  FROM (SELECT DISTINCT user_id, track_id, listen_time, listened_ms FROM plays WHERE listened_ms > 0)),
pairs AS (
  SELECT a.user_id, a.id, count(*) FILTER (WHERE b.listen_time <= a.listen_time) + 1 AS at_start
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.id <> b.id
   AND a.listen_time < b.stop AND b.listen_time < a.stop
  GROUP BY ALL),
times AS (
  SELECT user_id, listen_time AS t FROM p UNION SELECT user_id, stop FROM p),
spans AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS u FROM times),
shared AS (
  SELECT user_id, sum(us) / 1e6 AS shared_seconds FROM (
    SELECT s.user_id, date_diff('microsecond', t, u) AS us FROM spans s
    JOIN p ON p.user_id = s.user_id AND p.listen_time <= t AND p.stop >= u
    GROUP BY s.user_id, t, u HAVING count(*) > 1)
  GROUP BY user_id)
SELECT user_id, (SELECT count(*) FROM p WHERE p.user_id = pairs.user_id) AS plays,
       count(*) AS overlapping_plays, max(at_start) AS most_at_once, any_value(shared_seconds) AS shared_seconds
FROM pairs JOIN shared USING (user_id) GROUP BY user_id
"""
