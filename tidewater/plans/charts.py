"""Weekly track charts of each country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ordering import ordered_position
from tidewater.sources.tables import read_table


def country_charts(plays: DataFrame, listeners: DataFrame, places: int = 10) -> DataFrame:
    """The ``places`` most played tracks of each country and week (from Monday), with their earlier places.

    Ties go by track id.  ``previous_place`` is the place of the week before, also below the chart, and null if
    the track wasn't played then.  Repeated deliveries and repeated accounts count once.

    Plays are added up per listener, week and track before they meet the accounts.  Places are numbered in
    groups of equally often played tracks, so a week's catalogue is never ordered by one task.
    """
    week = F.trunc(F.to_date("listen_time"), "week")
    counts = plays.distinct().groupBy("user_id", week.alias("week"), "track_id").agg(F.count("*").alias("plays"))
    countries = (listeners.select("user_id", F.upper("user_country").alias("user_country"))
                 .dropDuplicates(["user_id"]).where("user_country is not null"))
    tracks = counts.join(countries, "user_id").groupBy("user_country", "week", "track_id").agg(
        F.sum("plays").alias("plays"))
    placed = ordered_position(tracks, F.struct(-F.col("plays"), F.substring("track_id", 1, 2)),
                              [F.desc("plays"), "track_id"], "place", ["user_country", "week"])

    weeks = Window.partitionBy("user_country", "track_id").orderBy("week")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_week = F.lag("week").over(weeks) == F.date_sub("week", 7)
    return placed.select(
        "user_country", "week", F.col("place").cast("int").alias("place"), "track_id", "plays",
        F.when(last_week, F.lag("place").over(weeks)).cast("int").alias("previous_place"),
        F.min("place").over(so_far).cast("int").alias("best_place"),
        F.count_if(F.col("place") <= places).over(so_far).cast("int").alias("weeks_on_chart"),
    ).where(F.col("place") <= places)


def country_charts_job(spark: SparkSession, base: str) -> DataFrame:
    return country_charts(read_table(spark, base, "plays"), read_table(spark, base, "listeners"))


COUNTRY_CHARTS_SQL = """
WITH countries AS (
  SELECT DISTINCT user_id, upper(user_country) AS user_country FROM listeners WHERE user_country IS NOT NULL),
counts AS (
  SELECT user_country, CAST(date_trunc('week', listen_time) AS DATE) AS week, track_id, count(*) AS plays
  FROM (SELECT DISTINCT * FROM plays) JOIN countries USING (user_id) GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_country, week ORDER BY plays DESC, track_id) AS place FROM counts)
SELECT a.user_country, a.week, a.place, a.track_id, a.plays, any_value(b.place) FILTER (WHERE b.week = a.week - 7)
       AS previous_place, min(b.place) AS best_place, count(*) FILTER (WHERE b.place <= 10) AS weeks_on_chart
FROM placed a JOIN placed b ON a.user_country = b.user_country AND a.track_id = b.track_id AND b.week <= a.week
WHERE a.place <= 10 GROUP BY ALL
"""
