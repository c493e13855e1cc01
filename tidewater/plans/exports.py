"""Export of the cleaned listening tables and their summaries as CSV files that read back unchanged."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import age_group, count_pieces, days_between, popularity_category
from tidewater.plans import listening
from tidewater.session import checkpoint_root, work_dir
from tidewater.sources import files
from tidewater.sources.tables import read_table


def export_tables_of(plays: DataFrame, tracks: DataFrame, listeners: DataFrame,
                     as_of: str = "2025-01-01 00:00:00") -> dict[str, DataFrame]:
    """The exported tables by file name; features are derived from cleaned values.

    The play fact is checkpointed, as four tables are summaries of it.
    """
    songs, users = listening.clean_songs(tracks), listening.clean_users(listeners)
    checkpoint_root(plays.sparkSession)
    fact = listening.fact_from_clean(plays, songs, users).checkpoint()
    return {
        "songs_processed.csv": songs.withColumns({
            "duration_min": F.col("duration_ms") / 60000.0,
            "popularity_category": popularity_category("popularity"),
            "artist_count": count_pieces("artists", ",").cast("int")}),
        "users_processed.csv": users.withColumns({
            "age_group": age_group("user_age"),
            "account_age_days": days_between("created_at", F.lit(as_of).cast("timestamp_ntz")).cast("long")}),
        "track_analytics.csv": listening.track_stats(fact),
        "genre_analytics.csv": listening.genre_stats(fact),
        "user_analytics.csv": listening.user_stats(fact),
        "country_analytics.csv": listening.country_stats(fact),
    }


def filled_values(df: DataFrame, file: str) -> DataFrame:
    """For each column: the number of rows and of values that aren't null, counted in one pass."""
    counts = df.agg(F.count("*").alias("__rows"), *[F.count(c).alias(c) for c in df.columns])
    return counts.select(F.lit(file).alias("file"), "__rows", F.explode(F.map_from_arrays(
        F.array(*map(F.lit, df.columns)), F.array(*df.columns))).alias("column_name", "filled")).select(
        "file", "column_name", F.col("__rows").alias("rows"), "filled")


def export_listening_tables(spark: SparkSession, plays: DataFrame, tracks: DataFrame, listeners: DataFrame,
                            folder: str) -> DataFrame:
    """Writes the six files below ``folder`` and reads them back; returns what each column then holds.

    A rerun writes a new set, which from then on is the newest.
    """
    tables = export_tables_of(plays, tracks, listeners)
    files.export_tables(tables, folder)
    newest = files.newest_export(spark, folder)
    found = [filled_values(files.read_csv_back(spark, os.path.join(newest, name), df.schema), name)
             for name, df in tables.items()]
    out = found[0]
    for counts in found[1:]:
        out = out.union(counts)
    return out


def export_listening_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return export_listening_tables(
        spark, *(read_table(spark, base, name) for name in ("plays", "tracks", "listeners")),
        work_dir(spark, "listening-export"))


def _counts_sql(file: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{file}' AS file, '{c}' AS column_name, COUNT(*) AS rows, COUNT({c}) AS filled "
        f"FROM {file.removesuffix('.csv')}" for c in columns)


EXPORT_LISTENING_TABLES_SQL = f"""
WITH cleaned_songs AS ({listening.CLEAN_SONGS_SQL}), cleaned_users AS ({listening.CLEAN_USERS_SQL}),
songs_processed AS MATERIALIZED (
  SELECT *, duration_ms / 60000 AS duration_min,
         CASE WHEN popularity > 0 AND popularity <= 100 THEN 'in a band' END AS popularity_category,
         1 AS artist_count FROM cleaned_songs),
users_processed AS MATERIALIZED (
  SELECT *, CASE WHEN user_age > 0 AND user_age <= 100 THEN 'in a band' END AS age_group,
         TIMESTAMP '2025-01-01' - created_at AS account_age_days FROM cleaned_users),
track_analytics AS MATERIALIZED ({listening.TRACK_STATS_SQL}),
genre_analytics AS MATERIALIZED ({listening.GENRE_STATS_SQL}),
user_analytics AS MATERIALIZED ({listening.USER_STATS_SQL}),
country_analytics AS MATERIALIZED ({listening.COUNTRY_STATS_SQL})
{_counts_sql("songs_processed.csv", [*listening.TRACK_COLUMNS, "duration_min", "popularity_category", "artist_count"])}
UNION ALL {_counts_sql("users_processed.csv", [
    "user_id", "user_name", "user_country", "user_age", "created_at", "age_group", "account_age_days"])}
UNION ALL {_counts_sql("track_analytics.csv", [
    "track_id", "track_name", "artists", "genre", "stream_count", "unique_listeners", "avg_listen_percentage",
    "complete_listen_rate", "countries_reached", "engagement_score"])}
UNION ALL {_counts_sql("genre_analytics.csv", [
    "track_genre", "total_streams", "unique_tracks", "unique_listeners", "avg_popularity",
    "avg_listen_percentage", "complete_listen_rate"])}
UNION ALL {_counts_sql("user_analytics.csv", [
    "user_id", "user_name", "age", "age_group", "country", "stream_count", "unique_tracks", "unique_genres",
    "avg_listen_percentage", "complete_listen_rate", "favorite_genre", "genre_diversity"])}
UNION ALL {_counts_sql("country_analytics.csv", [
    "user_country", "user_count", "total_streams", "avg_streams_per_user", "avg_listen_percentage", "top_genre"])}
"""
