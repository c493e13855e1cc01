"""Delivered play files: checked import with a quarantine, and items numbered within their file.

``import_plays`` reads text files as they were delivered.  Rows that can't be used aren't lost: they go to a
quarantine table with the first problem found, so a delivery can be mended and sent again.

``load_play_items`` gives each play an id made from its file and its place there.  Large files are
numbered by many tasks: the rows of each hour get their place among themselves, and the counts of the hours
before are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.relational import assign_row_ids
from tidewater.session import work_dir
from tidewater.sources import store
from tidewater.sources.delivered import column_types, delivered_rows, delivered_text
from tidewater.sources.tables import read_table

PLAY_TYPES = {"user_id": "bigint", "track_id": "string", "listen_time": "timestamp", "listened_ms": "bigint"}
IMPORTED = ("source_file string, user_id bigint, track_id string, listen_time timestamp_ntz, "
            "listened_ms bigint, problem string")


def with_problem(rows: DataFrame, tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """Adds the first problem of each play: 'unreadable', 'unknown track', 'unknown listener', or null.

    ``rows`` has ``readable``, which tells whether all values of a row could be converted.
    """
    known_tracks = tracks.select("track_id").distinct().withColumn("__track", F.lit(True))
    known_listeners = listeners.select("user_id").distinct().withColumn("__listener", F.lit(True))
    problem = (F.when(~F.col("readable"), "unreadable").when(F.col("__track").isNull(), "unknown track")
               .when(F.col("__listener").isNull(), "unknown listener"))
    return (rows.join(known_tracks, "track_id", "left").join(known_listeners, "user_id", "left")
            .withColumn("problem", problem).drop("__track", "__listener", "readable"))


def import_plays(spark: SparkSession, folder: str, tracks: DataFrame, listeners: DataFrame, target: str,
                 source_file: Column | str = "path") -> DataFrame:
    """Imports all play files below ``folder`` into two tables in the new folder ``target``.

    ``<target>/table=plays`` takes the rows without a problem, ``<target>/table=quarantine`` the others;
    both are written in one pass.  ``source_file`` names a row's file, given its ``path``.  Returns the
    rows of both tables.
    """
    rows = delivered_rows(spark, folder, PLAY_TYPES)
    source = F.col(source_file) if isinstance(source_file, str) else source_file
    checked = with_problem(rows.withColumn("source_file", source), tracks, listeners)
    table = F.when(F.col("problem").isNull(), "plays").otherwise("quarantine")
    (checked.select("source_file", *PLAY_TYPES, "problem", table.alias("table"))
     .write.partitionBy("table").parquet(target))
    return spark.read.schema(f"{IMPORTED}, table string").parquet(target).drop("table")


#: What the delivered play and price files are declared to hold.
DECLARED = {
    "plays": {**PLAY_TYPES, "batch_file": "string", "ingested_at": "timestamp"},
    "prices": {"date": "timestamp", "instrument": "string", "close": "double"},
}


def delivered_types(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Declared and apparent type of each column of the delivered tables, and the values that don't fit.

    ``folders`` holds the folder of each table's files.
    """
    out = None
    for name, folder in folders.items():
        found = column_types(delivered_text(spark, folder, list(DECLARED[name])), DECLARED[name])
        found = found.select(F.lit(name).alias("table_name"), "*")
        out = found if out is None else out.union(found)
    return out


def time_text(name: str) -> Column:
    """A time without zone as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = F.col(name).cast("string")  # ends with the last digit that isn't 0
    return F.rpad(F.concat(text, F.when(text.contains("."), "").otherwise(".")), 26, "0")


def play_items(plays: DataFrame) -> DataFrame:
    """Plays as items of text fields, keyed by their file up to its first dot and their place in it.

    Rows of a file stand in order of time, listener, track and time listened, nulls first.
    """
    hour = F.floor(F.unix_micros(F.col("listen_time").cast("timestamp")) / 3_600_000_000)
    numbered = assign_row_ids(plays, "batch_file", ["listen_time", "user_id", "track_id", F.col("listened_ms").asc_nulls_first()],
                              bucket=hour, stem=F.substring_index("batch_file", ".", 1))
    return numbered.select(
        "id", F.col("user_id").cast("string").alias("user_id"), "track_id",
        time_text("listen_time").alias("listen_time"),
        F.col("listened_ms").cast("string").alias("listened_ms"))


def load_play_items(spark: SparkSession, plays: DataFrame, root: str) -> DataFrame:
    """Writes the items of all plays to the keyed store at ``root``, replacing whole items; returns the store."""
    store.upsert_by_key(spark, root, play_items(plays), key="id")
    return store.read_store(spark, root)


def load_play_items_job(spark: SparkSession, base: str) -> DataFrame:
    return load_play_items(spark, read_table(spark, base, "plays"), work_dir(spark, "play-items") + "/store")


LOAD_PLAY_ITEMS_SQL = """
SELECT split_part(batch_file, '.', 1) || '_' || (ROW_NUMBER() OVER (
         PARTITION BY split_part(batch_file, '.', 1)
         ORDER BY listen_time, user_id, track_id, listened_ms NULLS FIRST) - 1) AS id,
       CAST(user_id AS VARCHAR) AS user_id, track_id,
       strftime(listen_time, '%Y-%m-%d %H:%M:%S.%f') AS listen_time,
       CAST(listened_ms AS VARCHAR) AS listened_ms
FROM plays
"""
