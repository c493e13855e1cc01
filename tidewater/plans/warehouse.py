"""Warehouse load of delivered play files into a streams table.

Each delivered file (``batch_file``) is a load unit.  Units already recorded in the target's
manifest are skipped by an anti-join; a run's rows become visible only when its units are
recorded, so an interrupted load is redone whole on the next run and never doubled.  The
target is created by the first load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_dir
from tidewater.sources import store
from tidewater.sources.tables import read_table

STREAMS_COLUMNS = ["user_id", "track_id", "listen_time", "listened_ms"]


def load_delivered_files(spark: SparkSession, plays: DataFrame, target: str) -> DataFrame:
    """Append every not-yet-loaded delivered file's rows; returns the streams table."""
    rows = plays.select(*STREAMS_COLUMNS, F.col("batch_file").alias("load_file"))
    store.append_once(spark, target, rows, "load_file")
    return read_streams(spark, target)


def read_streams(spark: SparkSession, target: str) -> DataFrame:
    return store.read_appended(spark, target, "load_file").select(*STREAMS_COLUMNS)


def warehouse_load_plays_job(spark: SparkSession, base: str) -> DataFrame:
    target = work_dir(spark, "warehouse_load_plays") + "/streams"
    return load_delivered_files(spark, read_table(spark, base, "plays"), target)


WAREHOUSE_LOAD_PLAYS_SQL = """
SELECT user_id, track_id, listen_time, listened_ms FROM plays
"""
