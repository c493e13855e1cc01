"""Streaming daily genre KPI, and a keyed KPI table fed by arriving KPI files.

``stream_genre_kpi`` keeps, per (genre, day), the play count and the sum and count of known
track durations in the state store.  There is no watermark, so a play that arrives days late
still updates its day; the state is bounded by genres x calendar days, not by plays.  Each
micro-batch's updated groups are upserted into a keyed snapshot store under a version equal to
the batch id, so a batch replayed after a failure rewrites the same snapshot and nothing is
counted twice.

``stream_kpi_files`` reads KPI files as they arrive and keeps, per (genre, day), the row of the
latest file (by modification time, then name), replacing the stored row whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import round_ratio_half_up
from tidewater.sources import store
from tidewater.sources.tables import PLAYS
from tidewater.sources.files import CSV_OPTIONS
from tidewater.streaming.links import ANY_AGE, run_to_end, use_rocksdb_state

KPI_KEY = ["track_genre", "listen_date"]
KPI_FILE_SCHEMA = ("track_genre string, listen_date date, avg_duration_ms double, "
                   "stream_count bigint, avg_duration_minutes double, source_file string")


def play_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 50
                ) -> DataFrame:
    """Plays arriving as Parquet files (any folder layout below ``source_dir``)."""
    return (spark.readStream.schema(PLAYS).option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true").parquet(source_dir))


def running_genre_totals(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Streaming aggregate per (genre, day): plays, known-duration plays and duration sum."""
    catalogue = tracks.select("track_id", "track_genre", "duration_ms")
    joined = (plays.select("track_id", F.to_date("listen_time").alias("listen_date"))
              .join(catalogue, "track_id", "inner"))
    return joined.groupBy(*KPI_KEY).agg(
        F.count(F.lit(1)).alias("stream_count"),
        F.count("duration_ms").alias("n_known"),
        F.sum("duration_ms").alias("duration_sum"))


def kpi_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        *KPI_KEY,
        F.try_divide(F.col("duration_sum").cast("double"), F.col("n_known").cast("double"))
        .alias("avg_duration_ms"),
        F.col("stream_count").cast("long").alias("stream_count"),
        round_ratio_half_up("duration_sum", "n_known * 60000", 2).alias("avg_duration_minutes"))


def stream_genre_kpi(spark: SparkSession, plays_dir: str, tracks: DataFrame, store_root: str,
                     checkpoint: str, files_per_trigger: int = 50) -> DataFrame:
    """Consume every play file that has arrived; returns the KPI as of the last batch."""
    use_rocksdb_state(spark)
    totals = running_genre_totals(play_stream(spark, plays_dir, files_per_trigger), tracks)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert_by_key(spark, store_root, batch, key=KPI_KEY, version=batch_id + 1)

    query = (totals.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return kpi_from_totals(store.read_store(spark, store_root))


def kpi_file_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 100
                    ) -> DataFrame:
    """KPI CSV files, one folder ``source_file=<delivery>`` per delivered play file."""
    return (spark.readStream.schema(KPI_FILE_SCHEMA).options(**CSV_OPTIONS)
            .option("maxFileAge", ANY_AGE)
            .option("maxFilesPerTrigger", files_per_trigger).csv(source_dir)
            .withColumn("arrival", F.struct(F.col("_metadata.file_modification_time")
                                            .alias("t"), F.col("source_file").alias("f"))))


def stream_kpi_files(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                     files_per_trigger: int = 100) -> DataFrame:
    """Upsert every arrived KPI file into the keyed table; the latest file's row wins."""
    rows = kpi_file_stream(spark, source_dir, files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert_by_key(spark, store_root, batch, key=KPI_KEY, order="arrival",
                            version=batch_id + 1)

    query = (rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return store.read_store(spark, store_root).select(
        "track_genre", "listen_date", "avg_duration_ms", "stream_count",
        "avg_duration_minutes", "source_file")
