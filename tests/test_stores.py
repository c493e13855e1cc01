"""Sinks and stores: round trips, idempotent upserts and loads, restarts after a failure."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import warehouse
from tidewater.sources.tables import read_table


def test_warehouse_load_skips_loaded_files_and_recovers(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    plays = read_table(spark, base, "plays")
    target = os.path.join(scratch, "streams")
    files_ = [r[0] for r in plays.select("batch_file").distinct().orderBy("batch_file")
              .limit(3).collect()]
    # a first run that loaded only three files
    warehouse.load_delivered_files(spark, plays.filter(F.col("batch_file").isin(files_)),
                                   target)
    # an interrupted run: rows written, but the run was never recorded
    (plays.filter(~F.col("batch_file").isin(files_))
     .select(*warehouse.STREAMS_COLUMNS, F.col("batch_file").alias("load_file"))
     .write.parquet(os.path.join(target, "data", "load=interrupted")))
    got = warehouse.load_delivered_files(spark, plays, target)
    assert got.count() == plays.count()
    assert warehouse.load_delivered_files(spark, plays, target).count() == plays.count()
    expected = sorted(map(str, plays.select(*warehouse.STREAMS_COLUMNS).collect()))
    assert sorted(map(str, got.collect())) == expected


def test_documents_store_round_trip(spark, data_root, scratch):
    from tidewater.plans import songs

    docs = songs.index_songs(read_table(spark, os.path.join(data_root, "odd"), "tracks"))
    path = os.path.join(scratch, "songs")
    songs.store_documents(spark, docs, path)
    back = songs.read_documents(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == \
        [(f.name, f.dataType) for f in docs.schema]
    assert back.count() == docs.count()


def test_listening_pipeline_writes_every_output(spark, data_root, scratch):
    from tidewater.plans import listening

    base = os.path.join(data_root, "odd")
    plays = read_table(spark, base, "plays")
    tracks = read_table(spark, base, "tracks")
    listeners = read_table(spark, base, "listeners")
    out = os.path.join(scratch, "pipeline")
    fact = listening.run_listening_pipeline(spark, plays, tracks, listeners, out)
    assert fact.count() == listening.play_fact(plays, tracks, listeners).count()
    profile = spark.read.parquet(os.path.join(out, "profile", "tracks", "columns"))
    assert profile.count() == len(tracks.columns)
    dup = spark.read.parquet(os.path.join(out, "profile", "plays", "duplicates")).first()
    assert dup.rows == plays.count() and dup.duplicates == dup.rows - dup.distinct_rows
    written = spark.read.parquet(os.path.join(out, "track_stats"))
    direct = listening.track_stats(listening.play_fact(plays, tracks, listeners))
    assert sorted(map(str, written.collect())) == sorted(map(str, direct.collect()))
    for name in ("clean_songs", "clean_users", "genre_stats", "user_stats", "country_stats",
                 "insights"):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0
