"""Streaming jobs equal their batch forms, also when stopped midway and restarted."""

import glob
import os

from pyspark.sql import functions as F

from tidewater.plans import web
from tidewater.sources.tables import read_table
from tidewater.streaming import kpi as skpi
from tidewater.streaming import links as slinks


def _lay_out(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` with increasing modification times."""
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(folder)
    for i, p in enumerate(sorted(glob.glob(os.path.join(folder, "part-*.parquet")))):
        os.utime(p, (1_600_000_000 + i, 1_600_000_000 + i))


def _move_half(src, dst):
    os.makedirs(dst, exist_ok=True)
    names = sorted(glob.glob(os.path.join(src, "part-*.parquet")))
    return names[: len(names) // 2], names[len(names) // 2:]


def _deliver_late(paths, inbox):
    """The files arrive now but are dated a month before those already read."""
    for i, p in enumerate(paths):
        os.utime(p, (1_600_000_000 - 30 * 86_400 + i,) * 2)
        os.link(p, os.path.join(inbox, os.path.basename(p)))


def test_stream_links_and_first_seen_restart(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    pages = read_table(spark, base, "raw_pages")
    staged = os.path.join(scratch, "staged")
    _lay_out(pages, staged, 4, "page_id")
    first_half, second_half = _move_half(staged, os.path.join(scratch, "in"))
    inbox = os.path.join(scratch, "in")
    for p in first_half:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    out, ck = os.path.join(scratch, "links"), os.path.join(scratch, "links_ck")
    seen_out, seen_ck = os.path.join(scratch, "seen"), os.path.join(scratch, "seen_ck")
    slinks.stream_links(spark, inbox, out, ck)
    slinks.stream_first_seen(spark, inbox, seen_out, seen_ck)
    _deliver_late(second_half, inbox)
    got = slinks.stream_links(spark, inbox, out, ck)
    seen = slinks.stream_first_seen(spark, inbox, seen_out, seen_ck)
    batch = web.scoped_links(pages)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    expected = batch.groupBy("link").agg(F.min("page_id").alias("first_page_id"))
    assert sorted(map(tuple, seen.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_kpi_files_latest_file_wins(spark, scratch):
    rows = [
        ("rock", "2024-01-01", 1.0, 1, 0.0, "f1"),
        ("rock", "2024-01-01", 2.0, 2, 0.0, "f2"),
        ("jazz", "2024-01-02", 3.0, 3, 0.0, "f1"),
    ]
    df = spark.createDataFrame(rows, "track_genre string, listen_date string, "
                                     "avg_duration_ms double, stream_count bigint, "
                                     "avg_duration_minutes double, source_file string")
    src = os.path.join(scratch, "kpi")
    df.write.partitionBy("source_file").option("header", True).csv(src)
    order = {"f1": 1, "f2": 2}
    for p in glob.glob(os.path.join(src, "source_file=*", "*.csv")):
        name = p.split("source_file=")[1].split("/")[0]
        os.utime(p, (1_600_000_000 + order[name],) * 2)
    got = skpi.stream_kpi_files(spark, src, os.path.join(scratch, "st"),
                                os.path.join(scratch, "ck"), files_per_trigger=10)
    result = {(r.track_genre, str(r.listen_date)): (r.stream_count, r.source_file)
              for r in got.collect()}
    assert result == {("rock", "2024-01-01"): (2, "f2"), ("jazz", "2024-01-02"): (3, "f1")}


def test_stream_kpi_files_restart_processes_each_file_once(spark, scratch):
    schema = ("track_genre string, listen_date string, avg_duration_ms double, "
              "stream_count bigint, avg_duration_minutes double, source_file string")
    src = os.path.join(scratch, "kpi")
    st, ck = os.path.join(scratch, "st"), os.path.join(scratch, "ck")

    def deliver(rows, name, stamp):
        spark.createDataFrame(rows, schema).write.mode("append").partitionBy("source_file") \
            .option("header", True).csv(src)
        for p in glob.glob(os.path.join(src, f"source_file={name}", "*.csv")):
            os.utime(p, (1_600_000_000 + stamp,) * 2)

    deliver([("rock", "2024-01-01", 1.0, 1, 0.0, "f1"), ("pop", "2024-01-01", 5.0, 5, 0.0, "f1")],
            "f1", 1)
    first = skpi.stream_kpi_files(spark, src, st, ck, files_per_trigger=1)
    assert {r.track_genre: r.stream_count for r in first.collect()} == {"rock": 1, "pop": 5}
    deliver([("rock", "2024-01-01", 2.0, 7, 0.0, "f2")], "f2", 2)
    second = skpi.stream_kpi_files(spark, src, st, ck, files_per_trigger=1)
    got = {r.track_genre: (r.stream_count, r.source_file) for r in second.collect()}
    assert got == {"rock": (7, "f2"), "pop": (5, "f1")}
    third = skpi.stream_kpi_files(spark, src, st, ck, files_per_trigger=1)
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, second.collect()))
    deliver([("rock", "2024-01-01", 3.0, 9, 0.0, "f0"), ("folk", "2024-01-01", 3.0, 3, 0.0, "f0")], "f0", -30 * 86_400)
    late = skpi.stream_kpi_files(spark, src, st, ck, files_per_trigger=1)
    assert {r.track_genre: r.stream_count for r in late.collect()} == {"rock": 7, "pop": 5, "folk": 3}


def test_pages_that_arrive_in_one_file_are_parsed_by_all_cores(spark, scratch):
    pages = spark.range(100).select(
        F.col("id").alias("page_id"), F.lit("https://wiki.example.org/wiki/A").alias("url"),
        F.lit("<html></html>").alias("html_content"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("created_at"))
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    pages.coalesce(1).write.parquet(inbox)
    tasks = web.with_facts(slinks.page_stream(spark, inbox)).select(
        "facts.complete", F.spark_partition_id().alias("task"))
    slinks.run_to_end(tasks.writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", os.path.join(scratch, "ck"))
                      .trigger(availableNow=True).start())
    written = spark.read.parquet(out)
    assert written.count() == 100
    assert written.select("task").distinct().count() == spark.sparkContext.defaultParallelism
