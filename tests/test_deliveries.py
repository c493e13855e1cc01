"""Delivered text files, exports that read back unchanged, and loads from stored files; all rows are made up."""

import datetime as dt
import os
import pathlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tidewater.operators.relational import sql_steps
from tidewater.plans import deliveries, songs, web
from tidewater.sources import delivered
from tidewater.sources.tables import read_table


def put(folder, texts):
    for name, text in texts.items():
        path = pathlib.Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def test_each_file_tells_its_separator(spark, scratch):
    folder = put(scratch, {
        "a b/x.csv": 'k,v,t\n1,"a,""b",2024-01-01 00:00:00.12\n 2, x ,\nn/a,,2024-02-30 00:00:00\n4\n5,6,,7\n',
        "y.csv": "k\tv\tt\n-7\t5,6\t2024-01-01 00:00:00\n\n8\t\"tab\there\"\t\n", "windows.csv": "k,v,t\r\n9,z,\r\n",
        "part-00000": "other,names\n1,2\n", "empty.csv": "", "notes.txt": "k,v,t\n1,2,\n"})
    rows = delivered.delivered_rows(spark, folder, {"k": "bigint", "v": "string", "t": "timestamp"})
    day = dt.datetime(2024, 1, 1)
    assert sorted(((r.k, r.v, r.t) for r in rows.where("readable").collect()), key=str) == sorted([
        (1, 'a,"b', day.replace(microsecond=120_000)), (-7, "5,6", day), (8, "tab\there", None), (9, "z", None)], key=str)
    # Padded and missing numbers, a day that doesn't exist, too few and too many values, an unknown header.
    assert rows.where("not readable").count() == 6
    assert rows.where("v = ' x '").first().k is None


@pytest.mark.parametrize("text, fits", [
    ("12", "bigint double"), ("-0", "bigint double"), ("99999999999999999999", "double"), ("1e3", "double"),
    ("1e999", ""), ("NaN", ""), (".5", "double"), (" 1", ""), ("1\n", ""), ("٣", ""), ("2024-02-29 23:59:59", "timestamp"),
    ("2023-02-29 00:00:00", ""), ("2024-01-01", ""), ("2024-01-01 24:00:00", ""), ("01.02.2024 00:00:00", "")])
def test_types_of_text(spark, text, fits):
    value = spark.createDataFrame([(text,)], "x string").select(
        *[delivered.converted(F.col("x"), k).isNotNull().alias(k) for k in delivered.PATTERNS]).first()
    assert [k for k in delivered.PATTERNS if value[k]] == fits.split()


def test_import_keeps_every_row(spark, scratch):
    folder = put(f"{scratch}/in", {"d1.csv": "user_id,track_id,listen_time,listened_ms\n"
                                   "1,a,2024-01-01 10:00:00.000001,5\n1,a,2024-01-01 10:00:00.000001,5\n"
                                   "x,a,2024-01-01 10:00:00,5\n1,b,2024-01-01 10:00:00,\n3,b,2024-01-01 10:00:00,5\n"
                                   "3,a,2024-01-01 10:00:00,5\n"})
    tracks = spark.createDataFrame([("a",), ("a",)], "track_id string")
    listeners = spark.createDataFrame([(1,), (1,), (None,)], "user_id bigint")
    out = deliveries.import_plays(spark, folder, tracks, listeners, f"{scratch}/out")
    assert sorted(str(r.problem) for r in out.collect()) == [
        "None", "None", "unknown listener", "unknown track", "unknown track", "unreadable"]
    assert spark.read.parquet(f"{scratch}/out/table=plays").count() == 2
    assert spark.read.parquet(f"{scratch}/out/table=quarantine").where("problem is null").count() == 0


def test_files_with_one_stem_share_no_ids(spark):
    day = dt.datetime(2024, 1, 1)
    plays = spark.createDataFrame(
        [(u, "t", day + dt.timedelta(minutes=50 * i), None if i % 3 else i, f, day)
         for i in range(30) for u in (1, 2) for f in ("in/a.csv", "in/a.tsv", "other/a.csv")],
        "user_id long, track_id string, listen_time timestamp_ntz, listened_ms long, batch_file string, ingested_at timestamp_ntz")
    items = deliveries.play_items(plays).collect()
    assert {r.id for r in items} == {f"in/a_{i}" for i in range(120)} | {f"other/a_{i}" for i in range(60)}
    ordered = sorted((r for r in items if r.id.startswith("other")), key=lambda r: int(r.id.split("_")[1]))
    assert [(r.listen_time, r.user_id) for r in ordered] == sorted((r.listen_time, r.user_id) for r in ordered)
    assert ordered[0].listen_time == "2024-01-01 00:00:00.000000"


ODD_TEXTS = [None, "", " ", " a ", '"', '""', '"a"', "a,b", "\\", '\\"', "a\\", "a\nb", "a\r\nb", "\r", "\t", "#x", "null", "é ", "''"]


def test_documents_of_another_type_are_refused(spark, scratch):
    docs = spark.createDataFrame([("a", 0.5)], "track_id string, energy float")
    songs.store_documents(spark, docs, scratch)
    with pytest.raises(ValueError, match="energy"):
        songs.store_documents(spark, docs.withColumn("energy", F.lit("high")), scratch)
    songs.store_documents(spark, docs, scratch)
    assert [tuple(r) for r in songs.read_documents(spark, scratch).collect()] == [("a", 0.5)] * 2


def test_sql_steps_at_the_same_time_keep_apart(spark):
    steps = {"big": "SELECT n FROM t WHERE n > 1", "total": "SELECT SUM(n) AS s, '{x}' AS braces FROM big"}

    def total(k):
        return tuple(sql_steps(spark, steps, t=spark.range(k).toDF("n")).first())

    before = {t.name for t in spark.catalog.listTables()}
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(total, range(3, 15))) == [(k * (k - 1) // 2 - 1, "{x}") for k in range(3, 15)]
    assert {t.name for t in spark.catalog.listTables()} == before


def test_pages_from_stored_files(spark, data_root, scratch):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_pages")
    for page in pages.collect():
        name = page.url.split("://")[1].replace("/", "_").replace(":", "_")
        put(f"{scratch}/html", {f"{page.page_id}/{name}.html": page.html_content})
    put(f"{scratch}/html", {"77777/unlogged.html": "<h1>No log entry</h1>", "1/notes.txt": "not a page"})
    log = pages.select("page_id", "url", "created_at")

    def loaded():
        tables = web.load_stored_pages(spark, f"{scratch}/html", log, f"{scratch}/tables")
        return {name: sorted(map(str, df.collect())) for name, df in tables.items()}

    direct = web.load_pages(spark, web.page_metadata(pages), f"{scratch}/direct")
    once = loaded()
    assert once == {name: sorted(map(str, df.collect())) for name, df in direct.items()}
    assert loaded() == once
