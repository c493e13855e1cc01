"""Jobs over large tables run in a session whose tasks stay small, and leave the caller's session alone."""

import datetime

import pyarrow as pa
import pytest

from tidewater.plans import accounts, crawl, listening, page_search, recommendations, web
from tidewater.session import with_small_tasks
from tidewater.sources.tables import LISTENERS, PLAYS, RAW_PAGES, TRACKS

READ, JOINED = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def base(spark, scratch):
    noon = datetime.datetime(2024, 1, 1, 12)
    page = (1, "https://wiki.example.org/wiki/Portal:Sea", "<html><body><a href='/wiki/Tide'>Tide</a></body></html>", noon)
    tables = {
        "plays": ([(1, "a", noon, 60_000, "one.csv", noon)], PLAYS),
        "tracks": ([("a", "Tide", "Sea", "Sea", "calm", 50, 60_000, False, *[0.5] * 9)], TRACKS),
        "listeners": ([(1, "Ann", "NL", 30, noon)], LISTENERS),
        "raw_pages": ([page], RAW_PAGES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [
    listening.user_stats_job, listening.track_stats_job, listening.listening_analytics_job,
    recommendations.recommend_tracks_job, accounts.shared_accounts_job, page_search.page_rank_job,
    crawl.crawl_reachable_job, web.page_metadata_job])
def test_jobs_over_large_tables_have_small_tasks(spark, base, job):
    before = spark.conf.get(READ)
    result = job(spark, base)
    assert (result.sparkSession.conf.get(READ), result.sparkSession.conf.get(JOINED)) == ("16m", "8m")
    assert spark.conf.get(READ) == before != "16m"


def test_python_gets_few_rows_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows]})

    rows = with_small_tasks(spark).range(0, 250, 1, 1).mapInArrow(sizes, "rows long").collect()
    assert [r.rows for r in rows] == [100, 100, 50]


def test_own_settings_hold(spark):
    spark.conf.set(JOINED, "1m")
    try:
        assert with_small_tasks(spark).conf.get(JOINED) == "1m"
    finally:
        spark.conf.unset(JOINED)


def test_a_frequent_key_is_split_in_joins(spark):
    threshold = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    assert with_small_tasks(spark).conf.get(threshold) == "16m"
