"""Every version of each crawled page, with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.web import with_facts
from tidewater.session import work_dir
from tidewater.sources import store
from tidewater.sources.tables import read_table

#: What the stored table keeps: a version's facts, a digest of its HTML and the last fetch that showed it.
STORED = ("url string, version int, page_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
          "fetches bigint, word_count int, digest string, last_seen struct<created_at: timestamp_ntz, page_id: bigint>")
COLUMNS = ["url", "version", "page_id", "valid_from", "valid_to", "fetches", "word_count"]


def versions_after(current: DataFrame, fetches: DataFrame) -> DataFrame:
    """The stored rows that ``fetches`` add or change, given each address's ``current`` version.

    A fetch with other HTML than the one before it starts a version and ends the one before; any other fetch
    confirms the current version.  Fetches go by time, then page id.  Those not later than an address's last
    stored fetch have been loaded before and are left out, before any page is parsed.
    """
    known = current.select("url", F.col("last_seen").alias("loaded"))
    seen = F.struct("created_at", "page_id")
    new = fetches.join(known, "url", "left").where(F.col("loaded").isNull() | (seen > F.col("loaded"))).drop("loaded")
    new = with_facts(new).select(
        "url", F.lit(None).cast("int").alias("version"), "page_id", F.col("created_at").alias("valid_from"),
        F.lit(1).cast("long").alias("fetches"), F.col("facts.word_count").alias("word_count"),
        F.sha2("html_content", 256).alias("digest"), seen.alias("last_seen"))
    touched = current.join(new.select("url").distinct(), "url", "left_semi").select(new.columns)

    in_order = Window.partitionBy("url").orderBy("last_seen")
    starts = (~F.col("digest").eqNullSafe(F.lag("digest").over(in_order))) | F.lag("last_seen").over(in_order).isNull()
    rows = touched.unionByName(new).withColumn("starts", F.coalesce("version", starts.cast("int")))
    # A stored version comes first and brings its number; each later start adds one.
    rows = rows.withColumn("version", F.sum("starts").over(in_order).cast("int"))
    first = F.min_by(F.struct("page_id", "valid_from", "word_count", "digest"), "last_seen").alias("first")
    versions = rows.groupBy("url", "version").agg(
        first, F.sum("fetches").alias("fetches"), F.max("last_seen").alias("last_seen"))
    ends = F.lead("first.valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", "first.page_id", "first.valid_from", ends.alias("valid_to"), "fetches",
                           "first.word_count", "first.digest", "last_seen")


def load_fetches(spark: SparkSession, fetches: DataFrame, root: str) -> DataFrame:
    """Adds later fetches to the version table at ``root`` and returns the table; a repeated load changes nothing."""
    stored = store.read_store(spark, root, spark.createDataFrame([], STORED).schema)
    changes = versions_after(stored.where("valid_to is null"), fetches)
    store.upsert_by_key(spark, root, changes, ["url", "version"])
    return store.read_store(spark, root)


def page_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Version table after two loads: all fetches before the last day of crawling, then that day's."""
    pages, root = read_table(spark, base, "raw_pages"), work_dir(spark, "page_history")
    last_day = pages.agg(F.to_date(F.max("created_at"))).first()[0]
    load_fetches(spark, pages.where(F.to_date("created_at") < F.lit(last_day)), root)
    return load_fetches(spark, pages.where(F.to_date("created_at") >= F.lit(last_day)), root).select(*COLUMNS)


PAGE_HISTORY_SQL = """
WITH fetched AS (
  SELECT *, html_content IS DISTINCT FROM lag(html_content) OVER w OR lag(page_id) OVER w IS NULL AS starts
  FROM raw_pages WINDOW w AS (PARTITION BY url ORDER BY created_at, page_id)),
numbered AS (
  SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY url ORDER BY created_at, page_id) AS INT) AS version FROM fetched)
SELECT url, version, arg_min(page_id, (created_at, page_id)) AS page_id, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to, count(*) AS fetches
FROM numbered GROUP BY url, version
"""
