"""Breadth-first crawl over stored pages, as a loop of set operations.

The link graph is parsed once from each address's earliest fetch and written to the state
folder.  Each round joins the newest frontier with the edges, removes addresses already
reached (an anti-join) and writes the new addresses as round ``d + 1``; reading the written
rounds back cuts the lineage, so every round's plan stays small.  A restart finds the
completed rounds in the state folder and continues after the last one.

Every address reached is reported once with its depth (fewest link steps from a seed) and
whether a page is stored for it; addresses without a page are never expanded.  Each round
also appends a fetch-log row per stored address it reached and archives those pages.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.web import PORTAL_PREFIX, archive_pages, scoped_links
from tidewater.session import with_small_tasks, work_dir
from tidewater.sources.paths import parquet_exists, parquet_if_present, write_once
from tidewater.sources.tables import read_table

_DEPTH = re.compile(r"depth=(\d+)")


def earliest_fetch(pages: DataFrame) -> DataFrame:
    """The earliest fetch of every address (smallest created_at, then page_id)."""
    best = pages.groupBy("url").agg(
        F.min_by(F.struct("page_id", "html_content", "created_at"),
                 F.struct("created_at", "page_id")).alias("b"))
    return best.select(F.col("b.page_id").alias("page_id"), "url",
                       F.col("b.html_content").alias("html_content"),
                       F.col("b.created_at").alias("created_at"))


def link_graph(pages: DataFrame) -> DataFrame:
    """Distinct (src, url) edges: the in-scope links of each address's earliest fetch."""
    first = earliest_fetch(pages)
    links = scoped_links(first)
    return (links.join(first.select("page_id", F.col("url").alias("src")), "page_id")
            .select("src", F.col("link").alias("url")).distinct())


def _depths(spark: SparkSession, root: str) -> list[int]:
    stored = parquet_if_present(spark, root)
    files = stored.inputFiles() if stored is not None else []
    return sorted({int(m.group(1)) for f in files if (m := _DEPTH.search(f))})


def crawl_reachable(spark: SparkSession, pages: DataFrame, state_dir: str,
                    seed_prefix: str = PORTAL_PREFIX) -> DataFrame:
    """Crawl from every stored address starting with ``seed_prefix``; returns
    ``(url, depth, stored)`` for every address reached, seeds included."""
    edges_path = os.path.join(state_dir, "edges")
    reached_path = os.path.join(state_dir, "reached")
    done_path = os.path.join(state_dir, "done")
    log_path = os.path.join(state_dir, "fetch_log")
    archive_path = os.path.join(state_dir, "archive")

    stored = pages.select("url").distinct()
    if not parquet_exists(spark, edges_path):
        write_once(link_graph(pages), edges_path)
    edges = spark.read.parquet(edges_path)

    depths = _depths(spark, reached_path)
    if not depths:
        seeds = stored.filter(F.col("url").startswith(seed_prefix))
        _write_round(spark, pages, seeds, 0, reached_path, log_path, archive_path,
                     os.path.join(state_dir, "pending"))
        depths = [0]
    d = depths[-1]
    while not parquet_exists(spark, done_path):
        reached = spark.read.parquet(reached_path)
        frontier = (reached.filter(F.col("depth") == d).select("url")
                    .join(stored, "url", "left_semi"))
        new = (frontier.join(edges.withColumnRenamed("url", "target")
                             .withColumnRenamed("src", "url"), "url")
               .select(F.col("target").alias("url")).distinct()
               .join(reached.select("url"), "url", "left_anti"))
        written = _write_round(spark, pages, new, d + 1, reached_path, log_path, archive_path,
                               os.path.join(state_dir, "pending"))
        if written == 0:
            write_once(spark.createDataFrame([(d,)], "last_depth int"), done_path)
        d += 1
    reached = spark.read.parquet(reached_path)
    flagged = reached.join(stored.withColumn("stored", F.lit(True)), "url", "left")
    return flagged.select("url", F.col("depth").cast("int").alias("depth"),
                          F.coalesce("stored", F.lit(False)).alias("stored"))


def _write_round(spark: SparkSession, pages: DataFrame, urls: DataFrame, depth: int,
                 reached_path: str, log_path: str, archive_path: str, pending_path: str) -> int:
    """Write one round: first the fetch log and the archive of its stored pages, then the
    reached addresses, which mark the round complete."""
    staged = os.path.join(pending_path, f"depth={depth}")
    write_once(urls.select("url"), staged)
    written = spark.read.parquet(staged)
    count = written.count()
    fetched = pages.join(written, "url", "left_semi")
    write_once(fetched.select("url").distinct().select("url", F.lit("fetched").alias("status")),
               os.path.join(log_path, f"depth={depth}"))
    write_once(archive_pages(fetched), os.path.join(archive_path, f"depth={depth}"))
    write_once(written, os.path.join(reached_path, f"depth={depth}"))
    return count


def crawl_reachable_job(spark: SparkSession, base: str) -> DataFrame:
    spark = with_small_tasks(spark)
    pages = read_table(spark, base, "raw_pages")
    return crawl_reachable(spark, pages, work_dir(spark, "crawl_reachable"))
