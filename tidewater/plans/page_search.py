"""What a search over the crawled pages needs: the importance of pages and the words on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.html import parse_words
from tidewater.plans.web import latest_fetch, scoped_links
from tidewater.session import spread, with_small_tasks, work_dir
from tidewater.sources.tables import read_table

#: The share of a page's importance that its links pass on.
DAMPING = 0.85
#: Rounds end once no page's importance changes by more than this share of it.
LEAST_CHANGE = 2e-5
#: Rounds computed between two written tables.
ROUNDS_PER_WRITE = 4


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct links (``source``, ``target``) between the latest fetches of stored pages, by id."""
    latest = pages.groupBy("url").agg(F.max_by("page_id", F.struct("created_at", "page_id")).alias("page_id"))
    links = scoped_links(pages.join(latest.select("page_id"), "page_id", "left_semi"))
    return (links.select(F.col("page_id").alias("source"), F.col("link").alias("url")).distinct()
            .join(latest, "url").select("source", F.col("page_id").alias("target"))
            .where("source != target"))


def page_rank(pages: DataFrame, folder: str) -> DataFrame:
    """``url``, ``out_links`` and ``rank`` of each page; ranks sum to 1.

    Pages without links pass their importance on to all pages alike.  That adds the same to every
    page, so the rounds leave it out and the result is scaled to the sum 1.  Every few rounds the
    total is set to the one that a solution with these proportions has, which saves most rounds.
    Tables between rounds go below ``folder``.
    """
    spark = pages.sparkSession

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = save(page_links(pages), "links")
    out = links.groupBy("source").agg(F.count("*").alias("out_links"))
    nodes = save(
        pages.groupBy("url").agg(F.max_by("page_id", F.struct("created_at", "page_id")).alias("source"))
        .join(out, "source", "left")
        .select("source", "url", F.coalesce("out_links", F.lit(0)).alias("out_links")), "pages")
    ranks = nodes.select("source", "out_links", F.lit(1.0).alias("rank"), F.lit(0.0).alias("before"))
    number = 0
    while True:
        change, total, passed_on, n = ranks.agg(
            F.max(F.abs(1 - F.col("before") / F.col("rank"))), F.sum("rank"),
            F.sum(F.when(F.col("out_links") > 0, F.col("rank")).otherwise(0.0)), F.count("*")).first()
        if not n or change <= LEAST_CHANGE:
            break
        ranks = ranks.withColumn("rank", F.col("rank") * (n / (total - DAMPING * passed_on)))
        for _ in range(ROUNDS_PER_WRITE):
            given = (links.join(ranks, "source").groupBy(F.col("target").alias("source"))
                     .agg(F.sum(DAMPING * F.col("rank") / F.col("out_links")).alias("given")))
            ranks = ranks.join(given, "source", "left").select(
                "source", "out_links", (1 + F.coalesce("given", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("before"))
        ranks, number = save(ranks, f"ranks-{number}"), number + 1
    total = ranks.agg(F.sum("rank").alias("total"))
    return (nodes.join(ranks.select("source", "rank"), "source").crossJoin(F.broadcast(total))
            .select("url", "out_links", (F.col("rank") / F.col("total")).alias("rank")))


def page_search_index(pages: DataFrame, folder: str) -> DataFrame:
    """How often each word occurs on each page, on how many pages, and how telling it is.

    The weight is the frequency times the logarithm of (pages with words / pages with the word).
    """
    words = spread(latest_fetch(pages).select("url", "html_content"), "url").select(
        "url", F.explode(parse_words()("html_content")).alias("term"))
    words.groupBy("url", "term").agg(F.count("*").alias("frequency")).write.parquet(f"{folder}/frequencies")
    found = pages.sparkSession.read.parquet(f"{folder}/frequencies")
    n = found.agg(F.count_distinct("url").alias("n"))
    return (found.join(found.groupBy("term").agg(F.count("*").alias("pages")), "term")
            .crossJoin(F.broadcast(n))
            .select("url", "term", "frequency", "pages",
                    (F.col("frequency") * F.ln(F.col("n") / F.col("pages"))).alias("weight")))


def page_rank_job(spark: SparkSession, base: str) -> DataFrame:
    return page_rank(read_table(with_small_tasks(spark), base, "raw_pages"), work_dir(spark, "page-rank"))


def page_search_index_job(spark: SparkSession, base: str) -> DataFrame:
    return page_search_index(read_table(with_small_tasks(spark), base, "raw_pages"), work_dir(spark, "page-index"))
