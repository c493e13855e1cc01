"""Crawled encyclopedia pages: links, scoping, page metadata, validation, archive and loads.

Each page is parsed once by the HTML UDF; link resolution, scoping, normalisation and all
set logic are Spark expressions and joins.  Loads are set-based and idempotent: a page table,
a category dimension and a page-category bridge kept as keyed snapshots, where a rerun with
the same pages inserts nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.html import parse_pages
from tidewater.operators.ordering import ordered_position
from tidewater.session import spread, with_small_tasks, work_dir
from tidewater.sources import store
from tidewater.sources.files import read_html_corpus
from tidewater.sources.tables import read_table

HOST_SUFFIX = "example.org"
ARTICLE_PREFIX = "https://wiki.example.org/wiki/"
PORTAL_PREFIX = "https://wiki.example.org/wiki/Portal:"
AS_OF = "2025-02-01 00:00:00"


# ---------------------------------------------------------------- url expressions

def url_filename(url: str | Column) -> Column:
    """Remove every 'https://' and 'http://', turn '/' and ':' into '_', append '.html'."""
    c = F.col(url) if isinstance(url, str) else url
    bare = F.replace(F.replace(c, F.lit("https://"), F.lit("")), F.lit("http://"), F.lit(""))
    return F.concat(F.translate(bare, "/:", "__"), F.lit(".html"))


def resolve_link(href: Column, page_url: Column) -> Column:
    """'//x' takes the page's scheme; '/x' the page's scheme and host; others stay."""
    scheme = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    host = F.regexp_extract(page_url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return (F.when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(scheme, F.lit("://"), host, href))
            .otherwise(href))


def authority(link: str | Column) -> Column:
    c = F.col(link) if isinstance(link, str) else link
    return F.regexp_extract(c, r"://([^/?#]*)", 1)


def in_scope(link: str | Column, host_suffix: str = HOST_SUFFIX,
             prefix: str = ARTICLE_PREFIX) -> Column:
    c = F.col(link) if isinstance(link, str) else link
    return authority(c).endswith(host_suffix) & c.startswith(prefix)


def normalize_url(link: str | Column) -> Column:
    """Cut the link before its first '?' or '#'; nothing else changes."""
    c = F.col(link) if isinstance(link, str) else link
    return F.regexp_replace(c, r"(?s)[?#].*$", "")


# ---------------------------------------------------------------- parsing and links

def with_facts(pages: DataFrame, html: str = "html_content") -> DataFrame:
    """Pages with their parsed facts (one parse per page, spread over all cores)."""
    key = "page_id" if "page_id" in pages.columns else None
    return spread(pages, key).withColumn("facts", parse_pages()(F.col(html)))


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Every hyperlink of each page, resolved to an absolute address; ``position`` counts the
    page's anchors with an href, from 1, and only targets starting with 'http' are kept."""
    parsed = with_facts(pages.select("page_id", "url", "html_content"))
    return (parsed.select("page_id", "url", F.posexplode("facts.hrefs").alias("pos", "href"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                    resolve_link(F.col("href"), F.col("url")).alias("link"))
            .filter(F.col("link").startswith("http")))


def scope_links(links: DataFrame, host_suffix: str = HOST_SUFFIX,
                prefix: str = ARTICLE_PREFIX) -> DataFrame:
    """Links inside the article space, with query and fragment removed."""
    return (links.filter(in_scope("link", host_suffix, prefix))
            .withColumn("link", normalize_url("link")))


def scoped_links(pages: DataFrame) -> DataFrame:
    return scope_links(extract_page_links(pages))


def unseen_links(pages: DataFrame) -> DataFrame:
    """Distinct in-scope link targets that are not the url of any stored page."""
    known = pages.select(F.col("url").alias("link"))
    return (scoped_links(pages).select("link").distinct()
            .join(known, "link", "left_anti"))


def link_in_degree(pages: DataFrame) -> DataFrame:
    """Per in-scope link target: how many distinct stored addresses link to it, and whether a
    page is stored for it.  Hub pages are the targets with the largest counts."""
    scoped = scoped_links(pages)
    sources = scoped.join(pages.select("page_id", F.col("url").alias("source")), "page_id")
    counts = (sources.select("source", "link").distinct()
              .groupBy("link").agg(F.count(F.lit(1)).alias("linking_pages")))
    stored = pages.select(F.col("url").alias("link")).distinct().withColumn("stored",
                                                                           F.lit(True))
    return (counts.join(stored, "link", "left")
            .select("link", "linking_pages",
                    F.coalesce("stored", F.lit(False)).alias("stored")))


# ---------------------------------------------------------------- page facts

def page_metadata(pages: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Headline, categories, link and word counts and file facts of every page row."""
    parsed = with_facts(pages)
    return parsed.select(
        "page_id", "url", url_filename("url").alias("filename"),
        F.col("facts.headline").alias("headline"),
        F.col("facts.categories").alias("categories"),
        F.size("facts.categories").cast("int").alias("category_count"),
        F.col("facts.internal_links_count").alias("internal_links_count"),
        F.col("facts.word_count").alias("word_count"),
        F.octet_length("html_content").cast("long").alias("file_size_bytes"),
        F.col("created_at").alias("last_modified"),
        F.lit(as_of).cast("timestamp_ntz").alias("processed_timestamp"),
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Flags per page; a page is valid with a headline, a content block and a whole document."""
    parsed = with_facts(pages.select("page_id", "html_content"))
    flags = parsed.select(
        "page_id",
        (F.col("facts.headline") != "").alias("has_headline"),
        F.col("facts.has_content").alias("has_content"),
        F.col("facts.has_categories").alias("has_categories"),
        F.col("facts.complete").alias("complete"))
    return flags.withColumn("valid", F.col("has_headline") & F.col("has_content")
                            & F.col("complete"))


def quarantine_invalid(flags: DataFrame, path: str) -> None:
    """Write the pages that are not valid, with their flags, to a quarantine table."""
    flags.filter(~F.col("valid")).write.parquet(path)


def latest_fetch(pages: DataFrame) -> DataFrame:
    """The latest fetch per url (largest created_at, ties to the largest page_id)."""
    best = pages.groupBy("url").agg(F.max_by(F.struct("html_content", "created_at"),
                                             F.struct("created_at", "page_id")).alias("b"))
    return best.select("url", F.col("b.html_content").alias("html_content"),
                       F.col("b.created_at").alias("created_at"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Each address's latest HTML under the file name derived from the address."""
    latest = latest_fetch(pages)
    return latest.select("url", url_filename("url").alias("filename"), "html_content",
                         "created_at")


def store_archive(spark: SparkSession, archive: DataFrame, root: str) -> int:
    """One stored file per name: a newer page replaces the older one of the same name."""
    return store.upsert_by_key(spark, root, archive, key="filename", order="created_at")


# ---------------------------------------------------------------- loads

PAGE_COLUMNS = ["id", "url", "filename", "headline", "categories", "category_count",
                "internal_links_count", "word_count", "file_size_bytes", "last_modified",
                "processed_timestamp"]


def first_fetch_per_file(metadata: DataFrame) -> DataFrame:
    """The first fetch of each file name in (last_modified, page_id) order."""
    cols = [c for c in metadata.columns if c != "filename"]
    best = metadata.groupBy("filename").agg(
        F.min_by(F.struct(*cols), F.struct("last_modified", "page_id")).alias("b"))
    return best.select("filename", *[F.col(f"b.{c}").alias(c) for c in cols])


def new_pages(existing: DataFrame, metadata: DataFrame) -> DataFrame:
    """Pages whose file name is not loaded yet, with surrogate ids after the largest one."""
    fresh = first_fetch_per_file(metadata).join(existing.select("filename"), "filename",
                                                "left_anti")
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("__top"))
    positioned = ordered_position(fresh, F.unix_date(F.to_date("last_modified")),
                                  ["last_modified", "page_id", "filename"], name="__pos")
    return (positioned.crossJoin(F.broadcast(top))
            .withColumn("id", (F.col("__top") + F.col("__pos")).cast("long"))
            .select(*PAGE_COLUMNS))


def category_dimension(pages: DataFrame) -> DataFrame:
    """A ``category_id`` for each distinct ``category_name``; names compare exactly.

    The id is a hash of the name, so a name has the same id in every load.  Two names with one
    id, which is next to impossible, stop the load.
    """
    names = pages.select(F.explode("categories").alias("category_name")).distinct()
    ids = F.shiftrightunsigned(F.xxhash64("category_name"), 1).alias("category_id")
    shared = names.groupBy(ids).agg(F.count("*").alias("n"), F.min("category_name").alias("category_name"))
    return shared.select(
        F.when(F.col("n") > 1, F.raise_error(F.lit("two category names have the same id")).cast("long"))
        .otherwise(F.col("category_id")).alias("category_id"), "category_name")


def page_category_bridge(pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Unique (page, category) pairs of the current pages; a deleted page takes its pairs."""
    pairs = (pages.select("filename", F.col("id").alias("page_id"),
                          F.explode("categories").alias("category_name")).distinct())
    return pairs.join(categories, "category_name", "inner").select(
        "filename", "category_name", "page_id", "category_id")


def load_pages(spark: SparkSession, metadata: DataFrame, root: str) -> dict[str, DataFrame]:
    """Insert unseen pages, then refresh the category dimension and the bridge.

    The page table, the dimension and the bridge are keyed snapshot stores under ``root``.
    The dimension and the bridge are derived from the whole page table each run, so a run
    interrupted after the page insert is completed by the next one, and a rerun changes
    nothing.
    """
    pages_root = os.path.join(root, "pages")
    cats_root = os.path.join(root, "categories")
    bridge_root = os.path.join(root, "page_categories")
    schema = metadata.select(F.lit(0).cast("long").alias("id"),
                             *[c for c in PAGE_COLUMNS if c != "id"]).schema
    existing = store.read_store(spark, pages_root, schema)
    batch = new_pages(existing, metadata)
    store.upsert_by_key(spark, pages_root, existing.unionByName(batch), key="filename")
    pages = store.read_store(spark, pages_root)
    store.upsert_by_key(spark, cats_root, category_dimension(pages), key="category_name")
    cats = store.read_store(spark, cats_root)
    store.replace_store(spark, bridge_root, page_category_bridge(pages, cats))
    return {"pages": pages, "categories": cats,
            "page_categories": store.read_store(spark, bridge_root)}


def stored_pages(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Pages of stored HTML files, one folder per fetch named by its page id.

    ``files`` are read by ``read_html_corpus``.  ``fetches`` is the crawler's log with ``page_id``, ``url`` and
    ``created_at``, as a file's name doesn't give its address back and file systems cut times short.  Files
    without a log entry have no address and are left out.
    """
    page_id = F.element_at(F.split("path", "/"), -2).try_cast("bigint")
    return files.select(page_id.alias("page_id"), "html_content", "file_size_bytes").join(
        fetches.select("page_id", "url", "created_at"), "page_id")


def load_stored_pages(spark: SparkSession, folder: str, fetches: DataFrame, root: str) -> dict[str, DataFrame]:
    """Loads the HTML files below ``folder`` into the tables at ``root``; pages loaded before are skipped."""
    pages = stored_pages(read_html_corpus(spark, folder), fetches)
    return load_pages(spark, page_metadata(pages), root)


# ---------------------------------------------------------------- jobs on a table folder

def _pages(spark, base):
    return read_table(with_small_tasks(spark), base, "raw_pages")


def extract_page_links_job(spark: SparkSession, base: str) -> DataFrame:
    return extract_page_links(_pages(spark, base))


def scoped_links_job(spark, base):
    return scoped_links(_pages(spark, base))


def unseen_links_job(spark, base):
    return unseen_links(_pages(spark, base))


def link_in_degree_job(spark, base):
    return link_in_degree(_pages(spark, base))


def page_metadata_job(spark, base):
    return page_metadata(_pages(spark, base))


def validate_pages_job(spark, base):
    flags = validate_pages(_pages(spark, base))
    quarantine_invalid(flags, os.path.join(work_dir(spark, "validate_pages"), "quarantine"))
    return flags


def archive_pages_job(spark, base):
    archive = archive_pages(_pages(spark, base))
    root = os.path.join(work_dir(spark, "archive_pages"), "archive")
    store_archive(spark, archive, root)
    return archive


def _loaded(spark, base):
    tables = load_pages(spark, page_metadata(_pages(spark, base)),
                        work_dir(spark, "load_new_pages"))
    return tables


def category_dimension_job(spark, base):
    return _loaded(spark, base)["categories"].select("category_id", "category_name")


def page_category_bridge_job(spark, base):
    return _loaded(spark, base)["page_categories"].select(
        "filename", "category_name", "page_id", "category_id")


# ---------------------------------------------------------------- the same results in SQL

ARCHIVE_PAGES_SQL = """
SELECT url,
       replace(replace(replace(replace(url, 'https://', ''), 'http://', ''), '/', '_'), ':', '_')
         || '.html' AS filename,
       html_content, created_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY url ORDER BY created_at DESC, page_id DESC)
        AS rk FROM raw_pages) t
WHERE rk = 1
"""
