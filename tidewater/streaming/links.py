"""Streaming link extraction and first-seen de-duplication of link addresses.

``stream_links`` is stateless: each arriving page yields its in-scope, normalised links, and
the file sink with its checkpoint writes every (page, position) exactly once across restarts.

``first_seen_links`` keeps one state entry per address in the state store (RocksDB, so the
seen-set may outgrow memory) and emits an address the first time any page links to it, with
the smallest page id among that micro-batch's pages; later sightings emit nothing, with no
expiry, also after a restart from the checkpoint.  Pages must arrive in page id order for that
id to be the smallest overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.plans.web import scoped_links
from tidewater.sources.tables import RAW_PAGES

#: Files count as new however much older they are than those already read; by default, Spark skips new
#: files that are dated over a week before the newest one it has seen.
ANY_AGE = "36500d"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a query first starts)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def page_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Pages arriving as Parquet files, oldest file first."""
    return (spark.readStream.schema(RAW_PAGES).option("maxFileAge", ANY_AGE)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_links(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                 files_per_trigger: int = 1) -> DataFrame:
    """Process every page that has arrived; returns all link rows written so far."""
    links = scoped_links(page_stream(spark, source_dir, files_per_trigger))
    query = (links.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema("page_id bigint, position int, link string").parquet(out_dir)


FIRST_SEEN = "link string, first_page_id bigint"


def _first_sighting(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                    ) -> Iterator[pd.DataFrame]:
    if state.exists:
        for _ in batches:
            pass
        return
    smallest = None
    for pdf in batches:
        m = pdf["page_id"].min()
        smallest = m if smallest is None or m < smallest else smallest
    state.update((True,))
    yield pd.DataFrame({"link": [key[0]], "first_page_id": [int(smallest)]})


def first_seen_links(links: DataFrame) -> DataFrame:
    """Stateful: each distinct ``link`` once, with no expiry."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return links.select("link", "page_id").groupBy("link").applyInPandasWithState(
        _first_sighting, outputStructType=FIRST_SEEN, stateStructType="seen boolean",
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)


def stream_first_seen(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Pages to links to first sightings, written to a file sink; returns all sightings."""
    use_rocksdb_state(spark)
    links = scoped_links(page_stream(spark, source_dir, files_per_trigger))
    query = (first_seen_links(links).writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(FIRST_SEEN).parquet(out_dir)
