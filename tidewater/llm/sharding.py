"""Shards documents by jump consistent hashing.

A key jumps from shard to shard, each time to a larger number drawn from a hash of the key and
the shard it stands on; its shard is the last one below the number of shards.  No table of shards
is needed, and if one is added, only the keys that jump to it move: one in (shards + 1).
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import read_table

#: Rows of a shard that are numbered together.
ROWS_PER_BLOCK = 1_000_000
#: Equal rows that are numbered as one; more of them are spread over several blocks.
COPIES = 100_000


def jump_hash(key: Column, *shards: int) -> Column:
    """An array with the key's shard for each number of ``shards``, from 0.

    A key makes about log(shards) jumps.  The loop allows for so many more that stopping early
    has no measurable effect on the balance, and it never changes which keys move.  All null
    keys go to the same shard.
    """
    most = max(shards)
    jumps = min(most, int(24 + 4 * log(most)))
    start = F.array(*(F.lit(0).cast("long") for _ in range(len(shards) + 1)))

    def jump(state: Column, _: Column) -> Column:
        at = state[0]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) * F.lit(2.0 ** -53)
        to = F.when(at < most, F.floor((at + 1) / draw)).otherwise(at)
        return F.array(to, *(F.when(to < n, to).otherwise(state[i + 1])
                             for i, n in enumerate(shards)))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)
    return F.slice(found, 2, len(shards))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``grown_shard`` and ``slot`` of each document.

    The shard follows from the document id and the number of shards alone; ``grown_shard`` is the
    one with one shard more.  ``slot`` numbers a shard's documents from 0 without gaps.  ``size``
    is the text's length in UTF-8 bytes plus 8 (null: 8).  Repeated ids share a shard.

    Slots are counted in blocks by a second hash, so no task orders a whole shard.  Rows that are
    equal in id, size and checksum can stand for each other: they are counted first, and then get a
    range of slots for every ``COPIES`` of them.  So even one row that fills the table is numbered
    by many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    blocks = 1 + docs.count() // (shards * ROWS_PER_BLOCK)
    row = ["doc_id", "size", "text_crc32"]
    equal = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32")).groupBy(*row).agg(F.count("*").alias("n"))
    parts = equal.select(*row, "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES))).alias("part"))
    found = jump_hash(F.col("doc_id"), shards, shards + 1)
    parts = (parts.select(*row, "part", F.least(F.col("n") - F.col("part"), F.lit(COPIES)).alias("n"),
                          found.alias("found"))
             .select(*row, "part", "n", F.get("found", F.lit(0)).cast("int").alias("shard"),
                     F.get("found", F.lit(1)).cast("int").alias("grown_shard"),
                     F.pmod(F.xxhash64("doc_id", "text_crc32", "part"), F.lit(blocks)).alias("block")))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("shard", "block").agg(F.sum("n").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    upto = Window.partitionBy("shard", "block").orderBy(*row, "part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.col("offset") + F.col("upto")
    return (parts.withColumn("upto", F.sum("n").over(upto)).join(offsets, ["shard", "block"])
            .select(*row, "shard", "grown_shard", F.explode(F.sequence(end - F.col("n"), end - 1)).alias("slot")))


def sharding_job(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, by its id."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard")
