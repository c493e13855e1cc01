"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import save


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node but the roots.

    ``links`` has the columns ``a`` and ``b``.  Each step first hangs the larger neighbours of
    every node below the smallest one, then the smaller ones.  Steps end when every component is
    a star around its root, after about as many steps as the logarithm of the longest path.
    Each step is written below ``folder``.
    """
    edges = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a != b").distinct(), folder, "links-0")
    step, before = 0, None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        step, before = step + 1, now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        smaller = larger.join(_lowest(larger), "a")
        edges = save(smaller.select("b", "low").where("b != low").toDF("a", "b")
                     .union(smaller.select("a", "low")).distinct(), folder, f"links-{step}")
