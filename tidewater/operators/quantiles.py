"""Exact quantiles without collecting a group's values into one task.

Spark's exact ``percentile`` keeps a map from each distinct value to its count and merges the
maps of a group in one task, so an ungrouped median of a column with many distinct values
lands on a single executor.  Here the work stays distributed:

1. count rows per (group, value), aggregated map-side;
2. cut the values into buckets on a logarithmic scale (no statistics pass needed), and give
   each bucket the number of rows in the group's buckets before it (a running sum over the
   small per-bucket table);
3. inside each bucket, a running sum over the values gives every value its range of ranks;
4. keep the values whose rank range holds one of the wanted ranks and interpolate between the
   two closest ranks, at position ``p * (n - 1)`` as in linear interpolation between closest
   ranks.

Group keys may be null; a null key is a group of its own.  Groups without a non-null value
produce no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
                    ) -> DataFrame:
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(*[F.col(k).alias(f"__rk_{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__rk_{i}"])
                                       for i, k in enumerate(keys)])
    return left.join(renamed, cond, how).drop(*[f"__rk_{i}" for i in range(len(keys))])


def log_bucket(x: Column, per_octave: int = 64) -> Column:
    """A bucket number that never decreases as ``x`` grows: zero is its own bucket, and
    positive and negative values are cut into ``per_octave`` buckets per doubling of their
    size, so values within about 1% of each other share a bucket; infinities and NaN (which
    Spark orders above every number) sit at the ends."""
    pos = F.floor(F.log2(F.abs(x)) * F.lit(per_octave)).cast("long")
    inf = F.lit(float("inf"))
    return (F.when(F.isnan(x), F.lit(1 << 22))
            .when(x == inf, F.lit((1 << 22) - 1))
            .when(x == -inf, F.lit(-(1 << 22) + 1))
            .when(x > 0, F.lit(1 << 20) + pos)
            .when(x < 0, -F.lit(1 << 20) - pos)
            .otherwise(F.lit(0)))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], keys: list[str] | None = None
                    ) -> DataFrame:
    """Per group: ``n`` (non-null values) and ``q0 .. q{k-1}`` for the probabilities."""
    keys = list(keys or [])
    x = df.select(*keys, F.col(value).cast("double").alias("__x")).filter(
        F.col("__x").isNotNull())
    counts = (x.groupBy(*keys, "__x").agg(F.count(F.lit(1)).alias("__c"))
              .withColumn("__b", log_bucket(F.col("__x"))))
    per_bucket = counts.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "__b",
                                F.coalesce(F.sum("__bc").over(before), F.lit(0)).alias("__off"),
                                F.sum("__bc").over(group).alias("__n"))
    within = (Window.partitionBy(*keys, "__b").orderBy("__x")
              .rowsBetween(Window.unboundedPreceding, 0))
    ranked = null_safe_join(counts.withColumn("__through", F.sum("__c").over(within)),
                            offsets, keys + ["__b"])
    ranked = ranked.select(*keys, "__x", "__n",
                           (F.col("__off") + F.col("__through") - F.col("__c")).alias("__from"),
                           (F.col("__off") + F.col("__through")).alias("__to"))
    def holds(rank: Column) -> Column:
        return (F.col("__from") <= rank) & (rank < F.col("__to"))

    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("__n") - 1).cast("double") * F.lit(float(p))
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(holds(lo_rank), F.col("__x"))).alias(f"__lo{i}"),
                 F.max(F.when(holds(hi_rank), F.col("__x"))).alias(f"__hi{i}")]
    wanted = reduce(lambda a, b: a | b, [
        holds(F.floor((F.col("__n") - 1).cast("double") * F.lit(float(p))))
        | holds(F.ceil((F.col("__n") - 1).cast("double") * F.lit(float(p)))) for p in probs])
    picked = ranked.filter(wanted).groupBy(*keys, "__n").agg(*aggs)
    outs = []
    for i, p in enumerate(probs):
        pos = (F.col("__n") - 1).cast("double") * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        outs.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(f"q{i}"))
    return picked.select(*keys, F.col("__n").alias("n"), *outs)


def stacked(df: DataFrame, columns: list[str], keys: list[str] | None = None,
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form: one row per (keys, column, value) for the given numeric columns."""
    keys = list(keys or [])
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]))
    return df.select(*keys, entries.alias("__e")).select(*keys, "__e.*")


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     keys: list[str] | None = None) -> DataFrame:
    """Exact quantiles of several columns in one pass: rows per (keys, column_name)."""
    keys = list(keys or [])
    return exact_quantiles(stacked(df, columns, keys), "value", probs, keys + ["column_name"])


def median_row(df: DataFrame, columns: list[str], prefix: str = "__m_") -> DataFrame:
    """One row holding the exact median of each column (null for an all-null column)."""
    q = column_quantiles(df, columns, [0.5])
    return q.agg(*[F.max(F.when(F.col("column_name") == c, F.col("q0"))).alias(f"{prefix}{c}")
                   for c in columns])

