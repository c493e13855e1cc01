"""Positions and running totals in a global order, without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table into one task.  Here the
order is cut into buckets by a column that never decreases along the order (for example the
leading key, or a numeric key divided into ranges).  Each bucket is numbered by its own window,
and the bucket's offset is the running total of the preceding buckets' sizes, computed over the
small per-bucket table.  Buckets come from the data, not from partition ids, so a recomputed
task yields the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 17
#: Quantiles of a key that its ranges are based on.
SKETCH_KNOTS = 128


def _offsets(bucketed: DataFrame, value: Column | None, name: str,
             partition: list[str]) -> DataFrame:
    per_bucket = bucketed.groupBy(*partition, "__ob").agg(
        (F.count(F.lit(1)) if value is None else F.sum(value)).alias("__ot"))
    before = (Window.partitionBy(*partition).orderBy("__ob")
              .rowsBetween(Window.unboundedPreceding, -1))
    return per_bucket.select(*partition, "__ob",
                             F.coalesce(F.sum("__ot").over(before), F.lit(0)).alias(name))


def ordered_position(df: DataFrame, bucket: Column, order: list, name: str = "position",
                     partition: list[str] | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (within ``partition`` groups).

    ``bucket`` must be non-decreasing along ``order`` and ``order`` must be a total order for
    positions to be unique.
    """
    part = list(partition or [])
    b = df.withColumn("__ob", bucket)
    offsets = _offsets(b, None, "__ooff", part)
    w = Window.partitionBy(*part, "__ob").orderBy(*order)
    return (b.withColumn("__orn", F.row_number().over(w))
            .join(offsets, part + ["__ob"])
            .withColumn(name, (F.col("__ooff") + F.col("__orn")).cast("long"))
            .drop("__ob", "__orn", "__ooff"))


def running_sum(df: DataFrame, value: str, bucket: Column, order: list,
                name: str = "running_total", partition: list[str] | None = None) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including each row in ``order``."""
    part = list(partition or [])
    b = df.withColumn("__ob", bucket)
    offsets = _offsets(b, F.col(value), "__ooff", part)
    w = (Window.partitionBy(*part, "__ob").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, 0))
    return (b.withColumn("__orn", F.sum(value).over(w))
            .join(offsets, part + ["__ob"])
            .withColumn(name, (F.col("__ooff") + F.col("__orn")).cast("long"))
            .drop("__ob", "__orn", "__ooff"))


def _share_below(key: Column, knots: list[tuple[float, float, float]]) -> Column:
    """About which share of all rows has a smaller key; never decreases as the key grows.

    Each knot is a key with the share of rows before it and up to it.  Keys between two knots are taken as
    evenly spread.  The knots are searched by halves, so a row needs few comparisons.
    """
    if len(knots) > 2:
        middle = len(knots) // 2
        return F.when(key < knots[middle][0], _share_below(key, knots[:middle + 1])).otherwise(
            _share_below(key, knots[middle:]))
    (low, before, upto), (high, next_before, next_upto) = knots[0], knots[-1]
    width = high - low
    between = upto + (key - low) * ((next_before - upto) / width) if 0 < width < float("inf") else F.lit(upto)
    return F.when(key <= low, before).when(key < high, between).when(key == high, next_before).otherwise(next_upto)


def range_buckets(df: DataFrame, key: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
                  ) -> DataFrame:
    """Attach ``__bucket``: ranges of a numeric key with about ``rows_per_bucket`` rows each.

    The ranges follow a quantile sketch of the keys, so keys crowded into a small part of their range are
    spread over many buckets.  Only rows with one and the same key stay together.  Null keys go to bucket -1.
    """
    shares = [i / SKETCH_KNOTS for i in range(SKETCH_KNOTS + 1)]
    rows, found = df.agg(F.count(key), F.percentile_approx(F.col(key).cast("double"), shares, 100 * SKETCH_KNOTS)).first()
    knots: dict[float, tuple[float, float]] = {}
    for share, value in zip(shares, found or []):
        if value != value:  # undefined numbers come after all others
            break
        knots[value] = (knots[value][0] if value in knots else share, share)
    buckets = max(1, -(-rows // rows_per_bucket))
    if buckets == 1 or len(knots) < 2:
        return df.withColumn("__bucket", F.when(F.col(key).isNull(), -1).otherwise(0).cast("long"))
    share = _share_below(F.col(key).cast("double"), [(value, *ends) for value, ends in sorted(knots.items())])
    return df.withColumn("__bucket", F.when(F.col(key).isNull(), -1).otherwise(F.floor(share * buckets)))


def position_by_key(df: DataFrame, key: str, tiebreak: list | None = None,
                    name: str = "position",
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Position of each row ordered by a numeric key (then ``tiebreak``), from 1."""
    bucketed = range_buckets(df, key, rows_per_bucket)
    out = ordered_position(bucketed, F.col("__bucket"), [key] + list(tiebreak or []), name)
    return out.drop("__bucket")


def running_sum_by_key(df: DataFrame, key: str, value: str, name: str = "running_total",
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running sum of ``value`` ordered by a numeric key; rows with equal keys accumulate in
    the order of ``key`` alone, so give a unique key for a well-defined result."""
    bucketed = range_buckets(df, key, rows_per_bucket)
    return running_sum(bucketed, value, F.col("__bucket"), [key], name).drop("__bucket")


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of an order, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps its best ``k``);
    the numbering window then runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
