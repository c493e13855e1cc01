"""Table profiles and distribution summaries, each a single aggregation pass where possible.

Charts are expressed as the tables they draw: histogram bins, a density curve on a grid, box
statistics, a correlation matrix and pair-plot bin counts.  Per-column statistics are computed
in one wide aggregate and then turned into rows with ``explode`` over an array of structs, so a
profile of ``k`` columns is one scan, not ``k`` scans.

Statistics from a one-row aggregate are attached to the rows with a broadcast of that single
row (a proven size), never through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import ratio
from tidewater.operators.quantiles import column_quantiles, exact_quantiles, null_safe_join


def _unpivot(row: DataFrame, entries: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: name, SQL type name, non-null count, and the table's row count."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"__nn{i}").alias("non_null"),
                        F.col("__rows").alias("row_count"))
               for i, f in enumerate(fields)]
    return _unpivot(row, entries)


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is null (NaN and blank strings are not null)."""
    cols = df.columns
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
               for i, c in enumerate(cols)]
    return _unpivot(row, entries)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal to nulls) and their difference, in one row."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    return groups.agg(F.sum("__c").cast("long").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")) \
        .select(F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicates"))


def _stats(c: str, i: int) -> list[Column]:
    x = F.col(c).cast("double")
    return [F.count(x).alias(f"__c{i}"), F.avg(x).alias(f"__m{i}"),
            F.stddev_samp(x).alias(f"__s{i}"), F.min(x).alias(f"__lo{i}"),
            F.max(x).alias(f"__hi{i}")]


def _stats_entry(c: str, i: int, keys: list[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys], F.lit(c).alias("column_name"),
                    F.col(f"__c{i}").alias("count"), F.col(f"__m{i}").alias("mean"),
                    F.col(f"__s{i}").alias("stddev"), F.col(f"__lo{i}").alias("min"),
                    F.col(f"__hi{i}").alias("max"))


DESCRIBE_COLUMNS = ["column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]


def _with_quartiles(moments: DataFrame, df: DataFrame, cols: list[str], keys: list[str]
                    ) -> DataFrame:
    quart = column_quantiles(df, cols, [0.25, 0.5, 0.75], keys).select(
        *keys, "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
        F.col("q2").alias("p75"))
    joined = null_safe_join(moments, quart, keys + ["column_name"], "left")
    return joined.select(*keys, *DESCRIBE_COLUMNS)


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Moments come from one wide aggregate; quartiles are exact and distributed."""
    row = df.agg(*[s for i, c in enumerate(cols) for s in _stats(c, i)])
    moments = _unpivot(row, [_stats_entry(c, i, []) for i, c in enumerate(cols)])
    return _with_quartiles(moments, df, cols, [])


def describe_by_group(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The statistics of ``describe_numeric`` per value of ``key``."""
    grouped = df.groupBy(key).agg(*[s for i, c in enumerate(cols) for s in _stats(c, i)])
    entries = [_stats_entry(c, i, [key]) for i, c in enumerate(cols)]
    moments = grouped.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return _with_quartiles(moments, df, cols, [key])


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins between min and max, the last closed; empty bins included.

    The bin of a value is found with integer arithmetic when the column is integral, so a
    value on an edge lands in the bin the edge opens.
    """
    values = df.select(F.col(col).alias("x")).filter(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                       F.count(F.lit(1)).alias("n"))
    integral = dict(df.dtypes)[col] in ("bigint", "int", "smallint", "tinyint")
    joined = values.crossJoin(F.broadcast(stats))
    if integral:
        raw = F.expr(f"((x - lo) * {bins}) div greatest(hi - lo, 1)") + 1
    else:
        raw = F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = joined.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("hi") - F.col("lo")).cast("double") / bins
    spine = stats.filter(F.col("n") > 0).select(
        "lo", "hi", "n",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                  .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * width).cast("double").alias("lower"),
                    F.when(F.col("hi") == F.col("lo"), F.col("hi").cast("double"))
                    .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    F.when(F.col("hi") != F.col("lo"),
                           F.coalesce(F.col("count"), F.lit(0))
                           / (F.col("n") * width)).alias("density")))


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points from min to max.

    Bandwidth is Scott's rule, ``s * n^(-1/5)``.  Values are first reduced to distinct values
    with weights; each then adds its kernel to every grid point through an array that is
    exploded and summed per point, so the work is (distinct values x points) and the sum is
    combined map-side.  No rows when fewer than two values or no spread.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                       F.min("v").alias("lo"), F.max("v").alias("hi"))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    stats = (stats.filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("grid", F.transform(
                 F.sequence(F.lit(0), F.lit(points - 1)),
                 lambda i: F.when(i == points - 1, F.col("hi"))
                 .otherwise(F.col("lo") + i * step))))
    weighted = values.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    contrib = (weighted.crossJoin(F.broadcast(stats.select("grid", "h")))
               .select(F.posexplode(F.transform(
                   "grid", lambda x: F.col("w") * F.exp(
                       -F.pow((x - F.col("v")) / F.col("h"), 2) / 2.0)))
                       .alias("point_index", "k")))
    sums = contrib.groupBy("point_index").agg(F.sum("k").alias("k"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    grid = stats.select(F.posexplode("grid").alias("point_index", "x"), "n", "h")
    return (grid.join(sums, "point_index")
            .select(F.col("point_index").cast("int").alias("point_index"), "x",
                    (F.col("k") * norm / (F.col("n") * F.col("h"))).alias("density")))


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, whiskers at the extreme values within 1.5 IQR, and outliers per group."""
    values = df.select(by, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    quart = exact_quantiles(values, "v", [0.25, 0.5, 0.75], [by]).select(
        by, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = quart.withColumn("__iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("__iqr")
    hi_f = F.col("q3") + 1.5 * F.col("__iqr")
    whiskers = values.join(fences, by).groupBy(by).agg(
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("upper_whisker"))
    counted = values.join(whiskers, by).groupBy(by).agg(
        F.count_if((F.col("v") < F.col("lower_whisker"))
                   | (F.col("v") > F.col("upper_whisker"))).alias("outliers"))
    return (quart.join(whiskers, by).join(counted, by)
            .select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("outliers").cast("long")))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every unordered column pair over rows where both are present.

    Each row is exploded into one (pair, x, y) entry per column pair with both values
    present; one grouped aggregate then computes, per pair, the count, the sample
    covariance and both sample deviations over the same rows.  A constant column or fewer
    than two rows gives null.
    """
    cols = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = F.explode(F.array(*[
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
               F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")))
        for a, b in pairs]))
    moments = (df.select(entries.alias("e")).filter(F.col("e").isNotNull()).select("e.*")
               .groupBy("col_a", "col_b")
               .agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cv"),
                    F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")))
    spine = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    return (spine.join(moments, ["col_a", "col_b"], "left")
            .select("col_a", "col_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                           F.try_divide(F.col("cv"), F.col("sx") * F.col("sy")))
                    .alias("corr")))


def pair_density(df: DataFrame, pairs: list[tuple[str, str]], bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts per column pair (bins between each column's own min and
    max, lower edge included, the last bin closed, a constant column all in bin 1)."""
    cols = sorted({c for p in pairs for c in p})
    stats = df.agg(*[F.min(c).alias(f"__lo_{c}") for c in cols],
                   *[F.max(c).alias(f"__hi_{c}") for c in cols])
    joined = df.select(*cols).crossJoin(F.broadcast(stats))

    def bin_of(c: str) -> Column:
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        raw = F.floor((F.col(c) - lo) * bins / (hi - lo)) + 1
        return F.when(F.col(c).isNull(), None).when(hi == lo, F.lit(1)) \
            .otherwise(F.least(raw, F.lit(bins))).cast("int")

    binned = joined.select(*[bin_of(c).alias(c) for c in cols])
    cells = F.explode(F.array(*[
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
               F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                        F.col(a).alias("bin_x"), F.col(b).alias("bin_y")))
        for a, b in pairs]))
    return (binned.select(cells.alias("cell")).filter(F.col("cell").isNotNull())
            .select("cell.*").groupBy("col_x", "col_y", "bin_x", "bin_y")
            .agg(F.count(F.lit(1)).alias("count")))


def character_frequencies(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of every Unicode code point in a text column (case-sensitive)."""
    chars = df.select(F.explode(F.regexp_extract_all(F.col(col), F.lit("(?s)."), 0))
                      .alias("character"))
    return chars.groupBy("character").agg(F.count(F.lit(1)).alias("occurrences"))


def cross_counts(df: DataFrame, a: str, b: str, name: str = "n") -> DataFrame:
    """Rows per pair of category values; a null value forms its own group."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias(name))


def field_average(df: DataFrame, field: str, name: str) -> DataFrame:
    """Mean of the non-null values of one field, in one row."""
    return df.agg(F.avg(field).alias(name))


def terms_facet(df: DataFrame, field: str, size: int = 10, name: str = "doc_count"
                ) -> DataFrame:
    """The ``size`` most frequent values of a field, by count then value."""
    return (df.groupBy(field).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(field).asc_nulls_last()).limit(size))
