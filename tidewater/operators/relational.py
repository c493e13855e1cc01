"""Small generic operators: SQL in named steps, parsing helpers and per-file row ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordering import ordered_position


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both frames."""
    return a.intersect(b)


def distinct_map_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a map column's entries."""
    return df.select(F.explode(F.map_values(column)).alias("value")).distinct()


def sql_steps(spark: SparkSession, steps: dict[str, str], **tables: DataFrame) -> DataFrame:
    """The rows of the last of several named SQL steps.

    A step may read the given ``tables`` and earlier steps by name.  The names exist only within this
    one query: nothing is registered in the session, so runs at the same time can use the same names.
    """
    frames = {f"frame_{i}": df for i, df in enumerate(tables.values())}
    named = [f"`{name}` AS (SELECT * FROM {{{frame}}})" for name, frame in zip(tables, frames)]
    named += [f"`{name}` AS ({sql.replace('{', '{{').replace('}', '}}')})" for name, sql in steps.items()]
    return spark.sql(f"WITH {', '.join(named)} SELECT * FROM `{list(steps)[-1]}`", **frames)


def parse_year_month(year: str, month: str) -> Column:
    """Year and English month abbreviation to the first day of that month; bad input is null."""
    text = F.concat_ws(" ", F.col(year).try_cast("int").cast("string"), F.col(month))
    return F.try_to_timestamp(text, F.lit("yyyy MMM")).cast("date")


def coerce_numeric(c: str) -> Column:
    """Text to double; bad input gives null."""
    return F.col(c).try_cast("double")


def to_items(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows as key-value items: every value rendered as text from its column type (null
    stays null), plus the item as JSON."""
    values = [F.col(c).cast("string") for c in df.columns]
    item = F.map_from_arrays(F.array(*[F.lit(c) for c in df.columns]), F.array(*values))
    return df.select(F.col(key).cast("string").alias(key), item.alias("item"),
                     F.to_json(item).alias("json"))


def assign_row_ids(df: DataFrame, file_column: str, order: list, name: str = "id",
                   bucket: Column | None = None, stem: Column | None = None) -> DataFrame:
    """When there is no ``id``: the file name up to its first dot, '_', and the row's
    zero-based position within its file by ``order`` (``kpi.v1.csv`` rows get ``kpi_0``...).

    Files with the same ``stem``, the name up to the dot unless given, are numbered as one, so no
    two rows share an id.  ``bucket``, a column that never decreases along ``order`` (such as a
    date), lets a large file be numbered by many tasks; without it each file is numbered by one window.
    """
    if name in df.columns:
        return df
    if stem is None:
        stem = F.substring_index(F.element_at(F.split(F.col(file_column), "/"), -1), ".", 1)
    positioned = ordered_position(df.withColumn("__stem", stem), bucket if bucket is not None else F.lit(0),
                                  order, name="__pos", partition=["__stem"])
    return positioned.withColumn(
        name, F.concat("__stem", F.lit("_"), (F.col("__pos") - 1).cast("string"))).drop("__pos", "__stem")
