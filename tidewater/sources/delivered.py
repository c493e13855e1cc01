"""Delivered text files: converted values, and a mark on rows whose values don't convert.

A delivery is a folder, possibly nested, of files with one header line and values separated by commas or by
tabs, each file in its own way.  The columns are known beforehand, so a file's header is one of two known
lines and tells its separator.  All files are read by one scan, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of data files; other files in a delivery are left alone.
DATA_FILES = "{*.csv,*-00000}"
SEPARATORS = (",", "\t")

#: How the text of each type looks.  Blanks around a value don't fit.
PATTERNS = {
    "bigint": r"^-?[0-9]+\z",
    "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z",
}


def converted(text: Column, kind: str) -> Column:
    """The text as ``bigint``, ``double``, ``timestamp`` (without zone) or ``string``; null if it doesn't fit."""
    if kind == "string":
        return text
    value = text.try_cast("timestamp_ntz" if kind == "timestamp" else kind)
    fits = text.rlike(PATTERNS[kind])
    return F.when(fits & (F.abs(value) < float("inf")) if kind == "double" else fits, value)


def delivered_text(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Every row of the data files below ``folder`` with its values as text.

    Returns ``path``, ``columns`` and ``whole``, which is false for rows with too few or too many values
    and for those of files without a known header line.  Empty files and blank lines give no rows.  A
    value without quotes and characters is null.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", DATA_FILES).text(folder)
             .select(F.col("_metadata.file_path").alias("path"), "value").where("value != ''"))
    heads = {sep.join(columns): sep for sep in SEPARATORS}
    is_head = F.col("value").isin(*heads)
    separators = lines.where(is_head).groupBy("path").agg(F.min(F.col("value").contains(",")).alias("commas"))
    schema = ", ".join(f"`{c}` string" for c in [*columns, "__bad"])
    comma, tab = (F.from_csv("value", schema, {
        "sep": sep, "escape": '"', "columnNameOfCorruptRecord": "__bad"}) for sep in SEPARATORS)
    rows = lines.where(~is_head).join(separators, "path", "left").select(
        "path", "commas", F.when(F.col("commas"), comma).otherwise(tab).alias("row"))
    return rows.select("path", *[F.col(f"row.{c}").alias(c) for c in columns],
                       (F.col("commas").isNotNull() & F.col("row.__bad").isNull()).alias("whole"))


def delivered_rows(spark: SparkSession, folder: str, types: dict[str, str]) -> DataFrame:
    """``path``, typed columns and ``readable``: whether the row is whole and all its values convert.

    Values that don't convert are null.
    """
    text = delivered_text(spark, folder, list(types))
    values = {c: converted(F.col(c), kind) for c, kind in types.items()}
    readable = F.col("whole")
    for c, value in values.items():
        readable &= F.col(c).isNull() | value.isNotNull()
    return text.select("path", *[value.alias(c) for c, value in values.items()], readable.alias("readable"))


def column_types(text: DataFrame, declared: dict[str, str]) -> DataFrame:
    """For each declared column the type that its text shows, and how many values contradict the declared one.

    ``inferred_type`` is the first of bigint, double, timestamp and string that all filled values fit, null
    if there are none.  All columns are counted in one pass.
    """
    kinds = [*PATTERNS, "string"]

    def counts(name: str) -> Column:
        filled = F.col(name).isNotNull() & (F.col(name) != "")
        return F.struct(F.count_if(filled).alias("filled"),
                        *[F.count_if(filled & converted(F.col(name), k).isNotNull()).alias(k) for k in kinds])

    found = text.agg(*[counts(c).alias(c) for c in declared]).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("declared_type"), F.col(c).alias("n"),
                 F.col(c)[kind].alias("fitting")) for c, kind in declared.items()])))
    inferred = F.coalesce(*[F.when((F.col("n.filled") > 0) & (F.col("n.filled") == F.col("n")[k]), k) for k in kinds])
    return found.select("column_name", "declared_type", inferred.alias("inferred_type"), F.col("n.filled").alias("filled"),
                        (F.col("n.filled") - F.col("fitting")).alias("misfits"))
