"""Document text jobs: a stop-word filter that keeps order and repeats, and Luhn validation of
16-digit numbers found in the text.

Both are array expressions over each whole document (no UDF, no explode of the words), so a
document is processed in one pass inside whole-stage code generation where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import spread
from tidewater.sources.tables import read_table

# Words removed by the stop-word filter (exact, case-sensitive matches).
STOP_WORDS = ["the", "a", "an", "and", "of", "to", "in"]
# A candidate number: exactly sixteen ASCII digits, not part of a longer digit run.
SIXTEEN_DIGITS = r"(?<![0-9])[0-9]{16}(?![0-9])"


def words(text: str | Column) -> Column:
    """Words of a text: maximal runs of characters that are not Unicode white space."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(r"(?U)\S+"), 0)


def remove_words(docs: DataFrame, text: str = "text", blocklist: list[str] | None = None,
                 key: str = "doc_id") -> DataFrame:
    """Per document, the words not in ``blocklist`` (order and repeats kept) and how many
    were removed; a null text gives a null list and 0."""
    block = list(STOP_WORDS if blocklist is None else blocklist)
    split = spread(docs.select(key, text), key).select(key, words(text).alias("__w"))
    kept = split.select(key, "__w", F.filter("__w", lambda w: ~w.isin(block)).alias("kept"))
    return kept.select(
        key, "kept",
        F.coalesce(F.size("__w") - F.size("kept"), F.lit(0)).cast("long").alias("removed"))


def luhn_valid(digits: str | Column) -> Column:
    """Luhn rule: from the right, double every second digit, subtract 9 above 9, sum; the
    number is valid when the sum is divisible by 10."""
    c = F.col(digits) if isinstance(digits, str) else digits
    rev = F.reverse(F.regexp_extract_all(c, F.lit("[0-9]"), 0))
    vals = F.transform(rev, lambda d, i: F.when(
        i % 2 == 1,
        F.when(d.cast("int") * 2 > 9, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2))
        .otherwise(d.cast("int")))
    return F.aggregate(vals, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def find_sixteen_digit_numbers(docs: DataFrame, text: str = "text", key: str = "doc_id"
                               ) -> DataFrame:
    """One row per 16-digit number with its 1-based start position in the text.

    The text between numbers comes from splitting on the same pattern; a number's start is
    the length of everything before it plus one.
    """
    found = spread(docs.select(key, text), key).select(
        key,
        F.regexp_extract_all(F.col(text), F.lit(SIXTEEN_DIGITS), 0).alias("__d"),
        F.transform(F.split(F.col(text), SIXTEEN_DIGITS, -1), lambda p: F.length(p))
        .alias("__gaps"),
    ).filter(F.size("__d") > 0)
    starts = F.transform("__d", lambda d, i: F.aggregate(
        F.slice("__gaps", 1, i + 1), F.lit(0), lambda a, x: a + x) + i * 16 + 1)
    return (found.select(key, F.arrays_zip(starts.alias("start"), F.col("__d").alias("digits"))
                         .alias("__z"))
            .select(key, F.explode("__z").alias("m"))
            .select(key, F.col("m.start").cast("int").alias("start"),
                    F.col("m.digits").alias("digits")))


def check_digit_validation(docs: DataFrame) -> DataFrame:
    found = find_sixteen_digit_numbers(docs)
    return found.withColumn("valid", luhn_valid("digits"))


def remove_stop_words_job(spark: SparkSession, base: str) -> DataFrame:
    return remove_words(read_table(spark, base, "documents"))


def check_digit_validation_job(spark: SparkSession, base: str) -> DataFrame:
    return check_digit_validation(read_table(spark, base, "documents"))


REMOVE_STOP_WORDS_SQL = r"""
SELECT doc_id,
       CASE WHEN text IS NULL THEN NULL ELSE list_filter(
         list_filter(regexp_split_to_array(text, '\s+'), lambda w: w <> ''),
         lambda w: w NOT IN ('the', 'a', 'an', 'and', 'of', 'to', 'in')) END AS kept,
       CASE WHEN text IS NULL THEN 0 ELSE
         len(list_filter(regexp_split_to_array(text, '\s+'), lambda w: w <> ''))
         - len(list_filter(list_filter(regexp_split_to_array(text, '\s+'), lambda w: w <> ''),
               lambda w: w NOT IN ('the', 'a', 'an', 'and', 'of', 'to', 'in'))) END AS removed
FROM documents
"""
