"""Quality rules for documents: a table of thresholds compiled into one projection.

Everything is a built-in Spark function on the text of one row, so a filter over any number of
documents is a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import read_table

SPACE = r"\x20\x09-\x0D"

#: Frequent words of English, French, German and Spanish; running text is full of them.
STOP_WORDS = (
    "the of and to in is that it for on was be with as by this are at from or an have not "
    "de la le les et des un une est que pour qui dans en du au par sur ne pas ce il "
    "der die und den von zu das mit sich auf ist im dem nicht ein eine als auch es "
    "el los las y por con para del se no al lo su más como una"
).split()

#: Texts of fewer words can lack function words by chance; their share isn't judged.
LONG_TEXT = 50

#: Measure, smallest and largest value allowed (None: no limit).  A document fails the table if
#: any measure is outside.
THRESHOLDS = [
    ("mean_word_length", 2.0, 12.0),
    ("symbols_per_word", None, 0.25),
    ("function_word_share", 0.03, None),
    ("duplicate_line_share", None, 0.5),
]


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """A hash of the five words from each position on."""
    return F.when(F.size(words) >= 5, F.transform(
        F.sequence(F.lit(0), F.size(words) - 5),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(5))))).otherwise(
        F.array().cast("array<bigint>"))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice in the text.

    Sorted with their positions, equal windows are neighbours.  Each then covers five words, less
    what the next one covers.
    """
    placed = F.array_sort(F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))

    def starts(placed: Column) -> Column:
        return F.array_sort(F.array_compact(F.transform(placed, lambda x, i: F.when(
            F.coalesce(x["hash"] == F.get(placed, i - 1)["hash"], F.lit(False))
            | F.coalesce(x["hash"] == F.get(placed, i + 1)["hash"], F.lit(False)), x["start"]))))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda own, i: F.least(
                F.coalesce(F.get(starts, i + 1) - own, F.lit(5)), F.lit(5))),
            F.lit(0).cast("long"), lambda total, step: total + step)

    return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                  _bind(placed, lambda p: _bind(starts(p), covered))).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """A struct of counts and ratios of each whole text.

    Words are runs of characters other than white space.  A null or empty text has no words; all
    its counts are 0 and its ratios null.

    Function words are the stop words or, as running text in any other language repeats its own,
    the repeats of words of up to four characters, whichever are more.  Their share is 1 for texts
    of fewer than ``LONG_TEXT`` words.
    """
    value = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(value, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{SPACE}]+"))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    cut = F.struct(words.alias("words"), lines.alias("lines"),
                   F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))

    def count(cut: Column) -> Column:
        words, lines = cut["words"], cut["lines"]
        short = F.transform(F.filter(words, lambda w: F.char_length(w) <= 4), F.lower)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            cut["n_symbols"].alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _bind(_windows(words), _repeated_words).alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.greatest(F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
                       _bind(short, lambda s: F.size(s) - F.size(F.array_distinct(s))))
            .alias("n_function_words"))

    def rate(counts: Column) -> Column:
        return F.struct(
            *(counts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words")),
            F.try_divide(counts["word_chars"], counts["n_words"]).alias("mean_word_length"),
            F.try_divide(counts["n_symbols"], counts["n_words"]).alias("symbols_per_word"),
            F.when(counts["n_words"] < LONG_TEXT, F.lit(1.0)).otherwise(
                F.try_divide(counts["n_function_words"], counts["n_words"])).alias("function_word_share"),
            F.try_divide(counts["n_dup_lines"], counts["n_lines"]).alias("duplicate_line_share"))

    return _bind(_bind(cut, count), rate)


def base_failed(quality: Column) -> Column:
    """Fewer than 10 words, or over a fifth of the words in repeated windows of five."""
    return (quality["n_words"] < 10) | (
        100 * quality["n_repeat_words"] > 20 * quality["n_words"])


def passes(quality: Column, thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """Whether all measures lie within the threshold table; a null measure does not."""
    kept = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            kept = kept & (quality[name] >= least)
        if most is not None:
            kept = kept & (quality[name] <= most)
    return F.coalesce(kept, F.lit(False))


def judged(text: Column) -> Column:
    """The measures of each text with ``base_failed`` and ``kept`` (passes all rules)."""
    return _bind(measures(text), lambda quality: F.struct(
        quality.alias("quality"), base_failed(quality).alias("base_failed"),
        (~base_failed(quality) & passes(quality, THRESHOLDS)).alias("kept")))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns."""
    return docs.where(judged(F.col("text"))["kept"])


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = read_table(spark, folder, "documents").select("doc_id", judged(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *(f"found.quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                   "n_repeat_words")),
        "found.base_failed", "found.kept")
