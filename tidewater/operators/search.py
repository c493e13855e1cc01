"""Full-text search ranked by BM25 over an inverted index.

The index is three Parquet tables: the documents with a number each, the postings (which term occurs how
often in which document, and how long that is) and one row of corpus statistics.  Postings are sorted by
term, so a search reads only the parts of the table that hold its terms, whatever the number of documents.
A term that occurs everywhere is spread over many files.  Repeated documents have different numbers and are
scored separately.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordering import top_k

# Tokens: maximal runs of Unicode letters and decimal digits, lower-cased.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
K1, B = 1.2, 0.75


def tokens(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.lower)


def build_index(docs: DataFrame, field: str, folder: str) -> None:
    """Writes the index of a text field to the new ``folder``; null texts and those without a token aren't found."""
    spark = docs.sparkSession
    path = os.path.join(folder, "documents")
    docs.withColumn("__doc", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path).select("__doc", tokens(field).alias("__tokens"))
    terms = found.select(F.col("__doc").alias("doc"), F.size("__tokens").alias("length"), F.explode("__tokens").alias("term"))
    postings = terms.groupBy("term", "doc", "length").agg(F.count("*").alias("times"))
    (postings.repartitionByRange("term", "doc").sortWithinPartitions("term", "doc")
     .write.parquet(os.path.join(folder, "postings")))
    (found.where(F.size("__tokens") > 0)
     .agg(F.count("*").alias("documents"), F.avg(F.size("__tokens")).alias("mean_length"))
     .write.parquet(os.path.join(folder, "statistics")))


def postings_of(spark: SparkSession, folder: str, terms: list[str]) -> DataFrame:
    """The postings of some terms; the scan skips all row groups without them."""
    return spark.read.parquet(os.path.join(folder, "postings")).where(F.col("term").isin(terms))


def query_terms(spark: SparkSession, query: str | None) -> list[str]:
    """The distinct terms of a search text, cut as documents are."""
    return spark.range(1).select(F.array_distinct(tokens(F.lit(query).cast("string")))).first()[0] or []


def match_text(spark: SparkSession, folder: str, query: str | None, k: int = 10,
               tiebreak: list[str] | None = None, k1: float = K1, b: float = B) -> DataFrame:
    """The ``k`` documents that match ``query`` best, with ``score`` and a 1-based ``rank`` (ties by ``tiebreak``).

    ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))`` over the N documents with at least one token, of which n have
    the term; term weight ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``.
    """
    total, mean = spark.read.parquet(os.path.join(folder, "statistics")).first()
    postings = postings_of(spark, folder, query_terms(spark, query))
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))  # a row for each term of the query
    idf = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = k1 * (1 - b + b * F.col("length") / (mean or 1.0))
    weight = idf * F.col("times") * (k1 + 1) / (F.col("times") + norm)
    scores = postings.join(F.broadcast(counts), "term").groupBy("doc").agg(F.sum(weight).alias("score"))
    docs = spark.read.parquet(os.path.join(folder, "documents"))
    order = [F.col("score").desc()] + [F.col(c).asc_nulls_last() for c in (tiebreak or [])]
    return top_k(docs.join(scores, docs["__doc"] == scores["doc"]).drop("__doc", "doc"), order, k)
