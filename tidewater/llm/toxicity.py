"""Toxicity of texts: a linear classifier of character n-grams, scaled by their naive Bayes weights.

A text's features are the n-grams it holds, however often.  Each n-gram's log-count ratio says how much more
frequent it is in toxic texts than in others.  A logistic regression is fitted to features scaled by these
ratios, so rare but telling n-grams count from the start.  N-grams whose ratio could be chance are left out.
N-grams are told apart by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import read_table, save, summed_vectors
from tidewater.session import work_dir

#: Labelled documents that the classifier is fitted to, on average, if there are more.
SAMPLE_DOCUMENTS = 30_000
LENGTHS = range(3, 6)
HASH_BITS = 20
#: An n-gram counts if its log-count ratio is this many standard errors from 0.
LEAST_ERRORS = 4.0
PIECE = 1 << 20


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of all character n-grams of the lower-cased text, repeats included, in pieces."""
    text = (text or "").lower()
    for at in range(0, len(text), PIECE):
        piece = text[at:at + PIECE + LENGTHS[-1] - 1]
        letters = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        value = letters
        for n in range(2, LENGTHS[-1] + 1):
            value = value[:-1] * np.uint64(0x100000001B3) + letters[n - 1:]
            if n in LENGTHS:
                yield ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """A weight for each telling n-gram, by its hash, and what is added to their sum."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self) -> Features:
        return Features(self.hashes)


class Features:
    """Finds which of the given n-grams a text holds."""

    def __init__(self, hashes: np.ndarray):
        self.place = np.full(1 << HASH_BITS, -1, np.int32)
        self.place[hashes] = np.arange(len(hashes))

    def held(self, text: str | None) -> np.ndarray:
        found = [at[at >= 0] for at in map(self.place.__getitem__, ngrams(text))]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


def _telling(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams whose share differs between toxic and other texts, their log-count ratios, and texts per label.

    The last place of the counts is for the texts themselves.
    """
    size = 1 << HASH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((2, size + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                held = np.concatenate([[size], *map(np.unique, ngrams(text))]).astype(np.int64)
                totals[toxic, np.unique(held)] += 1
        return totals.ravel()

    totals = summed_vectors(labelled.select("text", "toxic"), 2 * size + 2, count).reshape(2, size + 1)
    texts, held = totals[:, size], totals[:, :size] + 1
    ratio = np.log(held[1] / (texts[1] + 2)) - np.log(held[0] / (texts[0] + 2))
    telling = np.flatnonzero(np.abs(ratio) >= LEAST_ERRORS * np.sqrt((1 / held).sum(0)))
    return telling, ratio[telling], texts


def fit(labelled: DataFrame, folder: str) -> ToxicityModel:
    """A classifier learned from ``text`` and ``toxic`` (0 or 1); rows with a null in either don't count.

    Without any row every text scores 0, and with rows of one label only, every text scores that label.
    ``folder``, shared by all executors, takes the features of the labelled texts.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    hashes, ratios, texts = _telling(labelled)
    if not texts.all() or not len(hashes):
        toxic, other = texts[::-1]
        return ToxicityModel(hashes[:0], ratios[:0], np.log(toxic / other) if toxic and other else np.inf if toxic else -np.inf)

    @F.arrow_udf("array<string>")
    def held(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features(hashes)
        for part in batches:
            yield pa.array([features.held(t).astype(str).tolist() for t in part.to_pylist()], pa.list_(pa.string()))

    found = save(labelled.select("toxic", held("text").alias("held")), folder, "features")
    counted = CountVectorizerModel.from_vocabulary(
        [str(k) for k in range(len(hashes))], inputCol="held", outputCol="present").transform(found)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="scaled").transform(counted)
    model = LogisticRegression(featuresCol="scaled", labelCol="toxic", regParam=1e-3, standardization=False).fit(scaled)
    return ToxicityModel(hashes, model.coefficients.toArray() * ratios, model.intercept)


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; null and empty texts get that of a text without n-grams."""

    @F.arrow_udf("double")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features(model.hashes)
        for texts in batches:
            total = np.array([model.weights[features.held(t)].sum() for t in texts.to_pylist()]) + model.intercept
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))), pa.float64())

    return find(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents for training, about ``most`` of them at most.

    A document with several labels is toxic if one of them says so.  The chosen labels are few, so they are
    sent to the documents, not the other way round.
    """
    usable = (labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = F.lit(max(usable.count(), most))
    chosen = usable.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), share) < most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier of the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit(labelled_documents(docs, read_table(spark, folder, "labels")), work_dir(spark, "toxicity"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text", model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
