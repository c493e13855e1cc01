"""Predicts which bank clients accept a deposit, and ranks what tells it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_dir
from tidewater.sources.tables import read_table

TEXT = ["job", "education"]
NUMBERS = ["age", "balance", "duration", "campaign"]


def deposit_predictors(bank: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores of the held-out clients (ids divisible by 5), and the attributes by importance.

    A logistic regression is fitted to all other clients.  Numbers are cut into ten ranges that
    hold equally many clients; missing and unknown values have a range of their own.  An
    attribute's importance is the standard deviation that its values give to the log odds.
    """
    out = F.col("client_id") % 5 == 0
    clients = bank.select("client_id", "deposit", (F.col("deposit") == "yes").cast("double").alias("label"),
                          *(F.coalesce(c, F.lit("missing")).alias(c) for c in TEXT),
                          *(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c)
                            for c in NUMBERS))
    names = TEXT + NUMBERS
    groups, vectors = [f"{c}_group" for c in names], [f"{c}_vector" for c in names]
    prepare = Pipeline(stages=[
        StringIndexer(inputCols=TEXT, outputCols=groups[:2], handleInvalid="keep"),
        QuantileDiscretizer(inputCols=NUMBERS, outputCols=groups[2:], numBuckets=10, handleInvalid="keep"),
        OneHotEncoder(inputCols=groups, outputCols=vectors, handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=vectors, outputCol="features")])
    training = clients.where(~out)
    prepared = prepare.fit(training)
    features = prepared.transform(training)
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(features)
    scored = model.transform(prepared.transform(clients.where(out))).select(
        "client_id", "deposit", vector_to_array("probability")[1].alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, "yes").otherwise("no"))

    shares = features.select(Summarizer.mean(F.col("features"))).first()[0].toArray()
    weights, ranking, at = model.coefficients.toArray(), [], 0
    for name, size in zip(names, prepared.stages[2].categorySizes):
        own, share = weights[at:at + size], shares[at:at + size]
        spread = max(share @ own ** 2 - (share @ own) ** 2, 0.0) ** 0.5
        ranking.append((name, float(spread)))
        at += size
    ranking.sort(key=lambda r: -r[1])
    return scored, bank.sparkSession.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(ranking)], "rank int, attribute string, importance double")


def deposit_predictors_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the held-out clients; the ranking is written as a table."""
    scored, ranking = deposit_predictors(read_table(spark, base, "bank"))
    ranking.write.parquet(f"{work_dir(spark, 'deposit-predictors')}/ranking")
    return scored
