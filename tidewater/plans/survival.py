"""Predicts which ship passengers survived."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

TEXT = ["who", "class", "port", "family"]
NUMBERS = ["Age", "Fare"]


def passenger_attributes(passengers: DataFrame) -> DataFrame:
    """Sex with title, class with sex, port and family size as text, and age and fare as numbers.

    A missing text attribute has a value of its own; a missing number isn't a number.
    """
    def text(*parts: str | F.Column) -> F.Column:
        return F.concat_ws(" ", *(F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p, F.lit("missing"))
                                  for p in parts))

    title = F.regexp_extract("Name", r",\s*(\S+)", 1)
    relatives = F.least(F.col("SibSp") + F.col("Parch"), F.lit(6)).cast("string")
    return passengers.select(
        "PassengerId", "Survived", text("Sex", title).alias("who"), text("Pclass", "Sex").alias("class"),
        text("Embarked").alias("port"), text(relatives).alias("family"),
        *(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in NUMBERS))


def predict_survival(passengers: DataFrame) -> DataFrame:
    """Chance of survival of the passengers without a recorded outcome and of the held-out ones.

    Passengers with an id divisible by 5 are held out.  A logistic regression is fitted to all others whose
    outcome is recorded; ages and fares are cut into ranges that hold equally many of them.
    """
    rows = passenger_attributes(passengers)
    learned = F.col("Survived").isNotNull() & (F.col("PassengerId") % 5 != 0)
    names = TEXT + NUMBERS
    groups, vectors = [f"{c}_group" for c in names], [f"{c}_vector" for c in names]
    model = Pipeline(stages=[
        StringIndexer(inputCols=TEXT, outputCols=groups[:len(TEXT)], handleInvalid="keep"),
        QuantileDiscretizer(inputCols=NUMBERS, outputCols=groups[len(TEXT):], numBuckets=12, handleInvalid="keep"),
        OneHotEncoder(inputCols=groups, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=vectors, outputCol="features"),
        LogisticRegression(labelCol="Survived", regParam=0.002, maxIter=50, probabilityCol="chances",
                           predictionCol="likelier"),
    ]).fit(rows.where(learned))
    return model.transform(rows.where(~learned)).select(
        "PassengerId", "Survived", vector_to_array("chances")[1].alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


def predict_survival_job(spark: SparkSession, base: str) -> DataFrame:
    return predict_survival(read_table(spark, base, "passengers"))
