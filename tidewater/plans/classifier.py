"""Predict each enrolment's final result from student attributes, registration timing and
submission behaviour, and score the enrolments held out from training.

Features are built with joins and aggregates: per enrolment (course and student), the
student's categorical attributes, previous attempts and credits, registration day and whether
they unregistered, and from the submissions to that course's assessments: how many, the share
of the course's assessments submitted, mean score, weighted score, banked count and mean delay
against the due day.  A multinomial logistic regression from Spark ML is trained on the
enrolments whose hashed key falls outside the held-out fraction; the held-out fifth is
scored.  The split is a pure function of the enrolment key, so it does not depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

COURSE = ["code_module", "code_presentation"]
KEY = COURSE + ["id_student"]
CATEGORICAL = ["gender", "region", "highest_education", "imd_band", "age_band", "disability",
               "code_module", "code_presentation"]
NUMERIC = ["num_of_prev_attempts", "studied_credits", "date_registration", "submissions", "submitted_share", "mean_score", "weighted_score", "banked",
           "mean_delay"]
HELD_OUT = 0.2


def enrolment_features(info: DataFrame, registration: DataFrame, submissions: DataFrame,
                       assessments: DataFrame) -> DataFrame:
    """One row per enrolment with its label ``final_result`` and the feature columns."""
    enrol = info.dropDuplicates(KEY)
    # Only withdrawn students unregister, so that date would give their result away.
    reg = registration.dropDuplicates(KEY).select(*KEY, "date_registration")
    per_course = assessments.groupBy(*COURSE).agg(F.count(F.lit(1)).alias("__assessments"))
    subs = submissions.join(assessments.select("id_assessment", *COURSE, "date", "weight"),
                            "id_assessment")
    activity = subs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("id_assessment").alias("__distinct"),
        F.avg("score").alias("mean_score"),
        F.sum(F.col("score") * F.col("weight") / 100.0).alias("weighted_score"),
        F.sum("is_banked").cast("double").alias("banked"),
        F.avg(F.col("date_submitted") - F.col("date")).alias("mean_delay"))
    out = (enrol.join(reg, KEY, "left").join(activity, KEY, "left")
           .join(per_course, COURSE, "left")
           .withColumn("submitted_share",
                       F.coalesce(F.try_divide(F.col("__distinct").cast("double"),
                                               F.col("__assessments").cast("double")),
                                  F.lit(0.0)))
           .drop("__distinct", "__assessments"))
    fills = {c: 0.0 for c in NUMERIC}
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("missing")))
    for c in NUMERIC:
        out = out.withColumn(c, F.col(c).cast("double"))
    return out.fillna(fills)


def split_column(seed: int = 7) -> F.Column:
    """True for the held-out enrolments: a hash of the key, mapped to [0, 1)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY])
    return (F.pmod(h, F.lit(1_000_003)) / F.lit(1_000_003.0)) < F.lit(HELD_OUT)


def final_result_model(features: DataFrame) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__i" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}__i" for c in CATEGORICAL],
                            outputCols=[f"{c}__v" for c in CATEGORICAL], handleInvalid="keep")
    label = StringIndexer(inputCol="final_result", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=[f"{c}__v" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            maxIter=60, regParam=0.001, standardization=True)
    return Pipeline(stages=[indexer, encoder, label, assembler, lr])


def final_result_classifier(info: DataFrame, registration: DataFrame, submissions: DataFrame,
                            assessments: DataFrame) -> DataFrame:
    """Held-out enrolments with the actual and the predicted final result."""
    feats = enrolment_features(info, registration, submissions, assessments).withColumn(
        "__held_out", split_column())
    train = feats.filter(~F.col("__held_out"))
    test = feats.filter(F.col("__held_out"))
    fitted = final_result_model(train).fit(train)
    labels = fitted.stages[2].labels
    fitted.stages[2].setHandleInvalid("keep")  # a result absent from training is scored as well
    scored = fitted.transform(test)
    names = IndexToString(inputCol="prediction", outputCol="predicted_result", labels=labels)
    return (names.transform(scored)
            .select(*KEY, "final_result", "predicted_result",
                    (F.col("final_result") == F.col("predicted_result")).alias("correct")))


def final_result_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    return final_result_classifier(read_table(spark, base, "student_info"),
                                   read_table(spark, base, "student_registration"),
                                   read_table(spark, base, "student_assessment"),
                                   read_table(spark, base, "assessments"))
