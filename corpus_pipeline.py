"""Cleans a corpus of documents for language-model training, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and the folder of the
input tables.  Its result is written as Parquet and read again for the next stage, so a lost
executor costs at most the stage that was running.

Null, empty and very short texts fail the quality rules.  Repeated rows are copies, of which one stays.
Documents without an id or a language label are treated like others.  Without documents there are no pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import decontamination, language, piece_sampling, quality, simhash
from tidewater.llm.texts import read_table, save
from tidewater.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.good_documents(docs)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language.identified_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_per_group(docs, work_dir(spark, "near-duplicates"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled pieces of the documents that are left."""
    vocabulary = piece_sampling.read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return piece_sampling.sampled_pieces(docs, vocabulary)


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_identified),
    ("near duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; returns the pieces of the kept documents."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = save(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
