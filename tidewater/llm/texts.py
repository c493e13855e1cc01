"""Small helpers shared by the corpus operators: tables, text batches, per-task memos."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries that a task keeps in a memo before it starts a new one.
MEMO_LIMIT = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def save(df: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Write ``df`` below ``folder`` (shared by all executors) and read it back.

    ``options`` are those of Spark's Parquet writer.  This cuts the lineage: lost executors cost no more than the tasks that were running.
    """
    df.write.options(**options).parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def utf8(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8, null as empty.

    ``bytes.split()`` then cuts at exactly the characters 0x20 and 0x09 to 0x0D, and
    ``bytes.lower()`` changes A to Z only.
    """
    return texts.fill_null("").cast(pa.binary()).to_pylist()


class Memo(dict):
    """Remembers ``compute(word)``, as most words of a corpus repeat.

    Callers call ``trim`` between texts, so a memo holds at most ``MEMO_LIMIT`` entries and the
    words of one text.
    """

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, word):
        value = self[word] = self.compute(word)
        return value

    def trim(self) -> None:
        if len(self) > MEMO_LIMIT:
            self.clear()


def summed_vectors(df: DataFrame, size: int,
                   count: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the vector of ``size`` whole numbers that ``count`` makes of a task's rows.

    Only the sums reach the driver: at most ``size`` of them, whatever the number of rows.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = count(batches)
        cells = np.flatnonzero(totals)
        for at in range(0, len(cells), 100_000):
            part = cells[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int64()), pa.array(totals[part], pa.int64())], ["cell", "n"])

    sums = (df.mapInArrow(partial, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size, np.int64)
    out[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return out


class WordTable(dict):
    """A row of numbers for each word, computed at its first use.

    It starts anew between texts once it holds more than ``MEMO_LIMIT`` words.
    """

    def __init__(self, compute: Callable, width: int):
        self.compute, self.table = compute, np.zeros((1 << 16, width))

    def __missing__(self, word) -> int:
        at = self[word] = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[at] = self.compute(word)
        return at

    def rows(self, words: list) -> np.ndarray:
        if len(self) > MEMO_LIMIT:
            self.clear()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.table[at]
