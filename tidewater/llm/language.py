"""Language identification: known words first, shorter and shorter character n-grams for the rest.

The model counts words per language.  A word it knows is scored by its log frequency in each
language.  An unknown word is scored by its longest character n-grams that the model knows, from
``LONGEST`` letters down to single ones.  A text is in the language with the highest total.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import WordTable, read_table

#: Labelled documents that the model is fitted to, at most; the ones with the smallest id hashes.
#: Every word of theirs counts, so this also bounds the model.
SAMPLE_DOCUMENTS = 5_000
LONGEST = 5
LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def letters(word: str) -> str:
    """The word in lower case, without what isn't a letter."""
    return NOT_LETTERS.sub("", word.lower())


def grams(word: str, n: int) -> list[str]:
    word = f"<{word}>"
    return [word[i:i + n] for i in range(len(word) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of n-grams by their length, and of words as length 0.

    Each length has the rows of its entries and a table with a column per language.
    """

    languages: list[str]
    known: dict[int, tuple[dict[str, int], np.ndarray]]

    def score(self, word: str) -> np.ndarray | None:
        """Log frequencies of one word; None if it has no letter."""
        word = letters(word)
        if not word:
            return None
        row, table = self.known[0]
        if word in row:
            return table[row[word]]
        for n in range(LONGEST, 0, -1):
            row, table = self.known[n]
            found = [row[g] for g in grams(word, n) if g in row]
            if found:
                return table[found].mean(0)
        return np.zeros(len(self.languages))


def train(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in ``labelled`` (``doc_id``, ``text`` and ``lang``, none null).

    Spark counts the words of up to ``SAMPLE_DOCUMENTS`` whole documents and the n-grams of these words;
    only the sums reach the driver.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    last = (labelled.select(order.alias("h")).orderBy("h").limit(SAMPLE_DOCUMENTS)
            .agg(F.max("h")).first()[0])
    sample = labelled.where(order <= F.lit(last)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = defaultdict(Counter)
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words[lang].update(text.split())
            for lang, found in words.items():
                totals = defaultdict(Counter)
                for raw, times in found.items():
                    if word := letters(raw):
                        totals[0][word] += times
                for word, times in totals[0].items():
                    for n in range(1, LONGEST + 1):
                        part = totals[n]
                        for gram in grams(word, n):
                            part[gram] += times
                for n, part in totals.items():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part), pa.string()), pa.array([n] * len(part), pa.int32()),
                         pa.array(list(part), pa.string()), pa.array(list(part.values()), pa.int64())],
                        ["lang", "length", "entry", "n"])

    found = (sample.mapInArrow(count, "lang string, length int, entry string, n long")
             .groupBy("lang", "length", "entry").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(found.column("lang").unique().to_pylist())
    rows = {n: {} for n in range(LONGEST + 1)}
    place = {lang: k for k, lang in enumerate(languages)}
    cells = [(n, rows[n].setdefault(entry, len(rows[n])), place[lang]) for lang, n, entry in
             zip(*(found.column(c).to_pylist() for c in ("lang", "length", "entry")))]
    counts = {n: np.zeros((len(row), len(languages))) for n, row in rows.items()}
    for (n, row, lang), times in zip(cells, found.column("n").to_pylist()):
        counts[n][row, lang] = times
    return LanguageModel(languages, {
        n: (rows[n], np.log((c + 0.1) / (c.sum(0) + 0.1 * len(c))).astype(np.float32)) for n, c in counts.items()})


def predict(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    The score, from 0 to 1, is the probability of the language given the text's average word.
    Null texts and texts without a letter are ``und`` with score 0.  Of languages with equal
    Null texts and texts without a letter are ``und`` with score 0.  Of languages with equal
    totals, the first by name is taken.  Repeated rows get equal results; in training, each counts.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    # Sent once to each worker, not with every task.
    shared = SparkSession.active().sparkContext.broadcast((model.languages, model.known))

    @F.arrow_udf("struct<lang: string, score: double>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def place(word: str) -> list[float]:
            """Scores per language, then whether the word has letters."""
            score = model.score(word)
            return [0.0] * (size + 1) if score is None else [*score.tolist(), 1.0]

        model = LanguageModel(*shared.value)
        size = len(model.languages)
        table = WordTable(place, size + 1)
        for texts in batches:
            found = []
            for text in texts.to_pylist():
                if not text or not LETTER.search(text) or not size:
                    found.append((UNKNOWN, 0.0))
                    continue
                *total, words = table.rows(text.split()).sum(0)
                share = np.exp((np.array(total) - max(total)) / words)
                found.append((model.languages[share.argmax()], float(share.max() / share.sum())))
            yield pa.array([{"lang": a, "score": b} for a, b in found], kind)

    return find(text)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id leaves 2 divided by ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 2, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    return train(docs.where("text is not null and lang is not null")
                 .where(~held_out(F.col("doc_id"), 4)).select("doc_id", "text", "lang"))


def identified_documents(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is found with at least ``least_score``, with their columns."""
    found = predict("text", train_on_documents(docs))
    return docs.where(found["score"] >= least_score)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"),
                        predict("text", train_on_documents(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
