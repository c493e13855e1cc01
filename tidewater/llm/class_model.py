"""Scores texts with a class-based bigram model whose word classes come from exchange clustering.

The probability of a word is that of its class after the class of the word before, times that
of the word within its class.  Exchange moves a word to the class that makes the training text most
likely, given all bigram counts.  It starts with the most frequent words, one after the other, while
the others are classed by their endings.  Then every other word of the training text, however rare,
moves to its best class, given the classes around all its occurrences.

Texts are kept as blocks of word numbers with a list of the block's words.  What is known of a word
goes to each block that has it as one row, so no task holds the vocabulary and a frequent word is one
row a block.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language import held_out
from tidewater.llm.texts import read_table, save, summed_vectors, utf8
from tidewater.session import work_dir

#: Words that start the clustering, the classes they go to, and the first classes of other words.
FIRST_WORDS = 1000
CLASSES = 60
ENDINGS = 128
#: All classes; the one after those of the first words is for the ends of texts.
SIZE = CLASSES + 1 + ENDINGS
#: Tokens after which a block ends with the text.
BLOCK = 1_000_000
#: Blocks in a file.  Readers and writers of Parquet hold a file's long rows in memory together.
BLOCKS_PER_FILE = 4
#: Pairs of a word and a class beside it that are weighed at once.
PAIRS = 20_000
#: Hashed endings by which words that aren't in the training text are classed.
GUESSES = 1 << 16
#: Weight of a class's overall share against its share after one class, in tokens.
SMOOTHING = 20.0
#: Stands for the end of a text; it is number 0 in every block.
END = b""


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def text_blocks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``training`` and ``text`` as blocks of whole texts.

    ``words`` are the words of a block (UTF-8, A-Z in lower case), ``endings`` a byte for the ending of
    each, ``n`` their counts in training texts, ``tokens`` their numbers in order as 32-bit integers,
    lowest bytes first.
    """
    kind = pa.schema([("words", pa.list_(pa.binary())), ("endings", pa.binary()),
                      ("n", pa.list_(pa.int64())), ("tokens", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                      ("training", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            tokens = np.frombuffer(sequence, np.int32)
            lengths = np.diff(ends, prepend=0)
            n = np.bincount(tokens[np.repeat(np.array(training, bool), lengths)],
                            minlength=len(numbers))
            values = (list(numbers), bytes(map(ending, numbers)), n, tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), ids,
                      training, lengths)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(values, kind)], schema=kind)

        numbers, sequence, ids, training, ends = _Numbers({END: 0}), array("i"), [], [], []
        for batch in batches:
            for doc_id, trains, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                            utf8(batch.column(2))):
                sequence.extend(map(numbers.__getitem__, data.lower().split()))
                sequence.append(0)
                ids.append(doc_id)
                training.append(trains)
                ends.append(len(sequence))
                if len(sequence) >= BLOCK:
                    yield block()
                    numbers, sequence, ids, training, ends = _Numbers({END: 0}), array("i"), [], [], []
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "training", "text").mapInArrow(
        cut, "words array<binary>, endings binary, n array<long>, tokens binary, doc_ids array<long>, "
             "training array<boolean>, lengths array<long>").withColumn(
        "block", F.monotonically_increasing_id())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _tokens(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def _training_pairs(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of neighbouring words in the training texts of a block."""
    tokens = _tokens(row["tokens"])
    chosen = np.repeat(row["training"].values.to_numpy(zero_copy_only=False), row["lengths"].values)
    return np.concatenate([[0], tokens[:-1]])[chosen], tokens[chosen]


def ending(word: bytes, endings: int = ENDINGS) -> int:
    """A number for the last three bytes of a word."""
    return crc32(word[-3:]) % endings


def _entropy(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(bigrams: np.ndarray, words: int, classes: int, rounds: int = 5) -> np.ndarray:
    """The class of each unit: the first ``words`` are clustered, the rest have their own classes.

    ``bigrams[a, b]`` counts unit a followed by unit b; the most frequent units come first.
    """
    units = len(bigrams)
    of = np.concatenate([np.arange(words) % classes, classes + np.arange(units - words)])
    total = classes + units - words
    bigrams = bigrams.astype(np.float64)

    def by_class(columns: np.ndarray) -> np.ndarray:
        """Sums over the classes along the last axis."""
        return np.bincount(of, columns, total)

    table = np.zeros((total, total))
    np.add.at(table, (of[:, None], of[None, :]), bigrams)
    for _ in range(rounds):
        moved = 0
        for w in range(words):
            after, before, self_pair = by_class(bigrams[w]), by_class(bigrams[:, w]), bigrams[w, w]
            old = of[w]
            after[old] -= self_pair
            before[old] -= self_pair
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pair
            on, to = np.flatnonzero(after), np.flatnonzero(before)
            rows, columns = table[:classes][:, on], table[to][:, :classes]
            gain = ((_entropy(rows + after[on]) - _entropy(rows)).sum(1)
                    + (_entropy(columns + before[to][:, None]) - _entropy(columns)).sum(0))
            own = np.arange(classes)
            diagonal = table[own, own]
            a, b = after[:classes], before[:classes]
            gain += (_entropy(diagonal + a + b + self_pair) + _entropy(diagonal)
                     - _entropy(diagonal + a) - _entropy(diagonal + b))
            row, column = table[:classes].sum(1), table[:, :classes].sum(0)
            gain -= (_entropy(row + after.sum() + self_pair) - _entropy(row)
                     + _entropy(column + before.sum() + self_pair) - _entropy(column))
            best = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            moved += best != old
            of[w] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pair
        if not moved:
            break
    return of


class FirstClasses:
    """The classes that words have before all of them move, and the class bigrams by these."""

    def __init__(self, blocks: DataFrame, counts: DataFrame):
        top = counts.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(FIRST_WORDS).collect()
        self.first = pa.array([row["word"] for row in top] + [END], pa.binary())
        self.counts = [row["n"] for row in top]
        self.end = end = len(top)
        units, unit_of = end + 1 + ENDINGS, self.unit_of

        def pairs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(units * units, np.int64)
            for row in _rows(batches):
                own = unit_of(row["words"].values, row["endings"].as_py())
                before, after = _training_pairs(row)
                total += np.bincount(own[before] * units + own[after], minlength=units * units)
            return total

        bigrams = summed_vectors(blocks.select("words", "endings", "tokens", "training", "lengths"),
                                 units * units, pairs).reshape(units, units)
        self.class_of = exchange(bigrams, end, CLASSES)
        self.table = np.zeros((SIZE, SIZE))
        np.add.at(self.table, (self.class_of[:, None], self.class_of[None, :]), bigrams)

    def unit_of(self, words: pa.Array, endings: bytes) -> np.ndarray:
        """The number of each word if it is one of the first, else that of its ending."""
        place = pc.index_in(words, value_set=self.first).fill_null(-1).to_numpy()
        return np.where(place < 0, np.frombuffer(endings, np.uint8).astype(np.int64) + self.end + 1, place)


def best_classes(word: np.ndarray, context: np.ndarray, n: np.ndarray, old: np.ndarray,
                 table: np.ndarray) -> np.ndarray:
    """The class of each word that makes the training text most likely while the others stay.

    Word ``word[i]`` stands ``n[i]`` times before class ``context[i]``, or after class
    ``context[i] - SIZE``.  Words are numbered from 0 and in order, and each pair comes once.
    ``old`` are their classes now, ``table`` the class bigrams by these.
    """
    around = np.concatenate([table.T, table])
    total = np.bincount(word, n * (context < SIZE), len(old))
    best = np.empty(len(old), np.int64)
    start = np.searchsorted(word, np.arange(len(old) + 1))
    sums = np.stack([table.sum(1), table.sum(0)])
    last = 0
    while last < len(old):
        first = last
        last = max(first + 1, min(first + 500, np.searchsorted(start, start[first] + PAIRS, "right") - 1))
        part, own = slice(start[first], start[last]), old[first:last]
        kinds, at = np.unique(n[part] * (2 * SIZE) + context[part], return_inverse=True)
        seen = around[kinds % (2 * SIZE)]
        more = _entropy(seen + (kinds // (2 * SIZE))[:, None]) - _entropy(seen)
        gain = np.add.reduceat(more[at], start[first:last] - start[first])
        # In its own class, the word is already counted.
        seen = around[context[part], old[word[part]]]
        stay = np.bincount(word[part] - first, _entropy(seen) - _entropy(seen - n[part]), last - first)
        size = total[first:last, None]
        rows = np.arange(last - first)
        for side in sums:
            gain -= _entropy(side + size) - _entropy(side)
            stay -= _entropy(side[own]) - _entropy(side[own] - size[:, 0])
        gain[rows, own] = stay + 1e-6
        # All words move at once, so an empty class would draw in unlike ones.
        gain[:, (sums[0] == 0) | (np.arange(SIZE) == CLASSES)] = -np.inf
        best[first:last] = gain.argmax(1)
    return best


def classed_words(blocks: DataFrame, first: FirstClasses) -> DataFrame:
    """``word``, ``class`` and count ``n`` of every word in the training texts.

    The first words keep their classes, so what stands around them isn't collected.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            units = first.unit_of(row["words"].values, row["endings"].as_py())
            own, moves = first.class_of[units], units > first.end
            before, after = _training_pairs(row)
            left, right = moves[before], moves[after]
            keys, n = np.unique(np.concatenate([
                before[left] * (2 * SIZE) + own[after[left]],
                after[right].astype(np.int64) * (2 * SIZE) + SIZE + own[before[right]]]), return_counts=True)
            word = keys // (2 * SIZE)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            packed = (n * (2 * SIZE) + keys % (2 * SIZE)).astype(np.int32)  # a block is short enough
            ends = np.append(starts, len(word)).astype(np.int32) * 4
            links = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
            words = row["words"].values.take(pa.array(word[starts]))
            for at in range(0, len(words), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [words[at:at + 20_000], links[at:at + 20_000]], ["word", "links"])

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def moved(rows: pa.Table) -> pa.RecordBatch:
            """Rows of the same word follow each other."""
            words, links = (rows.column(k).combine_chunks() for k in ("word", "links"))
            new = np.append(True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
            names = words.filter(pa.array(new))
            packed = np.frombuffer(b"".join(links.to_pylist()), np.int32)
            keys, at = np.unique(np.repeat(np.cumsum(new) - 1, pc.binary_length(links).to_numpy() // 4) * (2 * SIZE)
                                 + packed % (2 * SIZE), return_inverse=True)
            n = np.bincount(at, packed // (2 * SIZE)).astype(np.int64)
            word, context = keys // (2 * SIZE), keys % (2 * SIZE)
            old = first.class_of[first.unit_of(names, bytes(map(ending, names.to_pylist())))]
            count = np.bincount(word, n * (context < SIZE), len(names)).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [names, pa.array(best_classes(word, context, n, old, first.table), pa.int32()),
                 pa.array(count)], ["word", "class", "n"])

        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            # The last word may go on in the next batch.
            cut = pc.index(rows.column("word"), rows.column("word")[-1]).as_py()
            if cut:
                yield moved(rows[:cut])
            rest = rows[cut:]
        if rest is not None:
            yield moved(rest)

    others = (blocks.select("words", "endings", "tokens", "training", "lengths")
              .mapInArrow(contexts, "word binary, links binary")
              .repartition("word").sortWithinPartitions("word")
              .mapInArrow(move, "word binary, class int, n long"))
    placed = blocks.sparkSession.createDataFrame(
        [(word, int(of), n) for word, of, n in zip(first.first.to_pylist()[:-1], first.class_of, first.counts)],
        "word binary, class int, n long")
    return others.union(placed)


def class_model_scores(docs: DataFrame, in_training: Column, folder: str) -> DataFrame:
    """Log10 probability of every text under the class model, learnt from the rows ``in_training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (unigrams with
    one count added) and ``score``.  A text is its words, cut at white space with A-Z in lower case,
    and one end token; a null text is empty.  Repeated rows are kept.  Tables between steps go below
    ``folder``.
    """
    training = F.coalesce(in_training, F.lit(False)).alias("training")
    blocks = save(text_blocks(docs.select("doc_id", training, "text")), folder, "blocks",
                  maxRecordsPerFile=str(BLOCKS_PER_FILE))
    counts = save(blocks.select(F.inline(F.arrays_zip(F.col("words").alias("word"), "n")))
                  .toDF("word", "n").where("n > 0").groupBy("word").agg(F.sum("n").alias("n")),
                  folder, "counts")
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = (counts.where(F.length("word") == 0).first() or {"n": 0})["n"]
    words = save(classed_words(blocks, FirstClasses(blocks, counts)), folder, "words")
    # An unseen word goes where most words with its ending are that were seen once.
    guess = np.arange(GUESSES) % ENDINGS + CLASSES + 1
    form = F.crc32(F.expr("substring(word, -3, 3)")) % GUESSES
    for at, of in (words.where("n = 1").groupBy(form.alias("form"), "class").count().groupBy("form")
                   .agg(F.max(F.struct("count", "class"))["class"]).collect()):
        guess[at] = of
    # Within a class, all unseen words together count as one token.
    inside = np.zeros(SIZE)
    inside[guess] = 1
    for of, n in words.groupBy("class").agg(F.sum("n")).collect():
        inside[of] += n
    inside = np.log10(np.maximum(inside, 1))
    norm = np.log10(tokens + vocabulary + 1)

    def sequences(block: pa.Table, found: pa.Table) -> pa.Table:
        """The texts of one block, given the class and count of each of its words."""
        row = {name: block.column(name)[0] for name in block.column_names}
        at = found.column("at").to_numpy()
        known = np.empty(len(at), np.int64)
        known[at] = found.column("known").to_numpy()
        n, of = np.divmod(known, GUESSES)
        of = np.where(n > 0, of, guess[of])
        within = np.log10(np.maximum(n, 1)) - inside[of]
        of[0], n[0], within[0] = CLASSES, ends, 0
        sequence = _tokens(row["tokens"])
        lengths = row["lengths"].values.to_numpy()
        starts = np.cumsum(lengths) - lengths
        classes = of.astype(np.uint8)[sequence].tobytes()
        return pa.table({
            "doc_id": row["doc_ids"].values, "training": row["training"].values, "n_tokens": lengths,
            "n_known": np.add.reduceat((n > 0).astype(np.int64)[sequence], starts),
            "base_score": np.add.reduceat((np.log10(n + 1) - norm)[sequence], starts),
            "within": np.add.reduceat(within[sequence], starts),
            "classes": pa.array([classes[a:a + k] for a, k in zip(starts.tolist(), lengths.tolist())],
                                pa.binary())})

    # Count and class as one number; a word that isn't in the training texts has count 0 and its ending.
    known = F.coalesce(F.col("n") * GUESSES + F.col("class"), form)
    found = (blocks.select("block", F.posexplode("words").alias("at", "word")).join(words, "word", "left")
             .select(F.col("block").alias("of_block"), "at", known.alias("known")))
    coded = save(blocks.select("block", "tokens", "doc_ids", "training", "lengths").groupBy("block")
                 .cogroup(found.groupBy("of_block"))
                 .applyInArrow(sequences, "doc_id long, training boolean, n_tokens long, n_known long, "
                                          "base_score double, within double, classes binary"),
                 folder, "coded")

    def steps(column: pa.Array) -> np.ndarray:
        """Each class and the one before it as one number."""
        of = np.frombuffer(b"".join(column.to_pylist()), np.uint8).astype(np.int64)
        return np.concatenate([[CLASSES], of[:-1]])[:len(of)] * SIZE + of

    def bigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(SIZE * SIZE, np.int64)
        for batch in batches:
            total += np.bincount(steps(batch.column(0)), minlength=SIZE * SIZE)
        return total

    table = summed_vectors(coded.where("training").select("classes"), SIZE * SIZE,
                           bigrams).reshape(SIZE, SIZE)
    share = (table.sum(0) + 1) / (table.sum() + SIZE)
    transition = np.log10((table + SMOOTHING * share)
                          / (table.sum(1, keepdims=True) + SMOOTHING)).ravel()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lengths = batch.column("n_tokens").to_numpy()
                moves = np.add.reduceat(transition[steps(batch.column("classes"))],
                                        np.cumsum(lengths) - lengths)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], pa.array(batch.column("within").to_numpy() + moves)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return (coded.select("doc_id", "n_tokens", "n_known", "base_score", "within", "classes")
            .mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def class_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    out = held_out(F.col("doc_id"), 7)
    scored = class_model_scores(docs, ~out, work_dir(spark, "class-model"))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
