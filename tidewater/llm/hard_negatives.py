"""Hard negatives: rows of another label that score a little below an anchor's own positives.

Two codebooks, one for each half of the vectors, put every row into a cell, the pair of its nearest
centroids.  No row of a cell can score higher with an anchor than the anchor's products with both
centroids plus its length times the cell's radii.  A heap visits an anchor's cells from the highest such
bound to the lowest (a multi-sequence search) and stops once no unvisited cell can change the result, so
the result is exact.  Vectors without clusters have wide cells, and then most cells are visited.

Anchors are searched in blocks of bounded size.  Each block goes to every task; each task searches its own
rows, and only the best few rows for each anchor and task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import save

#: Rows that the codebooks are fitted to, at most.
SAMPLE_ROWS = 10_000
#: Centroids for each half of the vectors.
CENTROIDS = 16
#: Anchors that are searched at once, on average.
BLOCK_ANCHORS = 10_000
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def codebook(points: np.ndarray, centroids: int = CENTROIDS, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means, started from rows at even distances."""
    centres = points[np.linspace(0, len(points) - 1, min(centroids, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def by_sum(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Every pair of places in two descending sequences, from the largest sum of values to the least."""
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        total, i, j = heappop(heap)
        yield -total, i, j
        if j + 1 < len(second):
            heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class Cells:
    """The rows of one batch, by cell."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        self.halves, code = [], 0
        at = vectors.shape[1] // 2
        for part, book in zip((slice(None, at), slice(at, None)), books):
            points = vectors[:, part]
            nearest = _nearest(points, book)
            used, place = np.unique(nearest, return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, place, np.linalg.norm(points - book[nearest], axis=1))
            self.halves.append((part, book[used], radius))
            code = code * len(used) + place
        self.order = np.argsort(code, kind="stable")
        self.starts = np.searchsorted(
            code[self.order], np.arange(np.prod([len(r) for *_, r in self.halves]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Rows in growing portions, each with a score that none of its rows and of those after it exceeds."""
        bounds = []
        for part, centres, radius in self.halves:
            bound = centres @ anchor[part] + np.linalg.norm(anchor[part]) * radius
            order = np.argsort(-bound)
            bounds.append((order, bound[order]))
        (firsts, first), (seconds, second) = bounds
        portion, size, most, least = [], 0, None, 512
        for bound, i, j in by_sum(first, second):
            cell = firsts[i] * len(seconds) + seconds[j]
            rows = self.order[self.starts[cell]:self.starts[cell + 1]]
            if len(rows):
                most = bound if most is None else most
                portion.append(rows)
                size += len(rows)
                if size >= least:
                    yield most + 1, np.concatenate(portion)  # 1 is far more than rounding can take away
                    portion, size, most, least = [], 0, None, 2 * least
        if portion:
            yield most + 1, np.concatenate(portion)


@dataclass
class Best:
    """The first ``most`` rows that score from ``low`` to ``high``: higher scores first, then smaller ids."""

    most: int
    low: float = -np.inf
    high: float = np.inf
    positive: tuple[int, int] = (0, 0)
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self) -> float:
        """The lowest score that could still enter."""
        if self.low > self.high:
            return np.inf
        return self.scores[-1] if len(self.ids) == self.most else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.least()) & (scores <= self.high)
        if fit.any():
            scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit])
            first = np.lexsort((ids, -scores))[:self.most]
            self.scores, self.ids = scores[first], ids[first]


@dataclass
class Anchors:
    """A block of anchors, with what is wanted for each."""

    ids: list[int]
    labels: list[int]
    vectors: np.ndarray
    wanted: list[list[Best]]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _search(rows: DataFrame, anchors: Anchors, same_label: bool, books: list[np.ndarray]) -> DataFrame:
    """The wanted rows of each anchor among the rows with its label, or among those with another."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = (batch.column(k).to_numpy() for k in (0, 1))
            vectors = _matrix(batch.column(2), anchors.vectors.dtype)
            cells = Cells(vectors.astype(np.float64), books)
            for own, label, anchor, wanted in zip(
                    anchors.ids, anchors.labels, anchors.vectors, anchors.wanted):
                for bound, places in cells.visit(anchor.astype(np.float64)):
                    if bound < min((w.least() for w in wanted), default=np.inf):
                        break
                    places = places[((labels[places] == label) == same_label) & (ids[places] != own)]
                    scores = vectors[places] @ anchor
                    for w in wanted:
                        w.add(scores, ids[places])
        found = [(own, *w.positive, int(i), int(s))
                 for own, wanted in zip(anchors.ids, anchors.wanted)
                 for w in wanted for i, s in zip(w.ids, w.scores)]
        for at in range(0, len(found), 50_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*found[at:at + 50_000])],
                ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    most = max((w.most for wanted in anchors.wanted for w in wanted), default=1)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return (rows.mapInArrow(find, FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the vector in whole numbers, of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
            .select(F.col("vec_id").cast("long"), F.struct(
                F.col("label").cast("long").alias("label"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
                .alias("row")))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, folder: str, positives: int = 5,
                   negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  Components are
    multiplied by ``scale`` and rounded down; a score is the whole-numbered inner product with the anchor,
    which must fit a long.  An anchor's positives are the ``positives`` best other rows of its label.  Its
    negatives for a positive are the ``negatives`` best rows of other labels that score at most as high as
    the positive and at least ``least_percent`` percent of that.  Equal scores go by the smaller id.

    Rows with a null id, label, vector or component, or an infinite or undefined component, take no part.
    An id that occurs several times counts once, with the smallest label and then vector.  Shorter vectors
    count as padded with zeros.  An anchor without positives or negatives, and an empty table, give no rows.
    ``folder``, shared by all executors, takes the rows and the result of each block.
    """
    rows = save(whole_vectors(vectors, scale), folder, "vectors")
    size, top, anchors = rows.agg(
        F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: F.greatest(a, F.abs(x)))),
        F.count_if(is_anchor)).first()
    size = max(size or 0, 2)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))
    # Doubles hold all whole numbers up to 2 ** 53 and are multiplied faster than longs.
    kind = np.float64 if size * (top or 0) ** 2 < 2 ** 53 else np.int64
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    books = [codebook(half) for half in np.split(
        _matrix(sample.column(0).combine_chunks(), np.float64), [size // 2], axis=1)] if len(sample) else []
    blocks = -(-anchors // BLOCK_ANCHORS)
    for block in range(blocks):
        part = rows.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
        ids, labels = (part.column(k).to_pylist() for k in (0, 1))
        matrix = _matrix(part.column(2).combine_chunks(), kind) if ids else np.zeros((0, size), kind)
        near = _search(rows, Anchors(ids, labels, matrix, [[Best(positives)] for _ in ids]), True, books)
        wanted = {i: [] for i in ids}
        for row in near.toArrow().to_pylist():
            score = row["score"]
            wanted[row["anchor_id"]].append(Best(
                negatives, -(-least_percent * score // 100), score, (row["found_id"], score)))
        hard = _search(rows, Anchors(ids, labels, matrix, list(wanted.values())), False, books)
        save(hard.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score")), folder, f"found/block={block}")
    if not blocks:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return rows.sparkSession.read.parquet(f"{folder}/found").drop("block")
