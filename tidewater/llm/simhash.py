"""Near-duplicate groups by SimHash fingerprints, searched with a generalised pigeonhole rule.

A fingerprint has 64 bits; bit i is set if it is set in over half of the hashes of a text's word
shingles.  To find all pairs that differ in at most d bits, the bits are cut into partitions, so
that correlated bits stay together.  Every fingerprint gets its own threshold for each partition
(-1: skip it).  If the thresholds of m partitions sum to d - m + 1, a fingerprint within d bits
is within the threshold of at least one partition.  The thresholds with the fewest expected
candidates are found by dynamic programming.  The fingerprint then probes each partition for the
values within its threshold, and the bits of the candidates are compared in full.

Groups of near copies crowd into few partition values, where comparing all pairs would grow with
the square of the group.  There the fingerprints are linked through their neighbours instead: two
fingerprints differ in at most d bits exactly if some value is within d/2 bits of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.texts import read_table, save, summed_vectors, utf8
from tidewater.session import work_dir

BITS = 64
#: Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of one UTF-8 text over shingles of ``width`` lower-cased words, repeats included.

    A text with fewer words has one shingle, all of its words; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    n = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at:at + BLOCK + width - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = [0, *(ends[:len(part) - width] + 1).tolist()]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts, ends[width - 1:].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(
            0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, width: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number; null counts as an empty text."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(x, width) for x in utf8(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    return compute(text)


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch.column(0).to_numpy() for batch in batches if batch.num_rows)


def correlated_bits(prints: DataFrame, partitions: int) -> list[np.ndarray]:
    """The 64 bit positions in ``partitions`` groups of about equal size, correlated bits together.

    The correlations are those over all fingerprints (the first column of ``prints``).
    """

    def together(batches):
        total = np.zeros(BITS * BITS + 1, np.int64)
        for values in _values(batches):
            bits = _bit_matrix(values).astype(np.float32)
            total[:-1] += (bits.T @ bits).astype(np.int64).ravel()
            total[-1] += len(values)
        return total

    sums = summed_vectors(prints, BITS * BITS + 1, together)
    share = sums[:-1].reshape(BITS, BITS) / max(sums[-1], 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    strength = np.abs((share - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    free, groups = set(range(BITS)), []
    for left in range(partitions, 0, -1):
        first = max(sorted(free), key=lambda b: strength[b, sorted(free)].max())
        group = [first]
        free.remove(first)
        while len(group) < (len(free) + len(group)) // left:
            nearest = max(sorted(free), key=lambda b: strength[b, group].mean())
            group.append(nearest)
            free.remove(nearest)
        groups.append(np.array(sorted(group)))
    return groups


def _gather(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The bits at ``positions`` of each value, packed into a small number."""
    out = np.zeros(len(values), np.int64)
    for i, position in enumerate(positions):
        out |= ((values >> np.int64(position)) & 1) << i
    return out


def _near(width: int, radius: int) -> np.ndarray:
    """All numbers of ``width`` bits with at most ``radius`` bits set, fewest first."""
    return np.array([sum(1 << b for b in chosen) for r in range(radius + 1)
                     for chosen in combinations(range(width), r)], np.uint64).view(np.int64)


def allocate(costs: np.ndarray) -> np.ndarray:
    """Thresholds per fingerprint and partition with the least total cost, by dynamic programming.

    ``costs[i, s]`` has the cost of threshold s - 1 in partition i for each fingerprint; s runs
    from 0 to d + 1, and a fingerprint's s sum to d + 1.
    """
    partitions, steps, n = costs.shape
    best = np.full((steps, n), np.inf)
    best[0] = 0
    picks = []
    for i in range(partitions):
        options = np.full((steps, steps, n), np.inf)
        for total in range(steps):
            for s in range(total + 1):
                options[total, s] = best[total - s] + costs[i, s]
        picks.append(options.argmin(1))
        best = options.min(1)
    left, out = np.full(n, steps - 1), np.zeros((partitions, n), np.int64)
    for i in reversed(range(partitions)):
        out[i] = picks[i][left, np.arange(n)]
        left = left - out[i]
    return out - 1


def _signatures(prints: DataFrame, groups: list[np.ndarray], distance: int) -> DataFrame:
    """Rows (part, value, print, home, probe): where a fingerprint lies and what it probes."""
    halves = [half for group in groups for half in np.array_split(group, 2)]
    starts = np.cumsum([0, *(1 << len(half) for half in halves)])

    def histogram(batches):
        total = np.zeros(starts[-1], np.int64)
        for values in _values(batches):
            for half, start in zip(halves, starts):
                total[start:start + (1 << len(half))] += np.bincount(
                    _gather(values, half), minlength=1 << len(half))
        return total

    counts = summed_vectors(prints, int(starts[-1]), histogram)
    n = max(1, counts[:starts[1]].sum())
    shares = []  # for each half: the share of fingerprints at each distance from a value
    for half, start in zip(halves, starts):
        own = counts[start:start + (1 << len(half))] / n
        values, near = np.arange(1 << len(half)), _near(len(half), distance)
        size = np.cumsum([0, *(comb(len(half), r) for r in range(distance + 1))])
        shares.append(np.array([own[values[:, None] ^ near[a:b]].sum(1)
                                for a, b in zip(size, size[1:])]))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _values(batches):
            costs = np.zeros((len(groups), distance + 2, len(values)))
            for i, group in enumerate(groups):
                one, two = (shares[k][:, _gather(values, halves[k])] for k in (2 * i, 2 * i + 1))
                for radius in range(distance + 1):
                    close = sum(one[a] * two[b] for a in range(radius + 1)
                                for b in range(radius + 1 - a))
                    probes = sum(comb(len(group), r) for r in range(radius + 1))
                    costs[i, radius + 1] = n * close + probes
            thresholds = allocate(costs)
            for i, group in enumerate(groups):
                own = _gather(values, group)
                found = [(own, values, True, thresholds[i] >= 0)]
                for flip in _near(len(group), max(0, thresholds[i].max()))[1:]:
                    far = thresholds[i] >= int(flip).bit_count()
                    found.append((own[far] ^ flip, values[far], False, np.ones(far.sum(), bool)))
                for part, who, home, probe in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(who), i, np.int32)), pa.array(part), pa.array(who),
                         pa.array(np.full(len(who), home)), pa.array(probe)],
                        ["part", "value", "print", "home", "probe"])

    return prints.mapInArrow(
        emit, "part int, value long, print long, home boolean, probe boolean")


def close_links(prints: DataFrame, folder: str, distance: int = 2, partitions: int = 3
                ) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``distance`` bits.

    ``prints`` has each fingerprint once.  Every link joins fingerprints within the distance;
    close fingerprints are linked directly or through others, so the links give the same
    connected components as all close pairs.
    """
    if distance % 2 or not 0 < distance:
        raise ValueError("the distance must be 2, 4, ...")
    groups = correlated_bits(prints, partitions)
    places = save(_signatures(prints, groups, distance), folder, "places")
    flips = _near(BITS, distance // 2).tolist()
    sizes = places.groupBy("part", "value").agg(
        F.count_if("home").alias("homes"), F.count_if("probe").alias("probes"))
    crowded = sizes.where(F.col("homes") * F.col("probes")
                          > len(flips) * (F.col("homes") + F.col("probes"))).select("part", "value")
    marked = places.join(crowded.withColumn("crowded", F.lit(True)), ["part", "value"], "left")
    sparse = marked.where("crowded is null")
    pairs = (sparse.where("probe").select("part", "value", F.col("print").alias("a"))
             .join(sparse.where("home").select("part", "value", F.col("print").alias("b")),
                   ["part", "value"])
             .where(F.col("a") != F.col("b"))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    near = (marked.where("crowded").select("print").distinct()
            .select("print", F.explode(F.array(*(
                F.col("print").bitwiseXOR(F.lit(x)) for x in flips))).alias("middle"))
            .groupBy("middle").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1")
            .select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
            .where("a != b"))
    return pairs.select("a", "b").union(near)


def near_duplicate_groups(docs: DataFrame, folder: str, width: int = 3, distance: int = 2
                          ) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``print``, ``root`` and ``component_id``.

    Documents whose fingerprints are linked, directly or through others, share a ``root`` (the
    smallest fingerprint) and a ``component_id`` (the smallest document id).  Null and empty
    texts have the fingerprint 0 and are linked like any other.  A group in which no document
    has an id has a null ``component_id``.  Repeated rows are kept.  Intermediate tables go below
    ``folder``.
    """
    marked = save(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                              fingerprints("text", width).alias("print")), folder, "prints")
    prints = save(marked.groupBy("print").agg(F.min("doc_id").alias("first")), folder, "distinct")
    roots = connected_components(
        close_links(prints.select("print"), folder, distance), folder)
    rooted = (prints.join(roots, prints["print"] == roots["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    members = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(members.select("print", "root", "component_id"), "print")


def one_per_group(docs: DataFrame, folder: str, width: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Where documents share that id, the text hash decides; repeated rows count as one.  Documents
    without an id stay only if their whole group has none.
    """
    key = F.xxhash64("text")
    groups = near_duplicate_groups(docs, folder, width, distance)
    kept = (groups.groupBy("root")
            .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key"))
                 .alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key")))
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"])
                      & (key == kept["kept_key"]), "left_semi")
    names = found.columns
    return found.withColumn("__key", key).dropDuplicates(["doc_id", "__key"]).select(*names)


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"),
                                   work_dir(spark, "simhash"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         "component_id")
