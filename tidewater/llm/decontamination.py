"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

Benchmark items are short and documents may be very long, so the two share few of the
document's shingles and one MinHash signature length can't serve all sizes.  Documents are
therefore partitioned by their number of shingles, in powers of two.  A document's signature has
one bin for each range of hash values, holding the range's smallest hash, and each size
partition has so many bins that items contained in its documents are missed with a probability
below ``MISS``.  Items that share a bin with a document are candidates; their shingles are then
looked up in the document's exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import read_table, save, utf8
from tidewater.session import work_dir

#: Largest probability that the search overlooks a contained item.
MISS = 1e-6
#: Characters of benchmark text searched for by one job over the documents.
PASS_CHARACTERS = 32_000_000
#: Bytes of document text hashed at a time; a longer text is hashed alone.
BLOCK = 1 << 20

#: Letters and digits in lower case; other ASCII characters separate words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
             for b in range(256))
_LETTER = np.array([0 if b == 32 else b for b in FOLD], np.uint64)
_ODD = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def shingle_hashes(texts: list[bytes], width: int) -> list[np.ndarray]:
    """64-bit hashes of each text's word shingles (all its words as one, if there are fewer)."""
    data = b" ".join(texts) + b" "
    codes = _LETTER[np.frombuffer(data, np.uint8)]
    inside = codes > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    codes *= _powers(_ODD, len(codes))
    words = _mix(np.add.reduceat(codes, starts)
                 * _powers(pow(_ODD, -1, 1 << 64), len(codes))[starts])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    multipliers = _powers(_ODD, width + 1)[1:]
    shingles = _mix(sum(padded[i:i + len(words)] * multipliers[i] for i in range(width)))
    ends = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts]))
    out, begin = [], 0
    for end in ends.tolist():
        if 0 < end - begin < width:
            out.append(_mix((words[begin:end] * multipliers[:end - begin]).sum(keepdims=True)))
        else:
            out.append(shingles[begin:max(begin, end - width + 1)])
        begin = end
    return out


def exact_shingles(text: bytes, width: int) -> set[bytes]:
    words = text.translate(FOLD).split()
    return {b" ".join(words[i:i + width]) for i in range(max(len(words) - width, 0) + 1)} - {b""}


def _smallest_per_bin(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Of each range of hash values (by their first ``bits`` bits), the smallest."""
    ordered = np.sort(hashes)
    bins = ordered >> np.uint64(64 - bits)
    return ordered[np.concatenate([[True], bins[1:] != bins[:-1]])]


class ItemIndex:
    """Signatures of benchmark items for every size partition of the documents."""

    def __init__(self, items: list[tuple[int, bytes]], width: int, containment: float):
        self.width, self.containment = width, containment
        self.items = [(key, shingles) for key, text in items
                      if (shingles := exact_shingles(text, width))]
        self.hashes = shingle_hashes([text for _, text in items if exact_shingles(text, width)],
                                     width)
        fewest = min((ceil(containment * len(s)) for _, s in self.items), default=1)
        # A shingle is its bin's smallest with probability exp(-load) at least.
        load = -log(1 - MISS ** (1 / fewest))
        self.extra_bits = max(0, ceil(-log2(load)))
        self.by_bits: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def signatures(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The items' bin entries, sorted, and the item of each."""
        if bits not in self.by_bits:
            own = [_smallest_per_bin(h, bits) for h in self.hashes]
            entries = np.concatenate(own)
            item = np.repeat(np.arange(len(own)), [len(x) for x in own])
            order = np.argsort(entries, kind="stable")
            self.by_bits[bits] = entries[order], item[order]
        return self.by_bits[bits]

    def search(self, text: bytes, hashes: np.ndarray) -> list[tuple[int, float]]:
        if not len(hashes) or not self.items:
            return []
        bits = min(63, max(1, len(hashes).bit_length() + self.extra_bits))
        entries, item = self.signatures(bits)
        own = _smallest_per_bin(hashes, bits)
        first, last = (np.searchsorted(entries, own, side) for side in ("left", "right"))
        shared = np.flatnonzero(last > first)
        if not len(shared):
            return []
        candidates = sorted({int(i) for k in shared for i in item[first[k]:last[k]]})
        there, found = exact_shingles(text, self.width), []
        for i in candidates:
            key, shingles = self.items[i]
            share = len(shingles & there) / len(shingles)
            if share >= self.containment:
                found.append((key, share))
        return found


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _search(text: Column | str, items: list[tuple[int, bytes]], width: int, containment: float
            ) -> Column:
    @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items, width, containment)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        for texts in batches:
            found = []
            for block in _blocks(utf8(texts)):
                for data, hashes in zip(block, shingle_hashes(block, width)):
                    found.append([{"item_id": key, "containment": share}
                                  for key, share in index.search(data, hashes)])
            yield pa.array(found, kind)

    return search(text)


def _parts(benchmark: DataFrame) -> Iterator[tuple[list[tuple[int, bytes]], bool]]:
    """The benchmark's items in parts of about ``PASS_CHARACTERS``, each with whether more follow."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield [(r.item_id, r.text.encode()) for r in rows], part < parts - 1


def _store(found: DataFrame) -> DataFrame:
    return save(found, work_dir(found.sparkSession, "decontamination"), "part")


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, containment: float = 0.8
                 ) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment``: one row for each item found in a document.

    An item is contained if the text has at least the share ``containment`` of its different
    shingles of ``width`` words, wherever they stand.  Words are runs of letters and digits, with
    A-Z in lower case.  A text or item with fewer words has one shingle, all of them.  Null and
    empty texts contain nothing, and null and empty items are nowhere contained.  Repeated documents
    have a row each; repeated items count once.

    Each part of the benchmark is searched for by a job of its own, and what it finds is stored
    before the next part is read.  So the driver and each task hold one part, however large the
    benchmark is.
    """
    found = []
    for items, more in _parts(benchmark):
        hits = docs.select("doc_id", F.explode(_search("text", items, width, containment)).alias("hit")).select(
            "doc_id", "hit.item_id", "hit.containment")
        found.append(_store(hits) if more else hits)
    return reduce(DataFrame.unionAll, found)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = 5,
                            containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with their columns.

    Items are found as by ``contaminated``, also part by part: each part searches what is left.
    """
    for items, more in _parts(benchmark):
        docs = docs.where(F.size(_search("text", items, width, containment)) == 0)
        docs = _store(docs) if more else docs
    return docs


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents: 5-word shingles, 80% of an item's contained."""
    return contaminated(read_table(spark, folder, "documents"),
                        read_table(spark, folder, "benchmark"))
