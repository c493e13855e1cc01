"""Writes token ids in training order: fixed-size records that are read from first to last.

Documents become one stream of token ids, an end token after each, cut into sequences of equal
length.  A keyed Feistel permutation gives every sequence its slot in the training order: it
shuffles all numbers below a power of four, and is applied again while the result is not below
the number of sequences.  So the order needs no table, and every slot is filled once.  Each range
of slots is one binary file in which slot i stands at a fixed place, so a reader can begin, stop
and resume anywhere.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import read_table, save
from tidewater.session import work_dir

#: How byte-level BPE vocabularies of this kind cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN = np.dtype("<u2")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary of base64 tokens with their ids, one a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokenizer:
    """Encodes texts to packed token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.end = len(ranks)
        if self.end >= 1 << 16:
            raise ValueError("token ids must fit two bytes")
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})

    def document(self, text: str | None) -> bytes:
        """The tokens of a text and the end token; a null or empty text has only that."""
        tokens = array("H", self.encoding.encode_ordinary(text or ""))
        tokens.append(self.end)
        return tokens.tobytes()


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed one-to-one mapping of the numbers below ``n`` onto themselves."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for turn in range(6):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03)
                                       % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << shift | right

    out = once(np.asarray(numbers, np.uint64))
    while len(outside := np.flatnonzero(out >= n)):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def write_training_order(docs: DataFrame, ranks: dict[bytes, int], folder: str, length: int = 2048,
                         shard_sequences: int = 8192, key: int = 1) -> DataFrame:
    """Writes ``docs`` below ``folder`` and returns where each document's tokens went.

    ``folder/shard-00000.bin`` and so on hold ``shard_sequences`` sequences of ``length`` two-byte
    ids each; the last is shorter.  A task's last sequence is filled up with end tokens.

    Texts are encoded once, into sequences numbered within their task and stored in
    ``folder/encoded``.  How many each task made then gives every sequence its number, and so its
    slot.  The driver gets one count for each task.

    The result has one row for each part of a document in a sequence: ``doc_id``, ``slot``,
    ``shard``, ``start`` (in the sequence) and ``n_tokens``.  Repeated rows are kept.
    """
    stride = length * TOKEN.itemsize
    spans_type = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int32()),
                                     ("n_tokens", pa.int32())]))
    spans_sql = "spans array<struct<doc_id: bigint, start: int, n_tokens: int>>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        tokenizer, data, spans, done = Tokenizer(ranks), bytearray(), [], 0

        def sequences(n: int) -> pa.RecordBatch:
            """The next ``n`` sequences, cut from the front of ``data``."""
            nonlocal done, spans
            own: list[list[dict]] = [[] for _ in range(n)]
            kept = []
            for doc_id, begin, end in spans:
                for i in range(begin // stride, min(n, -(-end // stride))):
                    low, high = max(begin, i * stride), min(end, (i + 1) * stride)
                    own[i].append({"doc_id": doc_id, "start": (low - i * stride) // TOKEN.itemsize,
                                   "n_tokens": (high - low) // TOKEN.itemsize})
                if end > n * stride:
                    kept.append((doc_id, max(begin - n * stride, 0), end - n * stride))
            cut = [bytes(data[i * stride:(i + 1) * stride]) for i in range(n)]
            numbers = np.arange(done, done + n)
            del data[:n * stride]
            spans, done = kept, done + n
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, task), pa.int32()), pa.array(numbers, pa.int64()),
                 pa.array(cut, pa.binary()), pa.array(own, spans_type)],
                ["task", "number", "tokens", "spans"])

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = tokenizer.document(text)
                spans.append((doc_id, len(data), len(data) + len(tokens)))
                data += tokens
                if len(data) > 256 * stride:
                    yield sequences(len(data) // stride)
        if data:
            fill = -len(data) % stride
            data += np.full(fill // TOKEN.itemsize, tokenizer.end, TOKEN).tobytes()
            yield sequences(len(data) // stride)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins = np.array([first[task] for task in batch.column(0).to_pylist()], np.int64)
            slots = permute(begins + batch.column(1).to_numpy(), total, key)
            packed = [pa.compress(tokens, "zstd", asbytes=True) for tokens in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots // shard_sequences, pa.int32()), pa.array(slots, pa.int64()),
                 pa.array(packed, pa.binary()), batch.column(3)], ["shard", "slot", "tokens", "spans"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        out = name = None
        for batch in batches:
            if batch.num_rows and out is None:
                name = f"{path}/shard-{batch.column(0)[0].as_py():05d}.bin"
                attempt = f"{name}.{uuid.uuid4().hex}"
                out = store.open_output_stream(attempt)
            for tokens in batch.column(2).to_pylist():
                out.write(pa.decompress(tokens, stride, "zstd"))
            yield batch.select(["shard", "slot", "spans"])
        if out is not None:
            out.close()
            store.move(attempt, name)

    encoded = save(docs.select("doc_id", "text").mapInArrow(
        encode, f"task int, number long, tokens binary, {spans_sql}"), folder, "encoded", compression="zstd")
    first, total = {}, 0
    for task, n in sorted(encoded.groupBy("task").count().collect()):
        first[task] = total
        total += n
    placed = encoded.mapInArrow(place, f"shard int, slot long, tokens binary, {spans_sql}")
    ordered = (placed.repartitionById(max(1, -(-total // shard_sequences)), F.col("shard"))
               .sortWithinPartitions("slot"))
    written = save(ordered.mapInArrow(write, f"shard int, slot long, {spans_sql}"), folder, "index")
    return written.select("slot", "shard", F.explode("spans").alias("span")).select(
        "span.doc_id", "slot", "shard", "span.start", "span.n_tokens")


def read_training_order(folder: str, slot: int, n: int, length: int = 2048,
                        shard_sequences: int = 8192) -> Iterator[np.ndarray]:
    """The token ids of ``n`` sequences from ``slot`` on (fewer at the end)."""
    store, path = FileSystem.from_uri(folder)
    stride = length * TOKEN.itemsize
    while n:
        shard, row = divmod(slot, shard_sequences)
        try:
            data = store.open_input_file(f"{path}/shard-{shard:05d}.bin")
        except FileNotFoundError:
            return
        with data:
            data.seek(row * stride)
            while n and row < shard_sequences and (record := data.read(stride)):
                yield np.frombuffer(record, TOKEN)
                row, slot, n = row + 1, slot + 1, n - 1
            if row < shard_sequences:
                return


def training_order_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents in training order to a new folder; returns where their tokens stand."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return write_training_order(read_table(spark, folder, "documents"),
                                read_ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken"),
                                work_dir(spark, "training-order"))
