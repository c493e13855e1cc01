"""Samples segmentations of text into SentencePiece pieces, and decodes them without loss.

All ways to cut a word into vocabulary pieces form a lattice.  Filtering forwards sums the
probability of all ways to reach each position.  Sampling backwards from the word's end then
draws each piece in proportion to its share of that sum, which draws whole segmentations with
their exact probabilities.  The random numbers come from a hash of the row's key and the place in
the text, so a row gets the same pieces in every run, wherever it is processed.

Each task filters the different words of a few megabytes of text together, and samples all of
their occurrences together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import read_table

#: Bytes of text segmented at a time; a longer text is taken alone.
BLOCK = 1 << 20
#: Log probability of a single-byte piece.  It is so low that bytes serve only where nothing else does.
BYTE = -60.0
SPACE = ord(" ")
#: Bytes of the UTF-8 character that a byte begins; 0 for bytes that begin none.
_CHARACTER_BYTES = np.array([1] * 128 + [0] * 64 + [2] * 32 + [3] * 16 + [4] * 8 + [0] * 8)


@dataclass
class Vocabulary:
    """Pieces as bytes with their log probabilities, and a trie over them.

    The trie's edges are sorted by ``256 * node + byte``.
    """

    pieces: list[bytes]
    scores: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    piece_at: np.ndarray
    byte_piece: np.ndarray
    starts: np.ndarray

    def follow(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The edge from each node by each byte, or -1."""
        if not nodes.any():
            return self.starts[data]
        keys = nodes << 8 | data
        edge = np.searchsorted(self.edges, keys)
        edge[edge == len(self.edges)] = 0
        edge[self.edges[edge] != keys] = -1
        return edge


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.

    Such a file may give the order of its pieces instead of probabilities (scores 0, -1, -2, ...).
    Pieces then get probabilities by Zipf's law, in proportion to 1 / (order + 2).  Pieces with a
    space after their first character are left out, as words are segmented one by one.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids])
    if scores.min() < -1000:
        scores = -np.log(2 - scores)
        scores -= np.log(np.exp(scores).sum())
    pieces, byte_piece = [], np.full(256, -1)
    children: list[dict[int, int]] = [{}]
    piece_at = [-1]
    for i in ids:
        text = model.id_to_piece(i)
        if model.is_byte(i):
            byte_piece[int(text[3:5], 16)] = i
            pieces.append(bytes([int(text[3:5], 16)]))
            continue
        pieces.append(text.replace("▁", " ").encode())
        if model.is_control(i) or model.is_unknown(i) or b" " in pieces[-1][1:]:
            continue
        node = 0
        for byte in pieces[-1]:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                piece_at.append(-1)
            node = children[node][byte]
        piece_at[node] = i
    if byte_piece.min() < 0:
        raise ValueError("the vocabulary has no piece for some bytes, so it can't hold every text")
    edges = sorted((node << 8 | byte, to) for node, own in enumerate(children)
                   for byte, to in own.items())
    starts = np.full(256, -1)
    starts[[key for key, _ in edges if key < 256]] = np.arange(len(children[0]))
    return Vocabulary(pieces, scores, *np.array(edges, np.int32).T.copy(),
                      np.array(piece_at, np.int32), byte_piece.astype(np.int32), starts)


@dataclass
class Lattice:
    """For every place in every word, the pieces that can end there.

    Those of place i begin at ``begins[i]``, with the running sum of their probabilities, which
    ends at 1, the piece, and the place before it.  ``last`` is the last place of each word.
    """

    begins: np.ndarray
    running: np.ndarray
    pieces: np.ndarray
    before: np.ndarray
    last: np.ndarray


def build_lattice(words: list[bytes], vocabulary: Vocabulary) -> Lattice:
    """Forward filtering of all ``words`` (each with a space before it), longest words first."""
    n = len(words)
    data = np.frombuffer(b" " + b" ".join(words) + b"\0", np.uint8).astype(np.int32)
    starts = np.flatnonzero(data == SPACE)
    sizes = np.diff(np.append(starts, len(data) - 1))
    word = np.repeat(np.arange(n, dtype=np.int32), sizes)
    within = np.arange(len(data) - 1, dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)
    # Places are numbered by how far they are into their words, so filtering goes in their order.
    alive = n - np.searchsorted(sizes[::-1], np.arange(sizes[0] + 1))
    first = np.concatenate([[0], np.cumsum(alive)]).astype(np.int32)

    at, node, step, found = np.arange(len(data) - 1, dtype=np.int32), np.zeros(len(data) - 1, np.int32), 0, []
    # A character without a piece of its own is spelt in bytes.
    spelt = np.ones(len(data), bool)
    size = _CHARACTER_BYTES[data]
    while len(at):
        edge = vocabulary.follow(node, data[at + step])
        fits = edge >= 0
        at, node, step = at[fits], vocabulary.targets[edge[fits]], step + 1
        piece = vocabulary.piece_at[node]
        ends = np.flatnonzero(piece >= 0)
        begin, piece = at[ends], piece[ends]
        found.append((begin, step, piece, vocabulary.scores[piece]))
        if step <= 4:
            whole = begin[size[begin] == step]
            for i in range(step):
                spelt[whole + i] = False
    at = np.flatnonzero(spelt[:-1]).astype(np.int32)
    found.append((at, 1, vocabulary.byte_piece[data[at]], np.full(len(at), BYTE)))
    at, pieces, scores = (np.concatenate([f[i] for f in found]) for i in (0, 2, 3))
    length = np.repeat(np.array([f[1] for f in found], np.int32), [len(f[0]) for f in found])
    before = first[within[at]] + word[at]
    after = first[within[at] + length] + word[at]
    order = np.argsort(after, kind="stable")
    before, after, pieces, scores = before[order], after[order], pieces[order], scores[order]

    # The pieces that end at one place stand together; no piece ends inside most characters.
    starts_group = np.diff(after, prepend=-1) > 0
    groups, group = np.flatnonzero(starts_group), np.cumsum(starts_group) - 1
    reach, share = np.zeros(first[-1]), np.empty(len(after))
    bounds = np.searchsorted(after, first)
    for low, high in zip(bounds[1:-1], bounds[2:]):
        if low == high:
            continue
        own = group[low:high] - group[low]
        begin = groups[group[low]:group[high - 1] + 1]
        paths = reach[before[low:high]] + scores[low:high]
        top = np.maximum.reduceat(paths, begin - low)
        paths = np.exp(paths - top[own])
        total = np.add.reduceat(paths, begin - low)
        reach[after[begin]] = top + np.log(total)
        share[low:high] = paths / total[own]
    running = np.cumsum(share)
    stops = np.append(groups, len(after))[1:]
    running -= np.repeat(np.concatenate([[0], running])[groups], stops - groups)
    running[stops - 1] = 1
    begins = np.zeros(first[-1], np.int64)
    begins[after[groups]] = groups
    return Lattice(begins, running, pieces, before, first[sizes] + np.arange(n))


def _random(seeds: np.ndarray) -> np.ndarray:
    """Numbers from 0 to below 1, each a hash of its seed."""
    x = (seeds ^ (seeds >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(33)) * 2.0 ** -31


def sample(texts: list[bytes], keys: np.ndarray, vocabulary: Vocabulary
           ) -> tuple[np.ndarray, np.ndarray]:
    """Sampled pieces of all texts, one after the other, and where each text's pieces end."""
    number: dict[bytes, int] = {}
    codes, counts = [], []
    for text in texts:
        own = [number.setdefault(word, len(number)) for word in text.split(b" ")]
        codes.append(np.array(own, np.int64))
        counts.append(len(own))
    words = list(number)
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    lattice = build_lattice([words[i] for i in order], vocabulary)
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    place = lattice.last[rank[np.concatenate(codes)]]
    nth = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
    seeds = np.repeat(keys.astype(np.uint64), counts) + nth.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15)
    active, drawn = np.arange(len(place)), []
    while len(active):
        chosen, draw = lattice.begins[place], _random(seeds)
        beyond = np.flatnonzero(lattice.running[chosen] <= draw)
        while len(beyond):
            chosen[beyond] += 1
            beyond = beyond[lattice.running[chosen[beyond]] <= draw[beyond]]
        drawn.append((active, lattice.pieces[chosen]))
        place = lattice.before[chosen]
        more = place >= len(words)
        active, place, seeds = active[more], place[more], seeds[more] + np.uint64(0xD1B54A32D192ED03)
    n_pieces = np.zeros(sum(counts), np.int64)
    for who, _ in drawn:
        n_pieces[who] += 1
    ends = np.cumsum(n_pieces)
    out = np.empty(ends[-1], np.int32)
    for step, (who, pieces) in enumerate(drawn):
        out[ends[who] - 1 - step] = pieces
    return out, ends[np.cumsum(counts) - 1]


def decode(pieces: list[int], vocabulary: Vocabulary) -> bytes:
    """The text of which ``pieces`` are a segmentation (they begin with an added space)."""
    return b"".join(map(vocabulary.pieces.__getitem__, pieces))[1:]


def _blocks(texts: list[bytes]) -> Iterator[slice]:
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > BLOCK:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text)
    if texts:
        yield slice(begin, len(texts))


def encode_sampled(text: Column | str, key: Column | str, vocabulary: Vocabulary) -> Column:
    """A struct of ``piece_ids`` (a sampled segmentation of each whole text) and ``lossless``.

    ``key`` (a number) seeds the row's random numbers; rows with equal keys and texts get equal
    pieces.  ``lossless`` tells whether decoding the pieces gave back the text.  Any text can be
    encoded, as what the vocabulary lacks is spelt in bytes.  An empty text has one piece, the
    added space.  A null text gives null.
    """
    kind = pa.struct([("piece_ids", pa.list_(pa.int32())), ("lossless", pa.bool_())])

    @F.arrow_udf("struct<piece_ids: array<int>, lossless: boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        data = texts.fill_null("").cast(pa.binary()).to_pylist()
        seeds = keys.fill_null(0).to_numpy(zero_copy_only=False)
        pieces, ends, same = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
        for block in _blocks(data):
            found, stops = sample(data[block], seeds[block], vocabulary)
            begin, ids = 0, found.tolist()
            for original, stop in zip(data[block], stops.tolist()):
                same.append(decode(ids[begin:stop], vocabulary) == original)
                begin = stop
            ends.append(stops + ends[-1][-1])
            pieces.append(found)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()),
                                         pa.array(np.concatenate(pieces)))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], fields=list(kind),
                                          mask=texts.is_null())

    return encode(text, key)


def sampled_pieces(docs: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` of every document."""
    key = F.xxhash64(F.lit(seed), "doc_id")
    found = docs.select("doc_id", encode_sampled("text", key, vocabulary).alias("found"))
    return found.select("doc_id", "found.piece_ids", F.size("found.piece_ids").alias("n_pieces"),
                        "found.lossless")


def piece_sampling_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Sampled pieces of all documents with the 32,000-piece vocabulary in ``tokenizers``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return sampled_pieces(read_table(spark, folder, "documents"),
                          read_vocabulary(f"{tokenizers}/piece_bpe_32k.model"))
