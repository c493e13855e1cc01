"""Word-piece token counts with a linear-time longest-match automaton.

A word is cut greedily into the longest vocabulary piece that fits, again and again.  The
automaton is a trie of the vocabulary.  Where a trie node has no edge for the next byte, the
node's failure link leads to the node for what is left after the pieces that are then certain,
and the node stores how many pieces those are.  So one pass over a word counts its pieces
without building them or stepping back.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import Memo, read_table, utf8

#: Stands before the first piece of a word in the vocabulary.
WORD_START = "▁"


def read_pieces(model_file: str) -> list[str]:
    """The text pieces of a SentencePiece vocabulary, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]


class LongestMatch:
    """Counts greedy longest-match pieces of words given as UTF-8."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece.encode():
                if byte not in self.edges[node]:
                    self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    is_piece.append(False)
                node = self.edges[node][byte]
            is_piece[node] = node > 0
        self.link, self.popped = [-1] * len(self.edges), [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.edges[parent].items():
                queue.append(node)
                if is_piece[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                rest, popped = self.link[parent], self.popped[parent]
                while rest >= 0 and byte not in self.edges[rest]:
                    popped += self.popped[rest]
                    rest = self.link[rest]
                if rest >= 0:
                    self.link[node], self.popped[node] = self.edges[rest][byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1 (a single unknown token) if no sequence of pieces covers it."""
        edges, link, popped = self.edges, self.link, self.popped
        node = total = 0
        for byte in WORD_START.encode() + word:
            while (following := edges[node].get(byte)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = following
        while node:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total


def token_count(text: Column | str, pieces: list[str]) -> Column:
    """Tokens of each text: the pieces of all its words, cut at white space.

    Null and empty texts have 0.  Case and punctuation are kept, as the vocabulary has both.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = Memo(LongestMatch(pieces).count)
        for texts in batches:
            totals = []
            for data in utf8(texts):
                totals.append(sum(map(memo.__getitem__, data.split())))
                memo.trim()
            yield pa.array(totals, pa.int64())

    return count(text)


def token_counts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; repeated rows and null ids are kept."""
    return docs.select("doc_id", token_count("text", pieces).alias("n_tokens"))


def token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents with the 32,000-piece vocabulary in ``tokenizers``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, folder, "documents"),
                        read_pieces(f"{tokenizers}/piece_bpe_32k.model"))
