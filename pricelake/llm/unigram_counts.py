"""Token counts of texts under a unigram model of pieces.

A text is cut into pre-tokens, and each of them into the sequence of vocabulary
pieces with the highest total log-probability; among equals, the one with fewer
pieces.  Piece probabilities follow from the vocabulary's ranks by Zipf's law.
The distinct pre-tokens of a task go into one trie of bytes.  A trie node keeps
the best score and the number of pieces for the prefix that it ends, so pre-tokens
that begin alike share that work, and the count at a pre-token's last node is its
answer.

A null or empty text has no tokens.  Vocabularies hold all single bytes, so every
text can be cut.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts
from pricelake.llm.byte_bpe import read_ranks

#: Trie nodes that a task keeps before it starts a new trie.
NODES = 1_500_000


def zipf_scores(tokens: list[bytes]) -> dict[bytes, float]:
    """Log-probability of each piece, falling with its rank by Zipf's law."""
    total = math.log(sum(1 / (rank + 1) for rank in range(len(tokens))))
    return {token: -math.log(rank + 1) - total for rank, token in enumerate(tokens)}


class PrefixTrie(dict):
    """Pre-tokens with their piece counts, computed on a trie of their bytes.

    Nodes are numbers: `child` finds a node by its parent and byte, `score` and
    `pieces` hold the best segmentation of the prefix that ends at a node.
    """

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.split = regex.compile(texts.PRE_TOKEN).findall
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.child: dict[int, int] = {}
        self.score, self.pieces = array("d", [0.0]), array("l", [0])

    def __missing__(self, piece: str) -> int:
        word, path, node = piece.encode(), [0], 0
        for end, byte in enumerate(word, 1):
            edge = node << 8 | byte
            if edge not in self.child:
                self.child[edge] = len(self.score)
                self.add_node(word, end, path)
            node = self.child[edge]
            path.append(node)
        self[piece] = self.pieces[node]
        return self.pieces[node]

    def add_node(self, word: bytes, end: int, path: list[int]) -> None:
        """Best score and piece count of word[:end] from those of its prefixes."""
        best, fewest = -math.inf, 0
        for start in range(max(0, end - self.longest), end):
            if (own := self.scores.get(word[start:end])) is not None:
                score, pieces = self.score[path[start]] + own, self.pieces[path[start]] + 1
                if score > best or score == best and pieces < fewest:
                    best, fewest = score, pieces
        self.score.append(best)
        self.pieces.append(fewest)

    def count(self, text: str) -> int:
        if len(self.score) > NODES:
            self.clear()
        return sum(map(self.__getitem__, self.split(text)))


def token_count(text: Column, ranks_path: str) -> Column:
    """Number of pieces of a text column, as long."""

    @F.arrow_udf("long")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(zipf_scores(read_ranks(ranks_path)))
        for column in batches:
            yield pa.array([trie.count(text) for some in texts.sliced(column) for text in some], pa.int64())

    return pieces(text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count and length in characters of every document."""
    docs = texts.documents(spark, root, "doc_id", "text")
    return docs.select(
        "doc_id",
        token_count(F.col("text"), texts.vocabulary_file()).alias("n_tokens"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
    )
