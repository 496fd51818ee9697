"""Rank all documents for each of a set of text items by the terms that they share.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as lower
case.  A document's score sums weight * saturated frequency over an item's terms, repeats
included; long documents saturate later.  Scores are exact integers.

1. One pass over the documents keeps each one's length and the frequencies of the items' terms.
2. From these come the counts of the whole corpus and the weight of each term.
3. Each task searches its documents by two trees.  A node of the items' tree holds for each
   term the largest number of occurrences in an item below, and a node of the documents' tree
   the largest score of the term in a document below.  Their product bounds the score of every
   pair below.  If it is less than the weakest place that is still held by an item below, the
   whole pair of nodes is left out, and otherwise one of the two is split.
4. The best of all tasks are ranked.

Items are searched in blocks of about BLOCK characters, each with its own passes over the
documents; only one block is in the driver's memory.  Rows with one item id count as one
item, by the smallest of their texts.  Null texts have no terms and no results.  Documents
without an id take part, after others with the same score; repeated documents each have a place.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm import texts
from pricelake.workspace import stage

#: Places in each item's ranking.
PLACES = 20
#: Characters of the items that are searched together.
BLOCK = 1 << 22
#: Rows below which nodes of the trees aren't split, and numbers in a matrix of documents and terms.
LEAF, CELLS = 8, 1 << 22
#: Stands for a missing document id: the last in order.
NO_ID = (1 << 63) - 1

_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def frequencies(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term its length `n` in terms, and those of `numbers` with their frequencies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                if found := terms(text.as_py() or b""):
                    known = Counter(map(numbers.get, found))
                    known.pop(None, None)
                    rows.append((NO_ID if doc_id is None else doc_id, len(found), list(known), list(known.values())))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


@dataclass
class Node:
    """Rows `first` to `last` of a tree; `most` has the largest value below of each of its `columns`."""

    first: int
    last: int
    columns: np.ndarray | None
    most: np.ndarray
    values: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def document_tree(scores: np.ndarray, first: int, last: int) -> Node:
    """Halves the rows of a matrix of documents and terms down to leaves."""
    if last - first <= LEAF:
        return Node(first, last, None, scores[first:last].max(axis=0), scores[first:last])
    middle = (first + last) // 2
    children = [document_tree(scores, first, middle), document_tree(scores, middle, last)]
    return Node(first, last, None, np.maximum(children[0].most, children[1].most), children=children)


def item_tree(items: list[Counter], kind: type, first: int, last: int) -> Node:
    """Halves the items down to leaves; each node has only the terms that occur below it."""
    columns = np.array(sorted(set().union(*items[first:last])), np.int64)
    if last - first <= LEAF:
        values = np.array([[item[term] for term in columns.tolist()] for item in items[first:last]], kind)
        return Node(first, last, columns, values.max(axis=0), values)
    middle = (first + last) // 2
    children = [item_tree(items, kind, first, middle), item_tree(items, kind, middle, last)]
    most = np.zeros(len(columns), kind)
    for child in children:
        at = np.searchsorted(columns, child.columns)
        most[at] = np.maximum(most[at], child.most)
    return Node(first, last, columns, most, children=children)


class Search:
    """The best documents of each item so far."""

    def __init__(self, items: list[Counter], weights: np.ndarray, corpus: tuple[int, int]):
        self.weights, self.corpus = weights, corpus
        # Doubles hold integers exactly up to 2**53, and multiply much faster.
        most = max(sum(item.values()) for item in items) * max(int(weights.max()), 1) * 1_000_000
        self.kind = np.float64 if most < 1 << 53 else np.int64
        # Items with the same frequent terms lie side by side, so that their bounds are close.
        self.order = sorted(range(len(items)), key=lambda i: sorted(items[i], key=lambda term: (weights[term], term)))
        self.root = item_tree([items[i] for i in self.order], self.kind, 0, len(items))
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]
        self.weakest = np.ones(len(items), self.kind)

    def scores(self, sizes: list[int], owner: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Matrix of documents and terms with the score of each occurring term."""
        number, total = self.corpus
        length = np.array([12 * (75 + 25 * n * number // total) for n in sizes], np.int64)
        out = np.zeros((len(sizes), len(self.weights)), self.kind)
        out[owner, term] = self.weights[term] * (1_000_000_000 * times // (1000 * times + length[owner]))
        return out

    def add(self, ids: list[int], scores: np.ndarray) -> None:
        tree = document_tree(scores, 0, len(ids))
        open_pairs = [(self.root, tree)]
        while open_pairs:
            items, docs = open_pairs.pop()
            if items.most @ docs.most[items.columns] < self.weakest[items.first : items.last].min():
                continue
            if items.children and (not docs.children or items.last - items.first >= docs.last - docs.first):
                open_pairs += [(child, docs) for child in items.children]
            elif docs.children:
                open_pairs += [(items, child) for child in docs.children]
            else:
                self.rank(items, ids[docs.first : docs.last], items.values @ docs.values[:, items.columns].T)

    def rank(self, items: Node, ids: list[int], found: np.ndarray) -> None:
        for i, doc in np.argwhere(found >= self.weakest[items.first : items.last, None]).tolist():
            best, place = self.best[items.first + i], (int(found[i, doc]), -ids[doc])
            if len(best) < PLACES:
                heapq.heappush(best, place)
            else:
                heapq.heappushpop(best, place)
            if len(best) == PLACES:
                self.weakest[items.first + i] = best[0][0]


def best_of_each_task(documents: DataFrame, items: list[Counter], weights: np.ndarray, corpus: tuple[int, int]) -> DataFrame:
    """The places of each item among the documents of each task: `item` is its number in the list."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, step = Search(items, weights, corpus), max(LEAF, min(512, CELLS // len(weights)))
        for batch in batches:
            ids, sizes = batch.column("doc_id").to_pylist(), batch.column("n").to_pylist()
            found = batch.column("terms").to_pylist()
            times = batch.column("times").to_pylist()
            # Documents with the same frequent term, mostly of one language, lie side by side.
            main = [min(some, key=weights.__getitem__) if some else -1 for some in found]
            order = sorted((i for i in range(len(ids)) if found[i]), key=main.__getitem__)
            for start in range(0, len(order), step):
                some = order[start : start + step]
                owner = np.repeat(np.arange(len(some)), [len(found[i]) for i in some])
                term, often = (np.concatenate([np.array(x[i], np.int64) for i in some]) for x in (found, times))
                state.add([ids[i] for i in some], state.scores([sizes[i] for i in some], owner, term, often))
        rows = [(state.order[i], -doc, score) for i, best in enumerate(state.best) for score, doc in best]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item", "doc_id", "score"])

    return documents.mapInArrow(search, "item long, doc_id long, score long")


def search_block(docs: DataFrame, block: list) -> DataFrame:
    """The ranking for the items (`item_id`, `text`) of one block."""
    spark = docs.sparkSession
    counts = [Counter(terms((row.text or "").encode())) for row in block]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    items = [Counter({numbers[term]: times for term, times in count.items()}) for count in counts]
    documents = stage(frequencies(docs, numbers), "item-terms")
    number, total = documents.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(documents.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], "item long, item_id long")
    if not numbers or not number:
        return ids.selectExpr("item_id", "0 as rank", "item as doc_id", "item as score").limit(0)
    found = best_of_each_task(documents, items, weights, (number, total))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PLACES)
    return best.join(ids, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The PLACES best documents of each item with a score above 0: `item_id`, `rank`, `doc_id`, `score`."""
    single = items.groupBy("item_id").agg(F.min("text").alias("text"))
    chars = single.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK + 1
    found = []
    for number in range(blocks):
        block = single.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        if block:
            found.append(stage(search_block(docs, block), "ranking") if blocks > 1 else search_block(docs, block))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share most with each item of `benchmark`."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet").select("item_id", "text")
    return search(texts.documents(spark, root, "doc_id", "text"), benchmark)
