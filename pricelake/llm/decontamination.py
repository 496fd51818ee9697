"""Find documents that hold passages of a benchmark, allowing for small edits.

Texts are compared in lower case with each run of other characters than letters and
digits as one blank.  An item may differ from the passage by at most ERROR_SHARE of
its length in edits.  It is split into one piece more than that, so by the pigeonhole
principle at least one piece stands unchanged in any such passage.  All pieces are
searched for at once, and around each hit Myers' bit-parallel algorithm finds the
smallest edit distance.

An item too short for a single edit must stand in the document as it is, in whole words.
Items without letters or digits match nothing, and neither do null items and texts.
Repeated rows give a pair once.  The benchmark is
searched in blocks of about BLOCK_CHARS characters, so a task's automaton is bounded.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts

ERROR_SHARE = 0.08
BLOCK_CHARS = 1_000_000

normalise = lambda text: re.sub(r"[\W_]+", " ", text.lower()).strip()


def edit_distance_within(item: str, text: str) -> int:
    """Smallest edit distance between `item` and any part of `text`.

    Bit i of `up` and `down` tells whether row i+1 of the distance column is one
    more or one less than row i.
    """
    places: defaultdict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        places[letter] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for letter in text:
        same = places.get(letter, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = (down | ~(level | up)) & full, up & level
        distance += bool(right_up & last) - bool(right_down & last)
        best = min(best, distance)
        right_up, right_down = right_up << 1, right_down << 1
        up = (right_down | ~((same | down) | right_up)) & full
        down = right_up & (same | down) & full
    return best


class Finder:
    """All items' pieces in one automaton.

    Texts are set in blanks, and so are items without room for edits, which must begin and end with a word.
    """

    def __init__(self, items: list[tuple[int, str]]):
        budgets = [(key, text, int(ERROR_SHARE * len(text))) for key, text in items if text]
        self.items = [(key, text if errors else f" {text} ", errors) for key, text, errors in budgets]
        pieces: defaultdict[str, list] = defaultdict(list)
        for index, (_, text, errors) in enumerate(self.items):
            size = len(text) / (errors + 1)
            cuts = [round(i * size) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((index, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Items in a normalised text, each with its smallest edit distance."""
        begins: defaultdict[int, set[int]] = defaultdict(set)
        text = f" {text} "
        for at, places in self.automaton.iter(text):
            for index, end in places:
                begins[index].add(at + 1 - end)
        for index, found in begins.items():
            key, item, errors = self.items[index]
            spans: list[list[int]] = []
            # A repeated piece puts the item at several places, and not in the order of the hits.
            for begin in sorted(found):
                start, stop = max(0, begin - errors), begin + len(item) + errors
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = stop
                else:
                    spans.append([start, stop])
            distance = min(edit_distance_within(item, text[start:stop]) for start, stop in spans)
            if distance <= errors:
                yield key, distance


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of `doc_id` and `item_id` where the document holds the item, with its `edits`."""
    items = benchmark.filter("text is not null").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        rows = [(r.item_id, normalise(r.text)) for r in numbered.filter(F.col("block") == block).toLocalIterator()]
        found.append(_search(docs, rows))
    pairs = reduce(DataFrame.unionByName, found)
    return pairs.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(items)
        if not finder.items:
            return
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id"), batch.column("text")):
                if text.is_valid:
                    rows += [(key.as_py(), *hit) for hit in finder.find(normalise(text.as_py()))]
            columns = list(zip(*rows)) or [[], [], []]
            kinds = (pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "edits"])

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits int")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, once for each item it holds."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return contaminated(texts.documents(spark, root), benchmark)
