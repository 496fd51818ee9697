"""Group documents whose sets of word n-grams are alike.

Two documents link when the intersection of their sets is at least SIMILARITY of the
union; a group is what links connect.  A text's set holds its distinct shingles of SIZE
words, or with fewer words the whole sequence as one.  A-Z count as lower case.

1. Documents with equal sets form one class; only its smallest id takes part in the search.
2. Each class gets BANDS keys of ROWS min-hashes each.  Linked classes share a key but for
   a chance below (1 - 0.75**3)**50, about one in 10**12.
3. Classes with a common key are compared by a prefix-tree join: their sets, in one global
   order, form a tree; each set walks down it, sharing the overlap with common beginnings,
   and leaves a branch once what remains can't reach the similarity.
   Only classes that are not yet connected are compared, and links that connect nothing
   new are not reported.  At first each class meets the smallest one that it shares most keys with.
   Keys whose classes are in one group then are done.
4. The classes of the other keys are put together anew, by their rarest shingles: in an order
   by frequency, linked sets share one of the first that a quarter of the set reaches.  So a
   passage that many texts hold brings none of them together.  Shingles with the same
   smallest class count as one key, so that near copies meet once and not for each shingle.
5. Large sets of classes are cut into chunks, and each pair of chunks is a task's work.

Null texts and texts without words have an empty set and link with nothing.  Rows with one
`doc_id` count as one document, by one of its texts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts
from pricelake.llm.components import components
from pricelake.workspace import stage

SIZE = 5
#: Least similarity as a fraction: 3/4.
SIMILARITY = (3, 4)
BANDS, ROWS = 50, 3
#: Classes in one chunk.  A class counts once more for each LONG shingles, which bounds a task's memory.
CHUNK, LONG = 256, 512
#: Slots of the table of frequencies, a power of two.
SLOTS = 1 << 18
#: Most bits, as a power of two, of the filter for documents to compare: 16 MB.
FILTER = 27

_random = np.random.default_rng(11)
_FLIP = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_FACTOR = _random.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str, hashes: texts.WordHashes) -> np.ndarray:
    """Hashes of a text's distinct shingles in ascending order: the global order of all sets."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = hashes.of(words, len(words))
    size = min(SIZE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = texts.mix(total * np.uint64(0x9E3779B97F4A7C15) + each[i : len(words) - size + 1 + i])
    return np.unique(total)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each band of min-hashes of a set."""
    if not len(found):
        return np.zeros(0, np.int64)
    short = (found >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 1024):
        part = (short[start : start + 1024, None] ^ _FLIP) * _FACTOR
        lowest = np.minimum(lowest, part.min(axis=0))
    key = np.arange(BANDS, dtype=np.uint64)
    for row in lowest.reshape(ROWS, BANDS).astype(np.uint64):
        key = texts.mix(key * np.uint64(31) + row)
    return key.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, two hashes of the set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = texts.WordHashes()
        for batch in batches:
            rows = []
            for some in texts.sliced(batch.column("text")):
                for found in (shingles(text, hashes) for text in some):
                    sums = [int(part.sum(dtype=np.uint64).view(np.int64)) for part in (found, texts.mix(found))]
                    rows.append((len(found), *sums, band_keys(found)))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n", "s1", "s2", "keys"])

    schema = "doc_id long, n long, s1 long, s2 long, keys array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


class Tree:
    """Ascending sets as a tree of shared beginnings.

    A node is (elements since its parent, depth at its end, smallest and largest set
    below, members that end here, children).
    """

    def __init__(self, sets: list[list[int]]):
        self.sets = sets
        order = sorted(range(len(sets)), key=sets.__getitem__)
        self.root = self.node(order, 0)

    def node(self, members: list[int], depth: int) -> tuple:
        first, last = self.sets[members[0]], self.sets[members[-1]]
        end = depth
        while end < min(len(first), len(last)) and first[end] == last[end]:
            end += 1
        ended = [i for i in members if len(self.sets[i]) == end]
        longer, children = members[len(ended) :], []
        while longer:
            same = bisect_right(longer, self.sets[longer[0]][end], key=lambda i: self.sets[i][end])
            children.append(self.node(longer[:same], end))
            longer = longer[same:]
        sizes = [len(self.sets[i]) for i in members]
        return first[depth:end], end, min(sizes), max(sizes), ended, children

    def similar(self, query: int, skip) -> Iterator[int]:
        """Members similar to member `query`, without those for which `skip` holds."""
        own, elements = self.sets[query], set(self.sets[query])
        above, below = SIMILARITY
        open_nodes = [(self.root, 0)]
        while open_nodes:
            (edge, depth, smallest, largest, ended, children), overlap = open_nodes.pop()
            if len(ended) == 1 and not children and skip(ended[0]):
                continue
            overlap += len(elements.intersection(edge))
            left = len(own) - bisect_right(own, edge[-1]) if edge else len(own)
            if (above + below) * (overlap + min(left, largest - depth)) < above * (len(own) + smallest):
                continue
            for member in ended:
                if (above + below) * overlap >= above * (len(own) + depth) and not skip(member):
                    yield member
            open_nodes += [(child, overlap) for child in children]


def links_within(ids: list[int], groups: list[int], tree: Tree) -> Iterator[tuple[int, int]]:
    """Links that connect members of different groups, as few as connect them."""
    parent = {group: group for group in groups}

    def root(member: int) -> int:
        group = groups[member]
        while parent[group] != group:
            parent[group] = group = parent[parent[group]]
        return group

    for query in range(len(ids)):
        for other in tree.similar(query, lambda member: member >= query or root(member) == root(query)):
            if root(other) != root(query):
                parent[root(other)] = root(query)
                yield ids[query], ids[other]


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each task of rows that come sorted by `task`."""
    for rows in texts.runs(batches, "task"):
        ids, groups = rows.column("id").to_pylist(), rows.column("component").to_pylist()
        tree = Tree([elements.values.to_numpy().tolist() for elements in rows.column("set")])
        found = list(zip(*links_within(ids, groups, tree))) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])


def _slots(ids: pa.Array, bits: int) -> np.ndarray:
    """A place among 2**bits for each id."""
    return (texts.mix(ids.fill_null(0).to_numpy().view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def filter_of(ids: DataFrame) -> np.ndarray:
    """Bits that are set for the ids and for a few others, FILTER bits at most."""
    bits = min(FILTER, max(16, (16 * ids.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slots(batch.column("id"), bits)))], ["slot"])

    slots = ids.mapInArrow(place, "slot long")
    found = slots.groupBy(F.expr("slot div 8").alias("byte")).agg(F.expr("bit_or(shiftleft(1, int(slot % 8)))").alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 3), np.uint8)
    out[found.column("byte").to_numpy()] = found.column("bits").to_numpy()
    return out


def sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ascending shingle `set` of each document in `ids`, and its size `n`.

    A filter of bounded size leaves out most other documents where they are read, so that
    no text is moved; the join then decides.
    """
    wanted = filter_of(ids)
    bits = len(wanted).bit_length() + 2

    def ascending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = texts.WordHashes()
        for batch in batches:
            slots = _slots(batch.column("doc_id"), bits)
            some = batch.filter(pa.array((wanted[slots >> 3] >> (slots & 7) & 1).astype(bool)))
            found = [np.sort(shingles(text, hashes).view(np.int64)) for part in texts.sliced(some.column("text")) for text in part]
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["id", "set"])

    found = docs.select("doc_id", "text").mapInArrow(ascending, "id long, set array<long>")
    return found.join(ids, "id", "left_semi").dropDuplicates(["id"]).select("id", "set", F.size("set").alias("n"))


def compare(tasks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the rows (`id`, `component`) of each `task` that connect different components."""
    together = tasks.join(sets, "id").repartition("task").sortWithinPartitions("task")
    return together.mapInArrow(_join, "a long, b long")


def around_hubs(keyed: DataFrame, sets: DataFrame) -> DataFrame:
    """Tasks in which each class meets the hub that it shares most keys with, and others of that hub."""
    shared = keyed.filter("id != hub").groupBy("id", "hub").count()
    nearest = shared.groupBy("id").agg(F.max(F.struct("count", "hub")).alias("most")).select("id", "most.hub")
    nearest = nearest.join(sets.select("id", "n"), "id")
    parts = nearest.groupBy("hub").agg(F.ceil(F.sum(_weight()) / CHUNK).alias("parts"))
    members = nearest.join(parts, "hub").select("id", "hub", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    hubs = parts.select(F.col("hub").alias("id"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return members.union(hubs).select("id", F.col("id").alias("component"), F.xxhash64("hub", "part").alias("task"))


def _weight() -> Column:
    """What a class counts in a chunk."""
    return F.floor(F.col("n") / LONG) + 1


def spanning(placed: DataFrame) -> DataFrame:
    """The keys whose classes lie in several components."""
    ends = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return ends.filter("low < high").select("key")


def magnitudes(sets: DataFrame) -> np.ndarray:
    """The order of magnitude of how often shingles occur, by the last bits of their hash.

    The table has one size whatever the number of sets.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("set").flatten().to_numpy() & (SLOTS - 1), minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "times"])

    found = sets.select("set").mapInArrow(tally, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    table = np.zeros(SLOTS, np.uint64)
    table[found.column("slot").to_numpy()] = np.log2(found.column("times").to_numpy()).astype(np.uint64)
    return table


def by_frequency(sets: DataFrame) -> DataFrame:
    """The sets in ascending order of frequency: an element's upper bits hold its magnitude, the others its hash."""
    table = magnitudes(sets)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = []
            for elements in batch.column("set"):
                found = elements.values.to_numpy()
                ordered.append(np.sort((table[found & (SLOTS - 1)] << np.uint64(58)) | (found.view(np.uint64) >> np.uint64(6))).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ordered, pa.list_(pa.int64())), batch.column("n")], ["id", "set", "n"])

    return sets.select("id", "set", "n").mapInArrow(order, "id long, set array<long>, n int")


def rarest(sets: DataFrame) -> DataFrame:
    """Keys by which classes meet those that they may be linked with.

    Linked sets share `least` elements or more, so that one of these is among all but the
    last `least - 1` elements of either set.  The key is the smallest class that has it there.
    """
    above, below = SIMILARITY
    least = F.ceil(F.col("n") * above / below)
    early = sets.select("id", "n", F.explode(F.slice("set", F.lit(1), (F.col("n") - least + 1).cast("int"))).alias("element"))
    shared = early.groupBy("element").agg(F.min("id").alias("key"), F.max("id").alias("last")).filter("key < last")
    return early.join(shared, "element").select("id", "n", "key").distinct()


def not_yet_connected(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """Tasks that compare all classes of each key that lie in different components.

    A component larger than a chunk is dealt to chunks of its own; they need not meet each other.
    """
    placed = keyed.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    there = placed.groupBy("key", "component").agg(F.sum(_weight()).alias("weight"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    small = F.when(F.col("weight") <= CHUNK, F.col("weight"))
    whole = there.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor("ids").alias("ids"), F.sum(small).alias("small")
    )
    # Of keys with the same classes one is enough.
    first = whole.filter("low < high").groupBy("ids").agg(F.min(F.struct("key", "small")).alias("first")).select("first.*")
    large = F.xxhash64("component", F.pmod(F.xxhash64("id"), F.ceil(F.col("weight") / CHUNK)))
    dealt = F.pmod(F.xxhash64("component"), F.ceil(F.col("small") / CHUNK))
    part = F.when(F.col("weight") > CHUNK, large).otherwise(dealt).alias("part")
    placed = placed.join(there.drop("ids"), ["key", "component"]).join(first, "key").select("id", "component", "key", part)
    chunks = placed.groupBy("key", "part").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    a, b = chunks.alias("a"), chunks.alias("b")
    mixed = F.least("a.low", "b.low") < F.greatest("a.high", "b.high")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") <= F.col("b.part")) & mixed)
    sides = pairs.select(
        "a.key",
        F.xxhash64("a.key", "a.part", "b.part").alias("task"),
        F.explode(F.array_distinct(F.array("a.part", "b.part"))).alias("part"),
    )
    return placed.join(sides, ["key", "part"]).select("id", "component", "task")


def connected(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """`id` and `component` of the classes (`id`, `keys`) that link with another one."""
    keyed = classes.select("id", F.explode("keys").alias("key"))
    common = keyed.groupBy("key").agg(F.count("*").alias("classes"), F.min("id").alias("hub")).filter("classes > 1")
    keyed = stage(keyed.join(common.drop("classes"), "key"), "shared-keys")
    sets = stage(sets_of(docs, keyed.select("id").distinct()), "shingle-sets")
    first = stage(compare(around_hubs(keyed, sets), sets), "hub-links")
    found = stage(components(first), "hub-groups")
    placed = keyed.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    open_ids = placed.join(spanning(placed), "key", "left_semi").select("id").distinct()
    ordered = by_frequency(stage(sets.join(open_ids, "id", "left_semi"), "open-sets"))
    rest = compare(not_yet_connected(stage(rarest(ordered), "rare-shingles"), found), ordered)
    return components(first.union(rest))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document `n_shingles` and `component_id`, the smallest id in its group.

    Each row with a null id stays alone, with a null `component_id`.
    """
    signed = stage(signatures(docs.filter("doc_id is not null")).dropDuplicates(["doc_id"]), "signatures")
    same = ["n", "s1", "s2"]
    first = signed.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    classes = signed.join(first.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    found = connected(classes.select(F.col("doc_id").alias("id"), "keys"), docs)
    rooted = first.join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id").alias("component_id")
    grouped = signed.drop("keys").join(rooted, same, "left").select("doc_id", F.col("n").alias("n_shingles"), component)
    unnamed = signatures(docs.filter("doc_id is null"))
    return grouped.union(unnamed.select("doc_id", "n", F.lit(None).cast("long")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The size of every document's shingle set and the smallest id in its group."""
    return similar_groups(texts.documents(spark, root, "doc_id", "text"))
