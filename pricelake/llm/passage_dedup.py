"""Remove passages that repeat an earlier one, byte by byte and across documents.

A byte goes if it lies in a string of WIDTH bytes that also starts earlier: in a document
with a smaller `doc_id`, or further up in the same one.  Strings are judged on the input.

1. Each window of WIDTH bytes belongs to the smallest hash of the GRAM-byte strings in it.
   Equal windows have equal smallest hashes, so windows can be grouped by it.  A stretch of
   neighbouring windows with one smallest hash travels as one row, a *segment*.
2. Equal segments are counted before anything is gathered.  All but the first are repeats
   as a whole, and only the first needs comparing with other segments of its hash.
3. Those are searched by threshold-bounded interval expansion.  All windows start in one
   interval, that of the empty string.  In each step, the symbols that precede the strings, in
   the strings' order, are the Burrows-Wheeler transform at that depth; sorting by them
   extends every string to the left and splits the intervals.  Intervals with one string are
   dropped.  What is left at WIDTH bytes are the repeated windows.

Null texts count as empty.  Rows with one `doc_id` count as one document; a null id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts
from pricelake.workspace import stage

WIDTH, GRAM = 100, 32
GRAMS = WIDTH - GRAM + 1
#: Bits of the map of repeated hashes: four megabytes.  It only spares work.
MAP_BITS = 1 << 25
#: Bytes of segments that are searched together; more only if one hash has more.
#: The arrays of a small block stay in the processor's cache, which the many passes over them need.
BLOCK = 250_000
#: A byte that no UTF-8 text holds.
GAP = b"\xff"

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Rolling:
    """Hashes of any stretch of a byte string, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(_UNBASE, len(data) + 1)

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return texts.mix((self.sums[end] - self.sums[start]) * self.back[start])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbours, from running minima within blocks of that width."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def segments(some: list[bytes]) -> dict[str, np.ndarray]:
    """The segments of several texts: text number, start, size in bytes, smallest hash,
    hash of the whole segment, and whether the smallest hash occurs in it twice or more."""
    joined = np.frombuffer(GAP.join(some) + GAP, np.uint8)
    sizes = np.array([len(text) + 1 for text in some])
    if len(joined) < WIDTH:
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "size", "gram", "whole", "again")}
    rolling = Rolling(joined)
    grams = rolling(slice(0, -GRAM), slice(GRAM, None))
    smallest = sliding_minimum(grams, GRAMS)
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(some)), sizes)[: len(smallest)]
    inside = np.arange(len(smallest)) + WIDTH < (begins + sizes)[text]
    new = np.r_[True, (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True])
    around = np.lib.stride_tricks.sliding_window_view(grams, GRAMS)
    gram = smallest[first]
    left = first + (around[first] == gram[:, None]).argmax(axis=1)
    right = ends + GRAMS - 1 - (around[ends][:, ::-1] == gram[:, None]).argmax(axis=1)
    return {
        "text": text[first],
        "start": first - begins[text[first]],
        "size": ends - first + WIDTH,
        "gram": gram.view(np.int64),
        "whole": rolling(first, ends + WIDTH).view(np.int64),
        "again": left != right,
    }


def _arrow(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in rows.items()})


def _encoded(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and UTF-8 texts of a batch, some at a time."""
    done = 0
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for some in texts.sliced(batch.column("text")):
        yield ids[done : done + len(some)], [text.encode() for text in some]
        done += len(some)


def repeated_map(docs: DataFrame) -> np.ndarray:
    """Which smallest hashes, by their lowest bits, may occur in two segments or twice in one."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, some in _encoded(batch):
                found = segments(some)
                gram, counts = np.unique(found["gram"], return_counts=True)
                twice = np.isin(gram, found["gram"][found["again"].astype(bool)])
                yield _arrow({"gram": gram, "n": np.where(twice, 2, counts)})

    counted = docs.mapInArrow(hashes, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).filter("n > 1")
    bit = F.col("gram").bitwiseAND(F.lit(MAP_BITS - 1))
    words = counted.groupBy((bit / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")
    )
    found = words.toArrow()
    bits = np.zeros(MAP_BITS // 64, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits


def repeated_segments(docs: DataFrame) -> DataFrame:
    """Segments whose smallest hash may be repeated, with their place `at`."""
    bits = repeated_map(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, some in _encoded(batch):
                found = segments(some)
                bit = found["gram"] & (MAP_BITS - 1)
                chosen = (bits[bit >> 6] >> (bit & 63) & 1).astype(bool)
                rows = {name: values[chosen] for name, values in found.items()}
                rows = {"doc_id": ids[rows.pop("text")], **rows, "again": rows["again"].astype(bool)}
                yield _arrow(rows)

    schema = "doc_id long, start long, size long, gram long, whole long, again boolean"
    return docs.mapInArrow(keep, schema).withColumn("at", F.struct("doc_id", "start"))


def expand(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated windows among those that end at `ends`: which, and a number for each string.

    Two bytes are one symbol, so WIDTH is reached in half as many steps.
    """
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    which, interval = np.arange(len(ends)), np.zeros(len(ends), np.int64)
    for depth in range(2, WIDTH + 1, 2):
        transform = pairs[ends[which] - depth]
        order = np.argsort(transform, kind="stable")
        transform, which, interval = transform[order], which[order], interval[order]
        new = np.r_[True, (transform[1:] != transform[:-1]) | (interval[1:] != interval[:-1])][: len(which)]
        shared = ~(new & np.r_[new[1:], True][: len(which)])
        which, interval = which[shared], np.cumsum(new)[shared]
    return which, interval


def covered(rows: dict[str, np.ndarray], data: list[bytes]) -> dict[str, np.ndarray]:
    """Stretches of segments whose windows also start earlier in this or another segment."""
    sizes = np.array([len(x) for x in data])
    windows = sizes - WIDTH + 1
    owner = np.repeat(np.arange(len(data)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    begins = np.cumsum(sizes) - sizes
    which, string = expand(np.frombuffer(b"".join(data), np.uint8), begins[owner] + offset + WIDTH)
    doc, start = rows["doc_id"][owner[which]], rows["start"][owner[which]] + offset[which]
    order = np.lexsort((start, doc, string))
    later = order[np.r_[False, string[order][1:] == string[order][:-1]][: len(order)]]
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)][: len(doc)]
    last = np.r_[new[1:], True][: len(doc)]
    return {"doc_id": doc[new], "start": start[new], "end": start[last] + WIDTH}


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search segments that come sorted by hash, in blocks that end between two hashes."""
    held: list[pa.RecordBatch] = []
    size = 0

    def done(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(block)
        rows = {name: table.column(name).to_numpy() for name in ("doc_id", "start")}
        return _arrow(covered(rows, table.column("data").to_pylist()))

    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            grams = batch.column("gram").to_numpy()
            if size >= BLOCK and (changes := np.flatnonzero(grams != held[-1].column("gram")[-1].as_py())).size:
                yield done([*held, batch.slice(0, changes[0])])
                held, size, batch = [], 0, batch.slice(changes[0])
            held.append(batch)
            size += batch.column("data").nbytes
    if size:
        yield done(held)


def cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes (`data`) of the segments in `wanted`, with `gram`, `doc_id` and `start`."""
    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "gram")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, cuts in zip(*(batch.column(name) for name in ("doc_id", "text", "cuts"))):
                data, cuts = (text.as_py() or "").encode(), cuts.values
                start, size = cuts.field("start").to_numpy(), cuts.field("size").to_numpy()
                parts = [data[a:b] for a, b in zip(start.tolist(), (start + size).tolist())]
                ids = pa.array(np.full(len(parts), doc_id.as_py()))
                columns = [cuts.field("gram"), ids, cuts.field("start"), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "doc_id", "start", "data"])

    return docs.join(by_doc, "doc_id").mapInArrow(cut, "gram long, doc_id long, start long, data binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Stretches of bytes (`doc_id`, `start`, `end`) to remove; they may overlap."""
    found = stage(repeated_segments(docs), "segments")
    distinct = found.groupBy("gram", "whole").agg(
        F.min(F.struct("at", "size")).alias("first"), F.max("again").alias("again"), F.count("*").alias("n")
    )
    distinct = stage(distinct, "distinct-segments")
    copies = found.join(distinct.filter("n > 1"), ["gram", "whole"]).filter("at > first.at")
    compared = distinct.groupBy("gram").agg(F.count("*").alias("n"), F.max("again").alias("any")).filter("n > 1 or any")
    wanted = distinct.join(compared.select("gram"), "gram", "left_semi").select("gram", "first.at.*", "first.size")
    together = cut_out(docs, wanted).repartition("gram").sortWithinPartitions("gram")
    partial = together.mapInArrow(_search, "doc_id long, start long, end long")
    return partial.union(copies.selectExpr("doc_id", "start", "start + size"))


def remove_spans(text: Column, spans: Column) -> Column:
    """Struct of `kept` (the bytes outside of `spans`), `n_bytes`, `n_removed` and `n_spans`."""

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def removed(column: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(column, spans):
            data, kept, end, runs = (text.as_py() or "").encode(), [], 0, 0
            for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                runs += span[0] > end or not runs
                kept.append(data[end : span[0]])
                end = max(end, span[1])
            kept = b"".join([*kept, data[end:]])
            rows.append((kept, len(data), len(data) - len(kept), runs))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = list(zip(*rows)) or [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["kept", "n_bytes", "n_removed", "n_spans"])

    return removed(text, spans)


def dedup_passages(docs: DataFrame) -> DataFrame:
    """`doc_id` with the struct `passages` of `remove_spans` for every document.

    Rows without `doc_id` have no place in the order of texts and stay whole.
    """
    docs = docs.select("doc_id", "text")
    # The search cuts segments out of these same rows, so Spark shuffles the texts once for both joins.
    placed = docs.filter("doc_id is not null")
    spans = repeated_spans(placed).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = placed.join(spans, "doc_id", "left").unionByName(docs.filter("doc_id is null"), allowMissingColumns=True)
    return joined.select("doc_id", remove_spans(F.col("text"), F.col("spans")).alias("passages"))


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document its bytes, those removed and their runs, and a digest of the bytes kept."""
    found = dedup_passages(texts.documents(spark, root, "doc_id", "text"))
    return found.select(
        "doc_id",
        *(f"passages.{name}" for name in ("n_bytes", "n_removed", "n_spans")),
        F.sha2("passages.kept", 256).alias("kept_sha256"),
    )
