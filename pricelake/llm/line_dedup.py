"""Remove lines that repeat an earlier line, exactly or but for one word.

Lines are compared as sequences of words.  A line goes if an earlier one (by `doc_id`,
then place in the text) is equal, or if one word inserted, left out or replaced turns
the one into the other.  Lines are judged on the input, not on what is left of it.

Near copies are found by their deletion neighbourhood: a hash for the line without each
of its words.  Two lines of one length that leave the same rest at the same place differ
in that word only; a line that equals the rest of a longer one lacks that word.  Of the
lines with one rest only the earliest matters to the others, so no pairs within a group
are made.  Only lines that share their first or last half with another line take part: an
edit in one half leaves the other as it is.

White space separates words and does not count otherwise, so blank lines stay, whatever ends
them.  The edit bound is one word in `words_per_edit`, and at most one: in shorter lines
another word makes another line ("yes" and "no"), so they repeat only if they are equal.  Null texts stay null, and rows without `doc_id` as they are.
Rows with one `doc_id` must be copies of one document.
Spark functions do all of the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm import texts
from pricelake.workspace import stage

WORDS_PER_EDIT = 8
#: Size of the bitmaps of shared hashes, in 64-bit words: one megabyte.
BITMAP_WORDS = 1 << 17


def words_of(line: Column) -> Column:
    return F.array_remove(F.split(line, r"[\x20\t\x0B\f\r]"), "")


def halves(words: Column, n: Column) -> Column:
    """Hashes of the first and the last half of a line, cut for its length and for one word less."""
    keys = []
    for length in (n, n - 1):
        first = F.floor(length / 2).cast("int")
        keys.append(F.xxhash64(F.lit("first"), F.slice(words, F.lit(1), first)))
        keys.append(F.xxhash64(F.lit("last"), F.slice(words, n - length + first + 1, length - first)))
    return F.array_distinct(F.array(*keys))


def hashed_lines(docs: DataFrame, words_per_edit: int) -> DataFrame:
    """One row for each line with a word: its place `at`, the `line`, hashes `h1` and `h2` of its words, and its halves."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # Outputs of a generator are computed once and not for every use below.
    once = lambda column: F.explode(F.array(column))
    cut = lines.select(F.struct("doc_id", "line_no").alias("at"), "line", once(words_of(F.col("line"))).alias("words"))
    n = F.size("words")
    return cut.filter(n > 0).select(
        "at",
        "line",
        F.xxhash64("words").alias("h1"),
        F.xxhash64(F.lit(1), "words").alias("h2"),
        once(F.when(n >= words_per_edit, halves(F.col("words"), n))).alias("halves"),
    )


def bitmap(keys: DataFrame) -> Column:
    """A bitmap of fixed size in which the given long `key`s are marked.

    It only spares rows a shuffle: a bit set by chance costs time and changes no result.
    """
    bit = F.pmod("key", F.lit(64 * BITMAP_WORDS))
    bits = keys.select((bit / 64).cast("int").alias("id"), _shifted(F.lit(1), bit).alias("bits"))
    empty = keys.sparkSession.range(BITMAP_WORDS).select(F.col("id").cast("int"), F.lit(0).cast("long").alias("bits"))
    words = bits.union(empty).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"]).scalar()


def _shifted(value: Column, bit: Column) -> Column:
    return F.call_function("shiftleft", value.cast("long"), (bit % 64).cast("int"))


def in_bitmap(key: Column, marked: Column) -> Column:
    bit = F.pmod(key, F.lit(64 * BITMAP_WORDS))
    return marked[(bit / 64).cast("int")].bitwiseAND(_shifted(F.lit(1), bit)) != 0


def rests(lines: DataFrame) -> DataFrame:
    """The deletion neighbourhood of lines (`line`: its place and hashes, `words`).

    For each word there is the hash `rest` of the others in their new places and of their
    number, and with `place` -1 the same hash of the whole line.
    """
    each = lines.select("line", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    here, moved = F.xxhash64("word", "place"), F.xxhash64("word", F.col("place") - 1)
    each = each.select("line", "n", "place", here.alias("here"), moved.alias("moved"))
    by_line = Window.partitionBy("line")
    so_far = by_line.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashed = each.withColumns(
        {
            "before": F.bit_xor("here").over(so_far),
            "moved_before": F.bit_xor("moved").over(so_far),
            "all_moved": F.bit_xor("moved").over(by_line),
        }
    )
    rest = reduce(Column.bitwiseXOR, map(F.col, ("before", "here", "moved_before", "all_moved")))
    without = F.struct(F.xxhash64(rest, F.col("n") - 1).alias("rest"), "place")
    whole = F.struct(F.xxhash64("before", "n").alias("rest"), F.lit(-1).alias("place"))
    kinds = F.when(F.col("place") == F.col("n") - 1, F.array(without, whole)).otherwise(F.array(without))
    return hashed.select("line", F.explode(kinds).alias("kind")).select("line", "kind.*")


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word lists become equal by one insertion, deletion or replacement."""
    longer, shorter = F.size(a) >= F.size(b), F.size(a) <= F.size(b)
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = lambda words, skip: F.slice(words, differs + skip.cast("int"), F.greatest(F.size(words), F.lit(1)))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & ((differs == 0) | (rest(a, longer) == rest(b, shorter)))


def near_copies(lines: DataFrame) -> DataFrame:
    """`h1`, `h2` of the lines that an earlier line resembles but for one word."""
    by_half = lines.select("h1", F.explode("halves").alias("key")).groupBy("key")
    halves_shared = by_half.agg(F.min("h1").alias("low"), F.max("h1").alias("high")).filter("low < high")
    marked = bitmap(halves_shared)
    shared = [F.coalesce(in_bitmap(F.get("halves", F.lit(i)), marked), F.lit(False)) for i in range(4)]
    maybe = lines.filter(reduce(Column.__or__, shared))
    distinct = maybe.groupBy("h1", "h2").agg(F.min(F.struct("at", "line")).alias("first"))
    line = F.struct("first.at", "h1", "h2").alias("line")
    distinct = stage(distinct.select(line, F.col("first.line").alias("text")), "near-lines")
    distinct = distinct.select("line", words_of(F.col("text")).alias("words"))

    around = stage(rests(distinct), "line-rests")
    twice = around.groupBy(F.col("rest").alias("key")).count().filter("count > 1")
    around = stage(around.filter(in_bitmap(F.col("rest"), bitmap(twice))), "shared-rests")
    parts = around.filter("place >= 0")
    earliest = parts.groupBy("rest", "place").agg(F.min("line").alias("other"))
    replaced = parts.join(earliest, ["rest", "place"]).filter("other < line")
    inserted = parts.join(around.filter("place < 0").select("rest", F.col("line").alias("other")), "rest")
    pairs = replaced.select("line", "other").union(
        inserted.select(F.greatest("line", "other").alias("line"), F.least("line", "other").alias("other"))
    )
    first = pairs.groupBy("line").agg(F.min("other").alias("other"))
    checked = first.join(distinct, "line").join(distinct.toDF("other", "other_words"), "other")
    return checked.filter(one_word_apart(F.col("words"), F.col("other_words"))).select("line.h1", "line.h2")


def without_lines(text: Column, gone: Column) -> Column:
    """`text` without the lines whose numbers are in `gone`."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    # Held in a struct, the lines are cut once and not again for each that stays.
    both = F.array(F.struct(lines.alias("lines"), kept.alias("kept")))
    return F.transform(both, lambda x: F.array_join(F.transform(x["kept"], lambda i: x["lines"][i]), "\n"))[0]


def dedup_lines(docs: DataFrame, words_per_edit: int = WORDS_PER_EDIT) -> DataFrame:
    """`docs` with repeated lines taken out of `text`; the other columns stay as they are."""
    lines = hashed_lines(docs.select("doc_id", "text").filter("doc_id is not null"), words_per_edit)
    hashes = stage(lines.select("at", "h1", "h2"), "line-hashes")
    repeated = hashes.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    copies = hashes.join(repeated.filter("first < last"), ["h1", "h2"]).filter("at > first").select("at.*")
    near = hashes.join(near_copies(lines), ["h1", "h2"], "left_semi").select("at.*")
    name = texts.free_name(docs, "gone")
    gone = copies.union(near).groupBy("doc_id").agg(F.collect_set("line_no").alias(name))
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col(name)))
    return docs.join(gone, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's id and its text without repeated lines."""
    return dedup_lines(texts.documents(spark, root, "doc_id", "text"))
