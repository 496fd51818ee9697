"""Find phrases whose words belong together, for each language.

Words stand between spaces and tabs; A-Z count as lower case.  Phrases have two or three
words and don't cross punctuation or line breaks.  The score of a phrase that occurs a times
is a * a / (l * r), where l and r count the two parts that it splits into; of two possible
splits the one with the lower score counts.

1. The words of each language are counted.
2. Each task sorts the word sequences of its documents and builds weighted automata of them:
   two words lead to a state, whose arcs hold the third words with their counts.  Equal states
   are stored once.  An automaton is cut by ranges of its first words.  Very frequent first
   words are spread over all ranges by the second word; there are few, since each has its
   share of all words.
3. The automata of one range are united, and their weights added up.
4. Phrases that are frequent enough look up the counts of their parts.

Null languages count as `und`.  Null and empty texts have no words.  Repeated rows and rows
without an id count like all others.  Very long texts are read in pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm import texts
from pricelake.workspace import stage

#: Least occurrences of a phrase, and phrases reported for each language.
LEAST, PLACES = 10, 2000
#: Percent of a phrase's occurrences within one longer phrase that make it a mere part of that.
PART_OF = 50
#: Words that a task holds before it builds automata, and bytes of a text read at once.
HELD, PIECE = 1 << 22, 1 << 20
AUTOMATON = ("firsts", "fans", "seconds", "states", "ends", "thirds", "times")
KINDS = (np.int64, np.int32, np.int64, np.int32, np.int32, np.int64, np.int32)

_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else 46 if chr(byte) in ".,;:!?\n\x0b\x0c\r" else 32 if byte == 9 else byte for byte in range(256)
)


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in pieces, each followed by a "." for a break."""
    text, start = text.translate(_BYTES), 0
    while start < len(text):
        end = text.find(b".", start + PIECE)
        end = len(text) if end < 0 else end
        yield [*text[start:end].replace(b".", b" . ").split(), b"."]
        start = end


class Numbers(dict):
    """Words numbered from 1 on as they come; breaks are 0."""

    def __init__(self):
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Numbers, np.ndarray]]:
    """Word numbers of each language, HELD words or fewer and one piece at a time."""
    held, numbers, count = defaultdict(list), defaultdict(Numbers), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            for words in word_lists(text.as_py() or b""):
                held[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int64, len(words)))
                count += len(words)
                if count >= HELD:
                    yield from ((lang, numbers[lang], np.concatenate(held[lang])) for lang in held)
                    held, numbers, count = defaultdict(list), defaultdict(Numbers), 0
    yield from ((lang, numbers[lang], np.concatenate(held[lang])) for lang in held)


def word_counts(docs: DataFrame) -> DataFrame:
    """`lang`, `word`, `times` of all words; `label` is the word's hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, stream in streams(batches):
            times = np.bincount(stream, minlength=len(numbers))[1:]
            columns = [pa.array([lang] * len(times), pa.string()), pa.array(list(numbers)[1:], pa.binary()), pa.array(times)]
            for part in pa.Table.from_arrays(columns, ["lang", "word", "times"]).to_batches(50_000):
                yield part

    found = docs.mapInArrow(count, "lang string, word binary, times long")
    word = F.col("word").cast("string")
    return found.groupBy("lang", word.alias("word")).agg(F.sum("times").alias("times")).withColumn("label", F.xxhash64("word"))


def sorted_sequences(stream: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Distinct sequences of two words and what follows (0: a break), sorted, with their counts."""
    stream = np.concatenate([stream, [0]])
    inside = np.flatnonzero((stream[:-2] > 0) & (stream[1:-1] > 0))
    columns = [stream[inside + i] for i in range(3)]
    if most < 1 << 21:
        packed = np.sort((columns[0] << 42) | (columns[1] << 21) | columns[2])
        columns = [(packed >> shift) & ((1 << 21) - 1) for shift in (42, 21, 0)]
        new = packed[1:] != packed[:-1]
    else:
        order = np.lexsort(columns[::-1])
        columns = [column[order] for column in columns]
        new = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    starts = _starts(new, len(inside))
    return *(column[starts] for column in columns), np.diff(starts, append=len(inside))


def _starts(new: np.ndarray, count: int) -> np.ndarray:
    """Where runs begin, given which of the `count` rows but the first differ from the row before."""
    return np.concatenate([[0], np.flatnonzero(new) + 1]) if count else np.zeros(0, np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at `starts`."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def automata(numbers: Numbers, stream: np.ndarray, parts: int, hot: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The automaton of a stream's sequences, cut into ranges of first words: (range, AUTOMATON)."""
    labels = np.array([0, *(xxhash.xxh64_intdigest(word, 42) for word in list(numbers)[1:])], np.uint64).view(np.int64)
    order = np.argsort(labels[1:]) + 1
    place = np.zeros(len(labels), np.int64)
    place[order] = np.arange(1, len(labels))
    labels[1:] = labels[order]
    first, second, third, times = sorted_sequences(place[stream], len(labels))
    if not len(first):
        return
    heads = _starts((first[1:] != first[:-1]) | (second[1:] != second[:-1]), len(first))
    sizes = np.diff(heads, append=len(first))
    arcs = texts.mix(labels[third].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + times.astype(np.uint64))
    _, sample, state = np.unique(np.add.reduceat(arcs, heads), return_index=True, return_inverse=True)
    first, second = labels[first[heads]], labels[second[heads]]
    spread = np.where(np.isin(first, hot), texts.mix(first.view(np.uint64) ^ second.view(np.uint64)), first.view(np.uint64))
    part = ((spread >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    by_part = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[by_part], np.arange(parts + 1, dtype=np.uint64))
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        some = by_part[bounds[number] : bounds[number + 1]]
        used, states = np.unique(state[some], return_inverse=True)
        ends = sizes[sample[used]]
        at = _ranges(heads[sample[used]], ends)
        runs = _starts(first[some][1:] != first[some][:-1], len(some))
        yield number, [first[some][runs], np.diff(runs, append=len(some)), second[some], states, ends, labels[third[at]], times[at]]


def shards(docs: DataFrame, parts: int, hot: dict[str, np.ndarray]) -> DataFrame:
    """The automata of each task's documents: `lang`, `part` and the arrays of AUTOMATON."""
    none = np.zeros(0, np.int64)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, stream in streams(batches):
            for part, arrays in automata(numbers, stream, parts, hot.get(lang, none)):
                packed = [pa.array([array.astype(kind).tobytes()], pa.binary()) for array, kind in zip(arrays, KINDS)]
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([part]), *packed], ["lang", "part", *AUTOMATON])

    return docs.mapInArrow(build, "lang string, part long, " + ", ".join(f"{name} binary" for name in AUTOMATON))


def united(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Add up automata of one range: first, second and third word (0: none), times, times of the first two.

    Only phrases with LEAST occurrences are kept.
    """
    heads, arcs, known = [], [], 0
    for row in rows:
        firsts, fans, seconds, states, ends, thirds, times = (np.frombuffer(row[x], kind) for x, kind in zip(AUTOMATON, KINDS))
        starts = np.cumsum(ends) - ends
        total = np.add.reduceat(times.astype(np.int64), starts)
        heads.append((np.repeat(firsts, fans), seconds, total[states], known + starts[states], ends[states]))
        arcs.append((thirds, times))
        known += len(thirds)
    first, second, total, start, size = (np.concatenate(x) for x in zip(*heads))
    third, times = (np.concatenate(x) for x in zip(*arcs))
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = _starts((first[1:] != first[:-1]) | (second[1:] != second[:-1]), len(order))
    sums = np.add.reduceat(total[order], starts)
    often = np.repeat(sums >= LEAST, np.diff(starts, append=len(order)))
    pair = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))[often]
    order = order[often]
    at, owner = _ranges(start[order], size[order]), np.repeat(pair, size[order])
    third, times = third[at], times[at].astype(np.int64)
    order = np.lexsort((third, owner))
    owner, third = owner[order], third[order]
    runs = _starts((owner[1:] != owner[:-1]) | (third[1:] != third[:-1]), len(order))
    longer = np.add.reduceat(times[order], runs) if len(runs) else times
    kept = (third[runs] != 0) & (longer >= LEAST)
    owner, third = owner[runs][kept], third[runs][kept]
    pairs = np.flatnonzero(sums >= LEAST)
    both = np.concatenate([pairs, owner])
    return (
        first[starts][both],
        second[starts][both],
        np.concatenate([np.zeros(len(pairs), np.int64), third]),
        np.concatenate([sums[pairs], longer[kept]]),
        sums[both],
    )


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in texts.runs(batches, "task"):
        columns = united(rows.select(AUTOMATON).to_pylist())
        lang = pa.array([rows.column("lang")[0].as_py()] * len(columns[0]), pa.string())
        yield pa.RecordBatch.from_arrays([lang, *map(pa.array, columns)], ["lang", "first", "second", "third", "times", "head"])


def frequent_phrases(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with LEAST occurrences, their words given by labels; `third` is 0 for two words."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    hot = defaultdict(list)
    # Fewer than four words for each range can have so large a share.
    for lang, label in words.filter(F.col("times") * 4 * parts > total).select("lang", "label").collect():
        hot[lang].append(label)
    cut = shards(docs, parts, {lang: np.array(labels, np.int64) for lang, labels in hot.items()})
    together = cut.withColumn("task", F.xxhash64("lang", "part")).repartition(parts, "task").sortWithinPartitions("task")
    return together.mapInArrow(_unite, "lang string, first long, second long, third long, times long, head long")


def with_parts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """`phrase`, its count `a`, and `l`, `r` and `score` of the split that scores lowest."""
    vocabulary = words.filter(F.col("times") >= LEAST)
    tails = phrases.filter("third = 0").select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("times").alias("tail"))
    found = phrases.join(tails, ["lang", "second", "third"], "left")
    for name in ("first", "second", "third"):
        found = found.join(
            vocabulary.select("lang", F.col("label").alias(name), F.col("word").alias(f"{name}_word"), F.col("times").alias(f"{name}_times")),
            ["lang", name],
            "left" if name == "third" else "inner",
        )

    def split(left: str, right: str) -> Column:
        a, l, r = (F.col(name).cast("decimal(19,0)") for name in ("times", left, right))
        score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
        return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    one, two = split("first_times", "rest"), split("head", "third_times")
    found = found.withColumn("rest", F.coalesce("tail", "second_times")).withColumns({"one": one, "two": two})
    lower = F.when((F.col("third") != 0) & (F.col("two.score") < F.col("one.score")), F.col("two")).otherwise(F.col("one"))
    phrase = F.concat_ws(" ", "first_word", "second_word", "third_word")
    return found.select("lang", "first", "second", "third", phrase.alias("phrase"), F.col("times").alias("a"), lower.alias("s")).select(
        "lang", "first", "second", "third", "phrase", "a", "s.l", "s.r", "s.score"
    )


def without_mere_parts(phrases: DataFrame) -> DataFrame:
    """Phrases without those that mostly occur within one longer phrase."""
    longer = phrases.filter("third != 0")
    heads = longer.select("lang", "first", "second", "a")
    tails = longer.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "a")
    around = heads.union(tails).groupBy("lang", "first", "second").agg(F.max("a").alias("around")).withColumn("third", F.lit(0).cast("long"))
    within = F.coalesce(100 * F.col("around") >= PART_OF * F.col("a"), F.lit(False))
    return phrases.join(around, ["lang", "first", "second", "third"], "left").filter(~within)


def collocations(docs: DataFrame) -> DataFrame:
    """The PLACES best phrases of each language, with the number `n` of its words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stage(word_counts(docs), "word-counts")
    phrases = stage(frequent_phrases(docs, words), "frequent-phrases")
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_mere_parts(with_parts(phrases, words)).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= PLACES).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language of `documents`."""
    return collocations(texts.documents(spark, root, "lang", "text"))
