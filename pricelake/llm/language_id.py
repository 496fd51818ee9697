"""Language identification with interpolated Kneser-Ney character models.

One model per language is fitted on words of labelled documents.  A word is read
with blanks around it, so models see its beginning and end and a word's score does
not depend on its neighbours.  N-grams are held as sorted arrays of 64-bit hashes
and found by binary search.  A text goes to the language with the lowest
cross-entropy per character; equal languages go by name.  For each language a limit is
calibrated on labelled documents that the models have not seen; a text above its
language's limit is marked as not accepted, and so is every text of a language without
such documents.

Texts that are null or hold no letter are `und`, and so is every text if nothing was
learned.  Repeated rows count as often as they stand in the table.  Training reads at most
TRAINING_CHARS characters a language, chosen by a hash of `doc_id` over the whole
table; every text is scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts

ORDER = 4
DISCOUNT = 0.75
TRAINING_CHARS = 2_000_000
#: Characters of evidence that the reported confidence stands for.
CONFIDENCE_CHARS = 20
#: One labelled document in so many is kept out of fitting, to calibrate the limits.
CALIBRATING = 10
#: A text is accepted up to this quantile of those documents' cross-entropy.
ACCEPTED_QUANTILE = 0.999


def gram_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each character of the words or the blank
    after them: a row for each length from 0 to ORDER; the same for what precedes
    the character; and the index of the word."""
    joined = "".join(f"{' ' * (ORDER - 1)}{word} " for word in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter((len(word) + ORDER for word in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), sizes)
    scored = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= ORDER - 1
    grams = np.zeros((ORDER + 1, len(codes)), np.uint64)
    context = np.zeros_like(grams)
    for length in range(1, ORDER + 1):
        context[length, 1:] = grams[length - 1, :-1]
        grams[length] = texts.mix(context[length] * np.uint64(31) + codes + np.uint64(length))
    return grams[:, scored], context[:, scored], owner[scored]


@dataclass
class CharacterModel:
    """For each length the sorted hashes and values of n-grams (discounted share of
    their context) and of contexts (weight of the shorter model)."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, words: dict[str, int]) -> CharacterModel:
        grams, context, owner = gram_hashes(list(words))
        times = np.fromiter(words.values(), np.float64, len(words))[owner]
        found: dict[int, tuple] = {}
        for length in range(ORDER, 0, -1):
            ids, first, place = np.unique(grams[length], return_index=True, return_inverse=True)
            if length == ORDER:
                counts = np.bincount(place, times)
            else:  # in how many different longer n-grams it stands at the end
                counts = np.bincount(place[longer], minlength=len(ids)).astype(np.float64)
            before, group = np.unique(context[length][first], return_inverse=True)
            total, kinds = np.bincount(group, counts), np.bincount(group)
            found[length] = (ids, (counts - DISCOUNT).clip(0) / total[group]), (before, DISCOUNT * kinds / total)
            longer = first
        return cls(*([found[n][part] for n in range(1, ORDER + 1)] for part in (0, 1)))

    def log_probability(self, grams: np.ndarray, context: np.ndarray, letters: int) -> np.ndarray:
        chance = np.full(grams.shape[1], 1 / letters)
        for length in range(1, ORDER + 1):
            share = _look_up(*self.grams[length - 1], grams[length], 0.0)
            chance = share + _look_up(*self.contexts[length - 1], context[length], 1.0) * chance
        return np.log(chance)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[CharacterModel]
    letters: int

    def score_words(self, words: list[str]) -> np.ndarray:
        """Per word its log-probability in each language, and its length with the blank after it."""
        grams, context, owner = gram_hashes(words)
        # A character's probability depends on its longest n-gram alone, so each of those is looked up once.
        _, first, place = np.unique(grams[ORDER], return_index=True, return_inverse=True)
        grams, context = grams[:, first], context[:, first]
        each = [np.bincount(owner, m.log_probability(grams, context, self.letters)[place]) for m in self.models]
        return np.stack([*each, np.bincount(owner)], axis=1)


def _training_words(docs: DataFrame) -> DataFrame:
    """How often each language's training documents hold each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                found.update((lang, word) for word in text.lower().split())
        rows = [(lang, word, n) for (lang, word), n in found.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))],
            ["lang", "word", "n"],
        )

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def training_sample(docs: DataFrame) -> DataFrame:
    """Labelled documents with about TRAINING_CHARS characters for each language."""
    labelled = docs.filter("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).collect()
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, min(1.0, TRAINING_CHARS / max(1, r.chars)))))
    slots = 1 << 30
    chosen = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(slots)) < share[F.col("lang")] * slots
    return labelled.filter(chosen) if sizes else labelled


def fit(docs: DataFrame) -> LanguageModels:
    """Models for the languages in `lang` of the documents; rows without text or lang are skipped."""
    words: dict[str, dict[str, int]] = {}
    counted = _training_words(training_sample(docs)).toArrow()
    for lang, word, n in zip(*(column.to_pylist() for column in counted.columns)):
        words.setdefault(lang, {})[word] = n
    languages = sorted(words)
    letters = len({letter for known in words.values() for word in known for letter in word}) + 2
    return LanguageModels(languages, [CharacterModel.fit(words[x]) for x in languages], letters)


def identify(text: Column, models: LanguageModels) -> Column:
    """Struct of `lang`, `score` (confidence from 0 to 1) and `entropy` (nats per character)."""

    @F.arrow_udf("lang string, score double, entropy double")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = texts.WordTable(models.score_words, len(models.languages) + 1)
        for column in batches:
            rows = []
            for some in texts.sliced(column):
                readable = [text if any(map(str.isalpha, text)) and models.languages else "" for text in some]
                rows += map(choose, table.sums([text.lower().split() for text in readable]))
            values = list(zip(*rows)) or [[], [], []]
            kinds = (pa.string(), pa.float64(), pa.float64())
            yield pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["lang", "score", "entropy"])

    def choose(total: np.ndarray) -> tuple[str, float, float | None]:
        if not total[-1]:
            return "und", 0.0, None
        entropy = -total[:-1] / total[-1]
        at = int(entropy.argmin())
        odds = np.exp(-CONFIDENCE_CHARS * (entropy - entropy[at]))
        return models.languages[at], float(1 / odds.sum()), float(entropy[at])

    return best(text)


def accepted_limits(docs: DataFrame, models: LanguageModels) -> dict[str, float]:
    """Per language the highest cross-entropy at which a text counts as that language.

    The models should not have been fitted on `docs`: known words make texts look more likely than new ones.
    """
    scored = training_sample(docs).select("lang", identify(F.col("text"), models).alias("found"))
    right = scored.filter("found.lang = lang").groupBy("lang")
    limits = right.agg(F.percentile_approx("found.entropy", ACCEPTED_QUANTILE).alias("limit")).collect()
    return {row.lang: row.limit for row in limits}


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    `held_out` marks the fifth (by CRC-32 of the id) that training never sees.
    """
    docs = texts.documents(spark, root, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    training = docs.filter(~held_out)
    calibrating = F.pmod(F.xxhash64(F.lit("limits"), "doc_id"), F.lit(CALIBRATING)) == 0
    models = fit(training.filter(~calibrating))
    limits = [F.lit(x) for pair in accepted_limits(training.filter(calibrating), models).items() for x in pair]
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), models).alias("found"))
    limit = F.create_map(*limits)[F.col("found.lang")] if limits else F.lit(None).cast("double")
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.coalesce(F.col("found.entropy") <= limit, F.lit(False)).alias("accepted"),
    )
