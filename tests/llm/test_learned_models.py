"""Language models against plain counting, and learned scorers on documents that they have not seen."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import language_id, quality_model

LABELS = "doc_id long, quality int, toxic int"


def plain_log_probability(counts: dict[str, int], letters: int, word: str) -> float:
    """Interpolated Kneser-Ney from dictionaries of n-grams; words stand between blanks."""
    order, discount = language_id.ORDER, language_id.DISCOUNT
    padded = lambda w: " " * (order - 1) + w + " "
    grams = defaultdict(Counter)
    for known, times in counts.items():
        text = padded(known)
        for end in range(order, len(text) + 1):
            grams[order][text[end - order : end]] += times
    for length in range(order - 1, 0, -1):
        for longer in grams[length + 1]:
            grams[length][longer[1:]] += 1
    total = 0.0
    text = padded(word)
    for end in range(order, len(text) + 1):
        chance = 1 / letters
        for length in range(1, order + 1):
            gram = text[end - length : end]
            around = [n for other, n in grams[length].items() if other[:-1] == gram[:-1]]
            if around:
                share = max(grams[length].get(gram, 0) - discount, 0) / sum(around)
                chance = share + discount * len(around) / sum(around) * chance
        total += math.log(chance)
    return total


def test_character_models_match_plain_counting():
    known = {"the": 9, "then": 3, "hat": 1, "a": 5, "thé": 2}
    models = language_id.LanguageModels(["x"], [language_id.CharacterModel.fit(known)], 12)
    words = ["the", "hat", "a", "tea", "zebra", "é"]
    found = models.score_words(words)
    assert np.allclose(found[:, 0], [plain_log_probability(known, 12, word) for word in words])
    assert found[:, 1].tolist() == [len(word) + 1 for word in words]


def test_languages_of_documents_kept_out_of_learning(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_id.predicted_languages(spark, sf001).join(langs, "doc_id").collect()
    assert len(rows) == langs.count()
    unseen = [r for r in rows if r.held_out and r.lang and r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in unseen) > 0.97 * len(unseen) > 100
    assert sum(r.accepted for r in unseen) > 0.9 * len(unseen)
    assert all(0 <= r.score <= 1 for r in rows)


def test_nothing_to_learn_languages_from(spark, tmp_path):
    rows = [(1, "some words", None), (2, None, "en"), (3, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = language_id.predicted_languages(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.lang_pred, r.score, r.accepted) for r in found) == [(i, "und", 0.0, False) for i in (1, 2, 3)]


def test_abuse_in_documents_without_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    unseen = F.pmod("doc_id", F.lit(3)) == 0
    scorer = quality_model.fit(docs, labels.filter(~unseen))
    rows = docs.join(labels.filter(unseen), "doc_id").select("quality", "toxic", quality_model.score(F.col("text"), scorer).alias("f")).collect()
    assert sum((r.f.abuse >= 0.5) == r.toxic for r in rows) > 0.9 * len(rows)
    assert sum((r.f.junk < 0.5) == r.quality for r in rows) > 0.85 * len(rows)
    assert sum(r.f.abuse >= 0.5 and not r.toxic for r in rows) <= 0.02 * len(rows)


def test_fitting_holds_a_sample_in_little_memory(spark):
    words = F.expr("concat_ws(' ', transform(sequence(1, 8000), i -> concat('w', id * 8000 + i)))")
    docs = spark.range(60).select(F.col("id").alias("doc_id"), words.alias("text"))
    tracemalloc.start()
    try:
        quality_model.fit(docs)
        assert tracemalloc.get_traced_memory()[1] < 16_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("texts", [[], [None, "", " \n", "same words", "same words", "word " * 200_000]])
def test_quality_of_odd_tables(spark, tmp_path, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    rows = {r.doc_id: r for r in quality_model.quality_scores(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    if texts:
        assert [rows[i].junk for i in range(3)] == [1.0] * 3 and not rows[0].kept
        assert rows[3][1:] == rows[4][1:]
