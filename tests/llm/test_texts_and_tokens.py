"""Tokens, rules, secrets, leaks and languages against plain Python, on small made-up texts."""

import math
import random
import re
import string

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from pricelake.llm import byte_bpe, decontamination, language_id, quality_model, quality_rules, secret_scan, texts, unigram_counts

ODD = [
    None, "", " ", "Plain words, and 123 numbers.", "it's  two\n\n blanks ", "naïve Ünïcode 東京 🙂🙂  x", "a" * 3000,
    "\x00\x1c\x85tabs\t\there", "<|endoftext|> is text", "one two three four five " * 30, "x\ny\nx\n \n \nx y",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")


def test_ids_match_the_reference_encoder_and_decode(docs):
    path = texts.vocabulary_file()
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    own = tiktoken.Encoding("own", pat_str=texts.PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    coded = docs.select("text", byte_bpe.encode(F.col("text"), path).alias("ids"))
    for row in coded.select("*", byte_bpe.decode(F.col("ids"), path).alias("back")).collect():
        assert row.ids == own.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_piece_counts_match_all_segmentations():
    scores = {b"a": -3.0, b"b": -3.0, b"ab": -4.0, b"aba": -4.5, b"ba": -5.0}

    def best(word: bytes) -> tuple[float, int]:
        cuts = [(p, best(word[len(p) :])) for p in scores if word.startswith(p)]
        return max(((scores[p] + s, n - 1) for p, (s, n) in cuts), default=(0.0, 0) if not word else (-math.inf, 0))

    trie = unigram_counts.PrefixTrie(scores)
    for word in ("a", "ab", "aba", "abab", "bbaab", "ababab", "aabbaabb"):
        assert trie.count(word) == -best(word.encode())[1]


def test_measurements_by_window(docs):
    for row in quality_rules.ledger(docs).select("text", "rules_ledger.*").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        found = (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines)
        assert found == (len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert bool(row.failures & 1) == (len(words) < 10)


def test_ablations_count_sole_failures(spark):
    bits = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failures int")
    found = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablations(bits, "base").collect()}
    assert found == {"few_words": (2, 1), "repeated_windows": (3, 2)}


def test_a_repeated_line_does_not_cost_the_document(spark):
    lines = ["a short note on the weather of today", "see the next page", "see the next page"]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert corpus_pipeline.good_documents(spark, docs, "").count() == 1


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    rows = [
        'é🙂 password = "hunter22" Token:abc secret=abcdef',
        "key AKIA" + "A1B2C3D4" * 2 + " and " + "0af1" * 7 + " end",
        "random q7Rz0PkX9vLm2NwB5tYc8 but not example1234567890abcd",
        None,
    ]
    frame = spark.createDataFrame(list(enumerate(rows)), "id int, text string")
    found = frame.select("id", secret_scan.listed(secret_scan.find_secrets(F.col("text"))).alias("s")).collect()
    assert {r.id: r.s for r in found} == {0: "assign:3:23,assign:35:48", 1: "access:4:24,hex:29:57", 2: "random:7:28", 3: ""}


def test_random_letters_and_long_words(spark):
    # The random strings are made up for the test.
    draw = random.Random(4)
    made = ["".join(draw.choices(letters, k=20)) for letters in (string.ascii_lowercase, string.ascii_letters) for _ in range(200)]
    words = """electroencephalographically Kraftfahrzeughaftpflichtversicherung anticonstitutionnellement
        internacionalizaciones setDefaultUncaughtExceptionHandler maximumAllowedPacketSize""".split()
    frame = spark.createDataFrame([(text,) for text in made + words], "text string")
    found = {r.text for r in frame.filter(secret_scan.looks_random(F.col("text"))).collect()}
    assert len(found.intersection(made)) > 0.9 * len(made)
    assert not found.intersection(words)


def test_leaks_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew a potion at dawn"
    near = item.replace("quick", "quack").replace("brew", "brewed").upper()
    rows = [(1, "before " + item + " after"), (2, near), (3, item[:40]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(1, 9): 0, (2, 9): 3}


def test_leak_of_an_item_that_repeats_a_phrase():
    # Made-up text with one edit in each of the first pieces, so that they are only found in the repetition.
    item = "count the sheep as they jump over the wall " * 2 + "until the morning sun is up again"
    edited = "".join("x" if at in (5, 16, 27, 38) else letter for at, letter in enumerate(item))
    finder = decontamination.Finder([(9, item)])
    assert list(finder.find(edited)) == [(9, 4)]
    assert list(finder.find(f"some words before it {edited} and after")) == [(9, 4)]


def test_languages_of_unseen_texts(spark):
    # Made-up sentences for the test.
    english = ["the house is on the hill", "we went to the market this morning", "this is what they wanted to say"]
    german = ["das haus steht auf dem berg", "wir gingen heute auf den markt", "das ist was sie sagen wollten"]
    rows = [(i, t, lang) for lang, some in (("en", english), ("de", german)) for i, t in enumerate(some * 5)]
    models = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([("the market on the hill",), ("auf dem markt steht das",), ("12 !",), (None,)], "text string")
    assert [r.f.lang for r in unseen.select(language_id.identify(F.col("text"), models).alias("f")).collect()] == ["en", "de", "und", "und"]


def test_weak_labels_trust_the_reliable_labeller():
    np = pytest.importorskip("numpy")
    truth = np.arange(400) % 4 == 0
    noise = np.random.default_rng(1).random((3, 400)) < np.array([[0.02], [0.05], [0.4]])
    ballots = np.where(truth ^ noise, 1, -1).T
    assert ((quality_model.likelihoods(ballots, np.zeros(400)) > 0.5) == truth).mean() > 0.95


def test_scores_count_each_weight_once(spark):
    np = pytest.importorskip("numpy")
    scorer = quality_model.Scorer(np.random.default_rng(2).normal(size=(2, quality_model.SLOTS + 1)))
    rows = ["Wonder, wonder wonderful wonders. wondering", "one two", ""]
    frame = spark.createDataFrame([(text,) for text in rows], "text string")
    for row in frame.select("text", quality_model.score(F.col("text"), scorer).alias("found")).collect():
        used = {slot for feature in quality_model.features(row.text) for slot in quality_model.slots(feature)}
        wanted = scorer.weights[:, [*used, quality_model.SLOTS]].sum(axis=1)
        assert np.allclose(row.found, 1 / (1 + np.exp(-wanted)))
