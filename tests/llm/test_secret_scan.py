"""Secrets against plain regular expressions and counts; all credentials are made up for the test."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from pricelake.llm import secret_scan as scan

PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def base_spans(text):
    found = []
    for order, (kind, (pattern, group, shortest)) in enumerate(PATTERNS.items()):
        for hit in re.finditer(pattern, text or ""):
            if len(hit[group]) >= shortest:
                found.append((hit.start(), order, f"{kind}:{hit.start()}:{hit.end()}"))
    return [span for *_, span in sorted(found)]


def test_base_spans_of_made_up_texts(spark, tmp_path):
    pick = random.Random(8)
    parts = ["password", "Api_Key", "TOKEN", "secret", "=", ": ", '"', " ", "\n", "é🙂", "AKIA", "abc", "x.y", "hunter2"]
    parts += ["".join(pick.choices(letters, k=n)) for letters in ("0123456789abcdef", string.ascii_uppercase) for n in (5, 16, 23, 24, 40)]
    docs = [(i, "".join(pick.choices(parts, k=pick.randint(0, 30)))) for i in range(300)] + [(300, None), (300, None), (301, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = scan.secret_spans(spark, str(tmp_path)).collect()
    texts = dict(docs)
    assert len(rows) == len(docs)
    for row in rows:
        expected = base_spans(texts[row.doc_id])
        kinds = Counter(span.split(":")[0] for span in expected)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(kinds[kind] for kind in PATTERNS)
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span and not span.startswith("random")] == expected


def test_entropy_of_every_window(spark):
    pick = random.Random(2)
    letters = string.ascii_letters + string.digits + "+/_=-"
    strings = ["".join(pick.choices(letters[: pick.randint(1, 67)], k=pick.randint(20, 90))) for _ in range(200)]

    def entropy(window):
        return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())

    frame = spark.createDataFrame([(text,) for text in strings], "text string")
    for row in frame.select("text", scan.highest_entropy(F.col("text")).alias("bits")).collect():
        expected = max(entropy(row.text[i : i + scan.WINDOW]) for i in range(len(row.text) - scan.WINDOW + 1))
        assert abs(row.bits - expected) < 1e-9


def test_very_long_strings(spark):
    pick = random.Random(3)
    image = "".join(pick.choices(string.ascii_uppercase.replace("X", "") + string.digits + "+/", k=100_000))
    docs = [(1, f"data {image} end"), (2, "word-" * 30_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in frame.select("doc_id", scan.listed(scan.find_secrets(F.col("text"))).alias("spans")).collect()}
    assert found == {1: "random:5:100005", 2: ""}


def test_empty_table(spark):
    frame = spark.createDataFrame([], "text string")
    assert frame.select(scan.find_secrets(F.col("text")).alias("spans")).collect() == []
