"""Quality rules with a ledger of failures.

Each document is measured once and every rule judged once on the measurements.
The ledger keeps the measurements and one integer whose bit i tells that rule i
failed.  A policy is a named, versioned choice of rules: applying one, or asking
what each of its rules contributes, reads only those integers.

A null text counts as empty: no words, so it fails `few_words`.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Rules in the order of their bits, each telling from the measurements whether a
#: document fails.  New rules go to the end, so stored ledgers stay valid.
RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbol_heavy": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "odd_word_length": lambda m: (m["word_chars"] > 20 * m["n_words"]) | (m["word_chars"] < 2 * m["n_words"]),
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
}
#: Rules that each policy enforces.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2026-1": ("few_words", "repeated_windows", "symbol_heavy", "odd_word_length"),
    "2026-2": tuple(RULES),
}
CURRENT = "2026-2"


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of `size` words that occur twice or more, first ones included."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def measure_text(text: str) -> tuple[int, ...]:
    """The values of MEASUREMENTS for one text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def measure(text: Column) -> Column:
    """Struct of the MEASUREMENTS of a text column."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def measured(column: pa.Array) -> pa.Array:
        rows = [measure_text(text) for some in texts.sliced(column) for text in some]
        values = zip(*rows) if rows else [[]] * len(MEASUREMENTS)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in values], list(MEASUREMENTS))

    return measured(text)


def mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, column: str = "rules_ledger") -> DataFrame:
    """`docs` with a struct `column`: the measurements of `text`, and `failures`."""
    measured = docs.withColumn(column, measure(docs["text"]))
    found = measured[column]
    bits = [F.when(fails(found), F.lit(1 << bit)).otherwise(0) for bit, fails in enumerate(RULES.values())]
    return measured.withColumn(column, found.withField("failures", reduce(Column.bitwiseOR, bits)))


def passes(failures: Column, policy: str = CURRENT) -> Column:
    """Whether a ledger's failure bits leave the document in under `policy`."""
    return failures.bitwiseAND(F.lit(mask(policy))) == 0


def ablations(failures: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy contributes, from an integer column `failures`.

    Per rule: documents that fail it, and documents that only this rule rejects,
    which would stay without it.  Documents are first counted by their bits, so
    at most two to the power of the number of rules rows are shuffled per task.
    """
    by_bits = failures.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.create_map(*(F.lit(x) for r in POLICIES[policy] for x in (r, 1 << list(RULES).index(r)))))
    hits = by_bits.select("bits", "count", rules.alias("rule", "bit"))
    return hits.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, base verdict, failure bits and current verdict of every document."""
    judged = ledger(texts.documents(spark, root, "doc_id", "text"))
    failures = F.col("rules_ledger.failures")
    return judged.select(
        "doc_id",
        *(f"rules_ledger.{name}" for name in MEASUREMENTS[:5]),
        (~passes(failures, "base")).alias("base_failed"),
        passes(failures).alias("kept"),
        failures.alias("failures"),
    )
