"""Prepare a corpus for training: filter, de-duplicate, decontaminate and tokenise documents.

Stages run in order.  Each takes what its predecessor kept, as a table read back from
Parquet, so a stage that fails can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import byte_bpe, decontamination, line_dedup, ngram_join, quality_rules, texts
from pricelake.workspace import stage

#: Ten words, as the rule `few_words` asks for.
ENOUGH_WORDS = r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){10}"


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality policy without a rule on repeated lines: the next stage takes out just those lines."""
    name = texts.free_name(docs, "rules_ledger")
    judged = quality_rules.ledger(docs, name)
    return judged.filter(quality_rules.passes(F.col(name)["failures"], "2026-1")).select(*docs.columns)


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; those left with too few words to pass the first stage go."""
    left = line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return left.filter(F.regexp_like("text", F.lit(ENOUGH_WORDS))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    others = ngram_join.similar_groups(docs).filter("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = decontamination.contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    ranks_path = texts.vocabulary_file()
    coded = docs.select("doc_id", "lang", "source", "text", byte_bpe.encode_and_decode(F.col("text"), ranks_path).alias("coded"))
    return coded.select(
        "doc_id",
        "lang",
        "source",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").alias("n_tokens"),
        (F.col("coded.decoded") == F.col("text").cast("binary")).alias("decodes"),
    )


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", first_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", clean_of_benchmarks),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` under `sf_dir`."""
    docs = texts.documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
