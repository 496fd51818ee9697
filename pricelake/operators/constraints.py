"""Declared table rules, checked as violation reports.

Parquet tables enforce no keys, so the rules of the stored schema (primary
key, uniqueness, not-null, references, lengths) are evaluated as DataFrames:
row rules in one aggregation pass per table, key rules as grouped counts,
references as anti-joins.  An empty report means the data may be written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import schemas

AUDIT_COLUMNS = ["table_name", "rule", "column_name", "key_value", "n_rows"]


def _unpivot(agg: DataFrame, keys: list[str], counts: dict[tuple[str, str], str]) -> DataFrame:
    """Turn one count column per (rule, column) into rows, keeping the non-zero ones."""
    entries = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(c).alias("n_rows"))
            for (rule, col), c in counts.items()
        ]
    )
    return (
        agg.select(*keys, F.explode(entries).alias("v"))
        .select(*keys, "v.rule", "v.column_name", "v.n_rows")
        .where(F.col("n_rows") > 0)
    )


def _row_rule_counts(not_null: list[str], lengths: dict[str, int]) -> tuple[list[Column], dict]:
    aggs, names = [], {}
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
        names[("not_null", c)] = f"nn_{c}"
    for c, limit in lengths.items():
        aggs.append(F.count_if(F.length(c) > limit).alias(f"len_{c}"))
        names[("length", c)] = f"len_{c}"
    return aggs, names


def _row_rules(table: str, df: DataFrame, not_null: list[str], lengths: dict[str, int]) -> DataFrame:
    aggs, names = _row_rule_counts(not_null, lengths)
    return _unpivot(df.agg(*aggs), [], names).select(
        F.lit(table).alias("table_name"), "rule", "column_name", F.lit(None).cast("string").alias("key_value"), "n_rows"
    )


def _repeated(table: str, df: DataFrame, rule: str, column_name: str, key: Column) -> DataFrame:
    return (
        df.select(key.alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column_name).alias("column_name"), "key_value", "n_rows")
    )


def audit_stored_constraints(coins: DataFrame, prices: DataFrame, events: DataFrame) -> DataFrame:
    """Every broken rule of the three stored tables; a clean store gives no rows."""
    price_key = F.when(
        F.col("coin_id").isNotNull() & F.col("price_date").isNotNull(),
        F.concat_ws("|", F.col("coin_id"), F.date_format("price_date", "yyyy-MM-dd")),
    )
    orphans = (
        prices.where(F.col("coin_id").isNotNull())
        .join(coins.select("coin_id"), "coin_id", "left_anti")
        .groupBy("coin_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit("daily_prices").alias("table_name"),
            F.lit("foreign_key").alias("rule"),
            F.lit("coin_id").alias("column_name"),
            F.col("coin_id").alias("key_value"),
            "n_rows",
        )
    )
    parts = [
        _repeated("coins", coins, "primary_key", "coin_id", F.col("coin_id")),
        _row_rules("coins", coins, ["coin_id", "name", "symbol"], schemas.COIN_LENGTHS),
        _repeated("daily_prices", prices, "primary_key", "price_id", F.col("price_id").cast("string")),
        _repeated("daily_prices", prices, "unique", "coin_id,price_date", price_key),
        _row_rules("daily_prices", prices, ["price_id", "coin_id", "price_date"], {}),
        orphans,
        _repeated("market_events", events, "primary_key", "event_id", F.col("event_id").cast("string")),
        _row_rules("market_events", events, ["event_id", "event_date", "event_name"], schemas.EVENT_LENGTHS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*AUDIT_COLUMNS)


def check_price_batch(batch: DataFrame, prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Violations of a conformed price batch against the stored prices and assets.

    foreign_key: one row per unknown coin_id with its batch row count;
    unique: one row per batch key already stored; overflow: one row per
    batch row whose value did not fit its decimal type.
    """
    unknown = (
        batch.join(coins.select("coin_id"), "coin_id", "left_anti")
        .groupBy("coin_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("foreign_key").alias("rule"), "coin_id", F.lit(None).cast("date").alias("price_date"), "n_rows")
    )
    stored = (
        batch.select("coin_id", "price_date")
        .join(prices.select("coin_id", "price_date"), ["coin_id", "price_date"], "left_semi")
        .select(F.lit("unique").alias("rule"), "coin_id", "price_date", F.lit(1).cast("long").alias("n_rows"))
    )
    overflow = batch.where(F.col("overflow")).select(
        F.lit("overflow").alias("rule"), "coin_id", "price_date", F.lit(1).cast("long").alias("n_rows")
    )
    return unknown.unionByName(stored).unionByName(overflow)
