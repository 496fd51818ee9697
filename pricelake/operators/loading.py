"""Numbering, appending and upserting price batches.

The batch is `conform_price_types` output.  Ids of new rows continue above
the stored maximum, in (coin_id, price_date) order (see `ids.number_rows`).  An upsert replaces the six measures of stored keys,
keeps their ids, and inserts new keys; rows for unknown assets or with
overflowing values are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators.ids import max_id, number_rows

PRICE_COLUMNS = schemas.DAILY_PRICES.fieldNames()


def insertable(batch: DataFrame, prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Batch rows of known assets, with values that fit, whose key is not stored."""
    return (
        batch.where(~F.col("overflow"))
        .join(coins.select("coin_id"), "coin_id", "left_semi")
        .join(prices.select("coin_id", "price_date"), ["coin_id", "price_date"], "left_anti")
    )


def number_prices(rows: DataFrame, prices: DataFrame) -> DataFrame:
    return number_rows(rows, ["coin_id", "price_date"], max_id(prices, "price_id"), "price_id")


def assign_price_ids(batch: DataFrame, prices: DataFrame, coins: DataFrame) -> DataFrame:
    """price_id, coin_id, price_date of every row the batch would insert."""
    return number_prices(insertable(batch, prices, coins), prices).select("price_id", "coin_id", "price_date")


def appended_prices(batch: DataFrame, prices: DataFrame) -> DataFrame:
    """Batch rows as stored rows with their new ids (overflow flag dropped)."""
    return number_prices(batch, prices).select(*PRICE_COLUMNS)


def quarantined(batch: DataFrame, coins: DataFrame) -> DataFrame:
    """Rows an upsert does not write, with the reason."""
    known = batch.join(coins.select("coin_id"), "coin_id", "left_semi").select("coin_id").distinct()
    return (
        batch.join(known.withColumn("_known", F.lit(True)), "coin_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_known").isNull(), F.lit("unknown_asset")).when(F.col("overflow"), F.lit("overflow")),
        )
        .where(F.col("reason").isNotNull())
        .drop("_known")
    )


def upsert_changes(batch: DataFrame, prices: DataFrame, coins: DataFrame) -> DataFrame:
    """The rows an upsert writes: updates keep the stored id, inserts get new ids.

    Adds `change` = 'update' or 'insert'.
    """
    good = batch.where(~F.col("overflow")).join(coins.select("coin_id"), "coin_id", "left_semi").drop("overflow")
    keys = prices.select("coin_id", "price_date", "price_id")
    updates = good.join(keys, ["coin_id", "price_date"]).select(*PRICE_COLUMNS).withColumn("change", F.lit("update"))
    inserts = (
        number_prices(good.join(keys, ["coin_id", "price_date"], "left_anti"), prices)
        .select(*PRICE_COLUMNS)
        .withColumn("change", F.lit("insert"))
    )
    return updates.unionByName(inserts)


def apply_changes(prices: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored rows without a change, plus the changed and inserted rows."""
    kept = prices.join(changes.select("coin_id", "price_date"), ["coin_id", "price_date"], "left_anti")
    return kept.select(*PRICE_COLUMNS).unionByName(changes.select(*PRICE_COLUMNS))


def upsert_daily_prices(batch: DataFrame, prices: DataFrame, coins: DataFrame) -> DataFrame:
    """The price table after merging the batch in by key."""
    return apply_changes(prices, upsert_changes(batch, prices, coins))


def replay_changes(day_batches: DataFrame, prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Per-day upsert changes as if each `load_day` were upserted in turn.

    `day_batches` is a conformed batch keyed by (coin_id, price_date,
    load_day).  Upserting days in order needs no loop: a key's first good day
    inserts it (unless stored) and later days update it; because ids never
    have gaps, the ids given on a day are the stored maximum plus the inserts
    of earlier days plus the row's rank that day, by coin_id then price_date.
    """
    keys = ["coin_id", "price_date"]
    good = (
        day_batches.where(~F.col("overflow"))
        .join(coins.select("coin_id"), "coin_id", "left_semi")
        .drop("overflow")
    )
    first = good.groupBy(*keys).agg(F.min("load_day").alias("first_day"))
    rows = good.join(first, keys).join(prices.select(*keys, "price_id"), keys, "left")
    is_insert = F.col("price_id").isNull() & (F.col("load_day") == F.col("first_day"))
    inserts = number_rows(
        rows.where(is_insert).select(*keys, "load_day"), ["load_day", *keys], max_id(prices, "price_id"), "new_id"
    ).select(*keys, "new_id")
    return (
        rows.join(inserts, keys, "left")
        .withColumn("change", F.when(is_insert, F.lit("insert")).otherwise(F.lit("update")))
        .withColumn("price_id", F.coalesce("price_id", "new_id"))
        .select(*PRICE_COLUMNS, "change", "load_day")
    )
