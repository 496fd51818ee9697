"""Catalogue, coverage, latest snapshot and price summary.

Aggregates group by the asset `name` exactly as stored; names are not unique,
so assets sharing a name pool into one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import exact_mean, round_double
from pricelake.operators.assets import with_assets


def coin_catalog(coins: DataFrame) -> DataFrame:
    """Every asset with its name, symbol and category, sorted by name."""
    return coins.select("coin_id", "name", "symbol", "category").orderBy(
        F.asc_nulls_last("name"), F.asc_nulls_last("coin_id")
    )


def data_coverage(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Per name: price-row count (not a calendar span) and first and last date."""
    return (
        with_assets(prices.select("coin_id", "price_date"), coins, "name")
        .groupBy("name")
        .agg(
            F.count("price_date").alias("days_of_data"),
            F.min("price_date").alias("earliest_date"),
            F.max("price_date").alias("latest_date"),
        )
        .orderBy(F.desc_nulls_first("days_of_data"), F.asc_nulls_last("name"))
    )


def latest_snapshot(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Closes of the assets priced on the table-wide latest date.

    The latest date is an uncorrelated scalar subquery; its value reaches the
    Parquet scan as a pushed filter.  A stale asset has no row on that date
    and so drops out (see `latest_change` for each asset's own last row).
    """
    latest = prices.select(F.max("price_date")).scalar()
    rows = prices.where(F.col("price_date") == latest).select("coin_id", "price_date", "close_price")
    return (
        with_assets(rows, coins, "name", "symbol")
        .select("name", "symbol", "price_date", "close_price")
        .orderBy(F.desc_nulls_first("close_price"), F.asc_nulls_last("name"), F.asc_nulls_last("symbol"))
    )


def price_summary(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Per name: exact mean, maximum and minimum close, to two decimals."""
    return (
        with_assets(prices.select("coin_id", "close_price"), coins, "name")
        .groupBy("name")
        .agg(
            round_double(exact_mean(F.col("close_price")), 2).alias("avg_price"),
            round_double(F.max("close_price"), 2).alias("highest_price"),
            round_double(F.min("close_price"), 2).alias("lowest_price"),
        )
        .orderBy(F.desc_nulls_first("avg_price"), F.asc_nulls_last("name"))
    )
