"""Price series by calendar: longer candles, and dates that are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions.series import by_coin


def _when_given(name: str) -> Column:
    """The date of a row that has a value in the column."""
    return F.when(F.col(name).isNotNull(), F.col("price_date"))


def period_candles(prices: DataFrame) -> DataFrame:
    """One candle per asset and calendar week (from Monday) and per asset and month.

    Both come from one pass.  NULLs are skipped, zeros count, and missing dates stay missing.
    """
    periods = F.array(
        *[F.struct(F.lit(unit).alias("period"), F.trunc("price_date", unit).alias("period_start")) for unit in ("week", "month")]
    )
    return (
        prices.withColumn("p", F.explode(periods))
        .groupBy("coin_id", "p.period", "p.period_start")
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("open_price", _when_given("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", _when_given("close_price")).alias("close_price"),
            F.sum("volume").cast("decimal(38,2)").alias("volume"),
            F.max_by("market_cap", _when_given("market_cap")).alias("market_cap"),
        )
    )


def price_gaps(prices: DataFrame) -> DataFrame:
    """Every date between an asset's first and last stored one that has no row."""
    following = prices.select("coin_id", "price_date", F.lead("price_date").over(by_coin()).alias("next_date"))
    missing = F.sequence(F.date_add("price_date", 1), F.date_sub("next_date", 1))
    return following.filter("datediff(next_date, price_date) > 1").select("coin_id", F.explode(missing).alias("missing_date"))
