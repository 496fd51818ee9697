"""Trailing moving averages of the close, in rows (not calendar days).

Two flavours are kept apart on purpose:

* `moving_averages*` allow partial windows and skip NULL closes, rounded to
  two decimals (the report flavour);
* `strict_moving_averages` / `coin_trend` give a mean only when the window
  holds n rows with n non-NULL closes, unrounded (the chart flavour).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import round_double
from pricelake.functions.series import over_series, trailing
from pricelake.operators.assets import with_assets

FLAGSHIP = "velqora"
SHORT_WINDOW = 7
LONG_WINDOW = 30


def _partial_means(prices: DataFrame, short: int, long: int) -> DataFrame:
    close = F.col("close_price")
    return over_series(
        prices,
        round_double(F.avg(close).over(trailing(short)), 2).alias("ma_7day"),
        round_double(F.avg(close).over(trailing(long)), 2).alias("ma_30day"),
    )


def moving_averages_all(prices: DataFrame, short: int = SHORT_WINDOW, long: int = LONG_WINDOW) -> DataFrame:
    """Partial-window trailing means for every asset at once."""
    return _partial_means(prices, short, long)


def moving_averages(
    prices: DataFrame, coin_id: str = FLAGSHIP, short: int = SHORT_WINDOW, long: int = LONG_WINDOW
) -> DataFrame:
    """Partial-window trailing means for one asset, in date order.

    The asset filter sits below the window, on its partition key, so it
    reaches the Parquet scan and only that series is read and shuffled.
    """
    return (
        _partial_means(prices.where(F.col("coin_id") == coin_id), short, long)
        .select("price_date", "close_price", "ma_7day", "ma_30day")
        .orderBy(F.asc_nulls_last("price_date"))
    )


def _strict_mean(n: int):
    frame = trailing(n)
    close = F.col("close_price")
    # The sum is an exact decimal; dividing as doubles keeps the digits of tiny prices.
    return F.when(F.count(close).over(frame) == n, F.sum(close).over(frame).cast("double") / n)


def with_strict_means(history: DataFrame, short: int = SHORT_WINDOW, long: int = LONG_WINDOW) -> DataFrame:
    """Add `ma7`, `ma30`: means that exist only over a full window of non-NULL closes."""
    return over_series(history, _strict_mean(short).alias("ma7"), _strict_mean(long).alias("ma30"))


def price_history(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """The close series of every asset with its name and symbol, by asset and date."""
    return (
        with_assets(prices.select("coin_id", "price_date", "close_price"), coins, "name", "symbol")
        .select("coin_id", "price_date", "close_price", "name", "symbol")
        .orderBy(F.asc_nulls_last("coin_id"), F.asc_nulls_last("price_date"))
    )


def strict_moving_averages(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Price history plus strict trailing 7- and 30-row means."""
    rows = with_strict_means(prices)
    return (
        with_assets(rows, coins, "name", "symbol")
        .select("coin_id", "price_date", "close_price", "name", "symbol", "ma7", "ma30")
        .orderBy(F.asc_nulls_last("coin_id"), F.asc_nulls_last("price_date"))
    )


def coin_trend(prices: DataFrame, coins: DataFrame, coin_id: str = FLAGSHIP) -> DataFrame:
    """One asset's closes with strict 7- and 30-row means, in date order."""
    own = prices.where(F.col("coin_id") == coin_id).select("coin_id", "price_date", "close_price")
    rows = with_assets(with_strict_means(own), coins.where(F.col("coin_id") == coin_id))
    return rows.select("price_date", "close_price", "ma7", "ma30").orderBy(F.asc_nulls_last("price_date"))
