"""Volatility, Sharpe ratio and drawdown.

Statistics are over the non-NULL unrounded one-row returns of each asset
name.  Standard deviations are sample deviations in double precision; a name
whose returns are all exactly equal gets a deviation of exactly 0 (merged
partial aggregates can otherwise leave a residue near 1e-16 that would turn a
NULL Sharpe ratio into a huge number).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import round_double
from pricelake.functions.series import as_double, over_series, pct_change, pct_change_rounded, prev_close, running_peak, trailing
from pricelake.operators.assets import with_assets
from pricelake.operators.returns import daily_returns

PERIODS_PER_YEAR = 365


def _return_moments(ret: Column) -> list[Column]:
    """Aggregates over a percent-return column: sample deviation (exactly 0 for
    constant returns) and the mean."""
    dev = F.when(F.min(ret) == F.max(ret), F.when(F.count(ret) > 1, F.lit(0.0))).otherwise(
        F.stddev_samp(ret.cast("double"))
    )
    return [dev.alias("dev"), F.avg(ret).cast("double").alias("mean")]


def _volatility_cols(periods: int) -> list[Column]:
    return [
        round_double(F.col("dev"), 4).alias("daily_volatility_pct"),
        round_double(F.col("dev") * F.lit(math.sqrt(periods)), 2).alias("annualised_volatility_pct"),
    ]


def _sharpe_col(periods: int) -> Column:
    ratio = F.when(F.col("dev") != 0, F.col("mean") / F.col("dev") * F.lit(math.sqrt(periods)))
    return round_double(ratio, 4).alias("sharpe_ratio")


def _named_returns(prices: DataFrame, coins: DataFrame) -> DataFrame:
    rets = over_series(prices, prev_close().alias("prev")).select(
        "coin_id", pct_change(F.col("close_price"), F.col("prev")).alias("ret")
    )
    return with_assets(rets.where(F.col("ret").isNotNull()), coins, "name")


def volatility(prices: DataFrame, coins: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per name: daily and annualised sample deviation of percent returns."""
    return (
        _named_returns(prices, coins)
        .groupBy("name")
        .agg(*_return_moments(F.col("ret")))
        .select("name", *_volatility_cols(periods))
        .orderBy(F.desc_nulls_first("annualised_volatility_pct"), F.asc_nulls_last("name"))
    )


def sharpe_ratio(prices: DataFrame, coins: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per name: mean return / sample deviation * sqrt(periods); no risk-free rate."""
    return (
        _named_returns(prices, coins)
        .groupBy("name")
        .agg(*_return_moments(F.col("ret")))
        .select("name", _sharpe_col(periods))
        .orderBy(F.desc_nulls_first("sharpe_ratio"), F.asc_nulls_last("name"))
    )


def drawdown_series(prices: DataFrame) -> DataFrame:
    """Every row with its series' running peak close and unrounded drawdown."""
    rows = over_series(prices, running_peak().alias("running_peak"))
    return rows.select(
        "coin_id",
        "price_date",
        "close_price",
        "running_peak",
        as_double(pct_change(F.col("close_price"), F.col("running_peak"))).alias("drawdown_pct"),
    )


def max_drawdown(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Per name: worst per-row drawdown from the running peak, rounded per row."""
    rows = over_series(prices, running_peak().alias("peak")).select(
        "coin_id", pct_change_rounded(F.col("close_price"), F.col("peak"), 2).alias("dd")
    )
    return (
        with_assets(rows, coins, "name")
        .groupBy("name")
        .agg(as_double(F.min("dd")).alias("max_drawdown_pct"))
        .orderBy(F.asc_nulls_last("max_drawdown_pct"), F.asc_nulls_last("name"))
    )


def risk_report(prices: DataFrame, coins: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """One row per name with volatility, Sharpe ratio and maximum drawdown.

    One window pass yields both the previous close and the running peak, and
    one aggregation yields all four figures, instead of joining three results.
    """
    rows = over_series(prices, prev_close().alias("prev"), running_peak().alias("peak")).select(
        "coin_id",
        pct_change(F.col("close_price"), F.col("prev")).alias("ret"),
        pct_change_rounded(F.col("close_price"), F.col("peak"), 2).alias("dd"),
    )
    return (
        with_assets(rows, coins, "name")
        .groupBy("name")
        .agg(*_return_moments(F.col("ret")), F.min("dd").alias("dd"))
        .select(
            "name",
            *_volatility_cols(periods),
            _sharpe_col(periods),
            as_double(F.col("dd")).alias("max_drawdown_pct"),
        )
        .orderBy(F.asc_nulls_last("name"))
    )


def rolling_volatility(prices: DataFrame, window: int = 30) -> DataFrame:
    """Per row the sample standard deviation of the last `window` returns, NULL unless all are there."""
    rets = daily_returns(prices)
    ret, rows = F.col("daily_return_pct"), trailing(window)
    spread = F.when(F.min(ret).over(rows) == F.max(ret).over(rows), F.lit(0.0)).otherwise(F.stddev_samp(ret).over(rows))
    return rets.select("coin_id", "price_date", F.when(F.count(ret).over(rows) == window, spread).alias("vol30"))
