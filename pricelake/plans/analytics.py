"""Analytical queries over the stored tables under `root`.

Each function takes a SparkSession and the folder holding `coins`,
`daily_prices` and `market_events` as Parquet, and returns a lazy DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import (
    backtest,
    calendar,
    correlation,
    dashboard,
    event_study as studies,
    events,
    market,
    quantiles,
    returns,
    risk,
    scorecard,
    summary,
    trend,
)
from pricelake.sources import tables


def coin_catalog(spark: SparkSession, root: str) -> DataFrame:
    return summary.coin_catalog(tables.coins(spark, root))


def data_coverage(spark: SparkSession, root: str) -> DataFrame:
    return summary.data_coverage(tables.daily_prices(spark, root), tables.coins(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return summary.latest_snapshot(tables.daily_prices(spark, root), tables.coins(spark, root))


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.price_summary(tables.daily_prices(spark, root), tables.coins(spark, root))


def best_worst_day(spark: SparkSession, root: str) -> DataFrame:
    return returns.best_worst_day(tables.daily_prices(spark, root), tables.coins(spark, root))


def up_down_days(spark: SparkSession, root: str) -> DataFrame:
    return returns.up_down_days(tables.daily_prices(spark, root), tables.coins(spark, root))


def large_drop_days(spark: SparkSession, root: str) -> DataFrame:
    return returns.large_drop_days(tables.daily_prices(spark, root), tables.coins(spark, root))


def monthly_avg_return(spark: SparkSession, root: str) -> DataFrame:
    return returns.monthly_avg_return(tables.daily_prices(spark, root), tables.coins(spark, root))


def volatility(spark: SparkSession, root: str) -> DataFrame:
    return risk.volatility(tables.daily_prices(spark, root), tables.coins(spark, root))


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    return risk.sharpe_ratio(tables.daily_prices(spark, root), tables.coins(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return risk.max_drawdown(tables.daily_prices(spark, root), tables.coins(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return trend.moving_averages(tables.daily_prices(spark, root))


def week_over_week(spark: SparkSession, root: str) -> DataFrame:
    return returns.week_over_week(tables.daily_prices(spark, root), tables.coins(spark, root))


def event_window(spark: SparkSession, root: str) -> DataFrame:
    return events.event_window(tables.market_events(spark, root), tables.daily_prices(spark, root))


def event_day_move(spark: SparkSession, root: str) -> DataFrame:
    return events.event_day_move(tables.market_events(spark, root), tables.daily_prices(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.daily_returns(tables.daily_prices(spark, root))


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    return risk.drawdown_series(tables.daily_prices(spark, root))


def moving_averages_all(spark: SparkSession, root: str) -> DataFrame:
    return trend.moving_averages_all(tables.daily_prices(spark, root))


def event_window_all(spark: SparkSession, root: str) -> DataFrame:
    return events.event_window_all(tables.market_events(spark, root), tables.daily_prices(spark, root))


def event_day_move_all(spark: SparkSession, root: str) -> DataFrame:
    return events.event_day_move_all(tables.market_events(spark, root), tables.daily_prices(spark, root))


def risk_report(spark: SparkSession, root: str) -> DataFrame:
    return risk.risk_report(tables.daily_prices(spark, root), tables.coins(spark, root))


def coin_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecard.coin_scorecard(tables.daily_prices(spark, root), tables.coins(spark, root))


def return_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.return_quantiles_approx(tables.daily_prices(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return trend.price_history(tables.daily_prices(spark, root), tables.coins(spark, root))


def strict_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return trend.strict_moving_averages(tables.daily_prices(spark, root), tables.coins(spark, root))


def coin_trend(spark: SparkSession, root: str) -> DataFrame:
    return trend.coin_trend(tables.daily_prices(spark, root), tables.coins(spark, root))


def latest_change(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.latest_change(tables.daily_prices(spark, root), tables.coins(spark, root))


def quote_summary(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.quote_summary(tables.daily_prices(spark, root), tables.coins(spark, root))


def event_listing(spark: SparkSession, root: str) -> DataFrame:
    return events.event_listing(tables.market_events(spark, root))


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlation.return_correlations(tables.daily_prices(spark, root))


def market_index(spark: SparkSession, root: str) -> DataFrame:
    return market.market_index(tables.daily_prices(spark, root), tables.coins(spark, root))


def period_candles(spark: SparkSession, root: str) -> DataFrame:
    return calendar.period_candles(tables.daily_prices(spark, root))


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    return calendar.price_gaps(tables.daily_prices(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return risk.rolling_volatility(tables.daily_prices(spark, root))


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest.crossover_backtest(tables.daily_prices(spark, root))


def event_study(spark: SparkSession, root: str) -> DataFrame:
    return studies.event_study(tables.market_events(spark, root), tables.daily_prices(spark, root), tables.coins(spark, root))
