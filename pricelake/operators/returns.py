"""One-row returns and the statistics built on them.

Returns are taken per `coin_id` over the whole series first, then joined to
asset names and aggregated; a NULL close makes its own return and the next one
NULL, and a zero previous close gives NULL rather than failing the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import round_double, share_pct
from pricelake.functions.series import as_double, over_series, pct_change, pct_change_rounded, prev_close
from pricelake.operators.assets import with_assets

LARGE_DROP_THRESHOLD = -5
WEEK_OFFSET = 7


def with_returns(prices: DataFrame) -> DataFrame:
    """coin_id, price_date, close_price plus `prev_close` (previous row's close)."""
    return over_series(prices, prev_close().alias("prev_close"))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Every price row with its previous row's close and unrounded percent return."""
    return with_returns(prices).select(
        "coin_id",
        "price_date",
        "close_price",
        "prev_close",
        as_double(pct_change(F.col("close_price"), F.col("prev_close"))).alias("daily_return_pct"),
    )


def best_worst_day(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Per name: best and worst per-row percent return, each rounded per row."""
    rets = with_returns(prices).select(
        "coin_id", pct_change_rounded(F.col("close_price"), F.col("prev_close"), 2).alias("ret")
    )
    return (
        with_assets(rets.where(F.col("ret").isNotNull()), coins, "name")
        .groupBy("name")
        .agg(as_double(F.max("ret")).alias("best_day_pct"), as_double(F.min("ret")).alias("worst_day_pct"))
        .orderBy(F.desc_nulls_first("best_day_pct"), F.asc_nulls_last("name"))
    )


def up_down_days(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Per name: rows that rose, rows that fell, and the rising share (flat rows
    count in the total only)."""
    changes = with_returns(prices).select(
        "coin_id", (F.col("close_price") - F.col("prev_close")).alias("change")
    )
    return (
        with_assets(changes.where(F.col("change").isNotNull()), coins, "name")
        .groupBy("name")
        .agg(
            F.count_if(F.col("change") > 0).alias("positive_days"),
            F.count_if(F.col("change") < 0).alias("negative_days"),
            F.count("change").alias("total"),
        )
        .select(
            "name",
            "positive_days",
            "negative_days",
            share_pct(F.col("positive_days"), F.col("total"), 1).alias("positive_day_pct"),
        )
        .orderBy(F.desc_nulls_first("positive_day_pct"), F.asc_nulls_last("name"))
    )


def large_drop_days(prices: DataFrame, coins: DataFrame, threshold: float = LARGE_DROP_THRESHOLD) -> DataFrame:
    """Per name: rows whose return, rounded to 2 decimals, is at most `threshold`."""
    rets = with_returns(prices).select(
        "coin_id", pct_change_rounded(F.col("close_price"), F.col("prev_close"), 2).alias("ret")
    )
    return (
        with_assets(rets.where(F.col("ret") <= F.lit(threshold)), coins, "name")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("days_dropped_5pct_or_more"))
        .orderBy(F.desc_nulls_first("days_dropped_5pct_or_more"), F.asc_nulls_last("name"))
    )


def monthly_avg_return(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Per name and yyyy-MM month: mean of the unrounded daily percent returns.

    Returns are taken over the whole series before grouping, so a month's first
    return is against the previous month's last row.  A month with no return
    stays, with NULL.
    """
    rets = with_returns(prices).select(
        "coin_id",
        F.date_format("price_date", "yyyy-MM").alias("month"),
        pct_change(F.col("close_price"), F.col("prev_close")).alias("ret"),
    )
    return (
        with_assets(rets, coins, "name")
        .groupBy("name", "month")
        .agg(round_double(F.avg("ret"), 2).alias("avg_monthly_return_pct"))
        .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("month"))
    )


def week_over_week(prices: DataFrame, coins: DataFrame, offset: int = WEEK_OFFSET) -> DataFrame:
    """Every row with the close `offset` rows earlier and the percent change."""
    rows = over_series(prices, prev_close(offset).alias("earlier"))
    return (
        with_assets(rows, coins, "name")
        .orderBy(F.asc_nulls_last("coin_id"), F.asc_nulls_last("price_date"))
        .select(
            "name",
            "price_date",
            "close_price",
            round_double(F.col("earlier"), 2).alias("price_7days_ago"),
            as_double(pct_change_rounded(F.col("close_price"), F.col("earlier"), 2)).alias("wow_pct_change"),
        )
    )
