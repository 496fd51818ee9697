"""From landed responses to a typed batch of daily price rows.

decode -> merge_price_feeds (+ failed_polls) -> dedupe_daily_prices ->
conform_price_types.  Every step is keyed by `poll_id` or by
(`coin_id`, `price_date`); none depends on landing order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions.dates import utc_date_of
from pricelake.sources import responses


def _poll_status(ohlc: DataFrame, market: DataFrame) -> DataFrame:
    """One row per distinct candle poll with the state of both of its responses."""
    candles = responses.response_states(responses.parsed_candles(ohlc)).select(
        "poll_id",
        "coin_id",
        "fetched_at",
        F.col("status").alias("ohlc_status"),
        F.col("usable").alias("ohlc_ok"),
    )
    markets = responses.response_states(responses.parsed_markets(market)).select(
        "poll_id",
        F.lit(True).alias("market_seen"),
        F.col("status").alias("market_status"),
        F.col("usable").alias("market_ok"),
    )
    return candles.join(markets, "poll_id", "left")


def _first_failure() -> Column:
    return (
        F.when(F.col("ohlc_status").isNull(), F.lit("ohlc_no_response"))
        .when(F.col("ohlc_status") != 200, F.lit("ohlc_status"))
        .when(~F.col("ohlc_ok"), F.lit("ohlc_body"))
        .when(F.col("market_seen").isNull(), F.lit("market_missing"))
        .when(F.col("market_status").isNull(), F.lit("market_no_response"))
        .when(F.col("market_status") != 200, F.lit("market_status"))
        .when(~F.col("market_ok"), F.lit("market_body"))
    )


def failed_polls(ohlc: DataFrame, market: DataFrame) -> DataFrame:
    """Polls the merge skips, each with the first reason that applies."""
    return (
        _poll_status(ohlc, market)
        .select("poll_id", "coin_id", "fetched_at", _first_failure().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def usable_polls(ohlc: DataFrame, market: DataFrame) -> DataFrame:
    """One row for each poll whose responses are both usable, with their bodies `candles` and `market`."""
    candles = responses.usable_responses(responses.parsed_candles(ohlc))
    markets = responses.usable_responses(responses.parsed_markets(market))
    return candles.select("poll_id", "coin_id", "fetched_at", F.col("payload").alias("candles")).join(
        markets.select("poll_id", F.col("payload").alias("market")), "poll_id"
    )


def merge_price_feeds(ohlc: DataFrame, market: DataFrame) -> DataFrame:
    """Each usable poll's candles left-joined to its market pairs on the date.

    A candle with no pair that day gives one row with NULL market columns;
    market dates without a candle give nothing.  Polls are not combined here.

    Every body is parsed once.  A poll's candles and points are gathered by their
    date, which needs no shuffle after the one that brings its two responses together.
    """
    day = responses.points_by_date(usable_polls(ohlc, market), ["poll_id", "coin_id", "fetched_at"])
    candle, pair = F.col("candle"), F.col("pair")
    return (
        day.select("*", F.explode("candles").alias("candle"))
        .select("*", F.explode_outer(responses.paired("volumes", "caps")).alias("pair"))
        .select(
            "poll_id",
            "coin_id",
            "fetched_at",
            "price_date",
            candle["pos"].alias("candle_pos"),
            pair["market_pos"].alias("market_pos"),
            pair["cap_pos"].alias("cap_pos"),
            *(F.get(candle["item"], place).alias(name) for place, name in enumerate(responses.CANDLE_PRICES, 1)),
            pair["volume"].alias("volume"),
            pair["market_cap"].alias("market_cap"),
        )
    )


def dedupe_daily_prices(merged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (coin_id, price_date, *by): newest poll, then its first candle and pair.

    "Newest" is the latest `fetched_at`, ties to the larger `poll_id`; within
    the poll the smallest candle_pos, market_pos, cap_pos win.  Expressed as
    `max_by` over a struct key, so each task keeps one candidate per key before
    the shuffle and the result is the same for any input order.
    """
    rank = F.struct(
        F.col("fetched_at"),
        F.col("poll_id"),
        -F.col("candle_pos"),
        -F.col("market_pos"),
        -F.col("cap_pos"),
    )
    row = F.struct("poll_id", *schemas.MEASURES_FEED)
    return (
        merged.groupBy("coin_id", "price_date", *by)
        .agg(F.max_by(row, rank).alias("r"))
        .select("coin_id", "price_date", *by, *[F.col(f"r.{c}").alias(c) for c in ("poll_id", *schemas.MEASURES_FEED)])
    )


def _to_decimal(c: Column, dtype) -> tuple[Column, Column]:
    """Value rounded half away from zero to the column's scale, and its overflow flag.

    The double is converted from its shortest decimal text; NaN and infinities
    become NULL without counting as overflow.
    """
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    value = F.when(finite, c.try_cast(dtype))
    return value, finite & value.isNull()


def conform_price_types(deduped: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast feed rows to the stored decimal types, flagging values that do not fit."""
    cols, flags = [], []
    for name in schemas.PRICE_COLUMNS:
        v, o = _to_decimal(F.col(name), schemas.PRICE)
        cols.append(v.alias(name))
        flags.append(o)
    for name in schemas.AMOUNT_COLUMNS:
        v, o = _to_decimal(F.col(name), schemas.AMOUNT)
        cols.append(v.alias(name))
        flags.append(o)
    overflow = flags[0]
    for f in flags[1:]:
        overflow = overflow | f
    return deduped.select("coin_id", "price_date", *keep, *cols, overflow.alias("overflow"))


def failed_poll_summary(failed: DataFrame) -> DataFrame:
    """Number of skipped polls (`failed_polls`) per UTC fetch date and reason."""
    return failed.groupBy(utc_date_of(F.col("fetched_at")).alias("fetch_date"), "reason").agg(F.count("*").alias("n_polls"))


def feed_agreement(deduped: DataFrame, candles: DataFrame) -> DataFrame:
    """Each row of `dedupe_daily_prices` against the closes of all candles of its asset and date.

    Polls mostly repeat a day's close, so equal values are counted first and the exact median
    is taken from the counts.
    """
    keys = ["coin_id", "price_date"]
    counts = candles.filter("close_price is not null").groupBy(*keys, "close_price").agg(F.count("*").alias("n"))
    medians = counts.groupBy(*keys).agg(
        F.sum("n").alias("n_closes"), F.percentile("close_price", 0.5, F.col("n")).alias("median_close")
    )
    off = F.try_divide(F.col("close_price") - F.col("median_close"), F.col("median_close")) * 100
    return (
        deduped.select(*keys, "poll_id", "close_price")
        .join(medians, keys, "left")
        .select(*keys, "poll_id", "close_price", F.coalesce("n_closes", F.lit(0)).cast("long").alias("n_closes"), "median_close", off.alias("deviation_pct"))
    )
