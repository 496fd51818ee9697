"""Event studies: closes around market-wide dated events.

Offsets are calendar days: a close is taken only from a row dated exactly
`event_date + k`, with no nearest-date fallback.  Every lookup is an
equi-join on the date, never a range or as-of join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.series import as_double, pct_change_rounded
from pricelake.operators.trend import FLAGSHIP

WINDOW_DAYS = 30


def _closes_at(prices: DataFrame, keys: list[str], offset: int, name: str) -> DataFrame:
    """Closes re-keyed so that joining on `event_date` finds the close `offset`
    days from the event."""
    return prices.select(
        *keys, F.date_sub("price_date", offset).alias("event_date"), F.col("close_price").alias(name)
    )


def event_window(
    events: DataFrame, prices: DataFrame, coin_id: str = FLAGSHIP, days: int = WINDOW_DAYS
) -> DataFrame:
    """For one asset and every event: closes at -days, 0 and +days and the change."""
    series = prices.where(F.col("coin_id") == coin_id).select("price_date", "close_price")
    out = events.select("event_id", "event_name", "event_type", "event_date")
    for offset, name in ((-days, "price_30d_before"), (0, "price_on_event"), (days, "price_30d_after")):
        out = out.join(_closes_at(series, [], offset, name), "event_date", "left")
    return out.select(
        "event_name",
        "event_type",
        "event_date",
        "price_30d_before",
        "price_on_event",
        "price_30d_after",
        as_double(pct_change_rounded(F.col("price_30d_after"), F.col("price_30d_before"), 2)).alias(
            "pct_change_over_window"
        ),
    ).orderBy(F.asc_nulls_last("event_date"), F.asc_nulls_last("event_name"))


def event_day_move(events: DataFrame, prices: DataFrame, coin_id: str = FLAGSHIP) -> DataFrame:
    """For one asset: close on each event day that has one, against the day before."""
    series = prices.where(F.col("coin_id") == coin_id).select("price_date", "close_price")
    return _day_moves(events, series, []).select(
        "event_name", "event_date", "price_on_event", "price_day_before", "single_day_drop_pct"
    ).orderBy(F.asc_nulls_last("single_day_drop_pct"), F.asc_nulls_last("event_date"), F.asc_nulls_last("event_name"))


def _day_moves(events: DataFrame, series: DataFrame, keys: list[str]) -> DataFrame:
    on_day = _closes_at(series, keys, 0, "price_on_event").where(F.col("price_on_event").isNotNull())
    before = _closes_at(series, keys, -1, "price_day_before")
    moved = events.select("event_id", "event_name", "event_date").join(on_day, "event_date")
    return moved.join(before, ["event_date", *keys], "left").withColumn(
        "single_day_drop_pct",
        as_double(pct_change_rounded(F.col("price_on_event"), F.col("price_day_before"), 2)),
    )


def event_day_move_all(events: DataFrame, prices: DataFrame) -> DataFrame:
    """The event-day move for every asset priced on the event day.

    Event -> price rows of that date is an equi-join on the date; the previous
    day's close is a second equi-join on (coin_id, date).
    """
    series = prices.select("coin_id", "price_date", "close_price")
    return _day_moves(events, series, ["coin_id"]).select(
        "coin_id", "event_id", "event_name", "event_date", "price_on_event", "price_day_before", "single_day_drop_pct"
    )


def event_window_all(events: DataFrame, prices: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The window study for every asset with prices against every event.

    The result has one row per (asset, event) by definition, so its frame is
    the product of the priced assets (one row each) and the events.  Each event
    is expanded into its three dates, so prices join once, on the date.
    """
    series = prices.select("coin_id", "price_date", "close_price")
    ev = events.select("event_id", "event_name", "event_type", "event_date")
    names = {-days: "price_30d_before", 0: "price_on_event", days: "price_30d_after"}
    dates = F.explode(F.array(*map(F.lit, names))).alias("offset")
    around = ev.select("event_id", "event_date", dates)
    around = around.select("event_id", "offset", F.date_add("event_date", F.col("offset")).alias("price_date"))
    closes = series.join(around, "price_date").groupBy("coin_id", "event_id")
    closes = closes.agg(*(F.max(F.when(F.col("offset") == at, F.col("close_price"))).alias(n) for at, n in names.items()))
    pairs = series.select("coin_id").distinct().join(ev, how="cross").join(closes, ["coin_id", "event_id"], "left")
    return pairs.select(
        "coin_id",
        "event_id",
        "event_name",
        "event_type",
        "event_date",
        "price_30d_before",
        "price_on_event",
        "price_30d_after",
        as_double(pct_change_rounded(F.col("price_30d_after"), F.col("price_30d_before"), 2)).alias(
            "pct_change_over_window"
        ),
    )


def event_listing(events: DataFrame) -> DataFrame:
    """All events in date order with the display names Date, Event, Type."""
    return events.orderBy(F.asc_nulls_last("event_date"), F.asc_nulls_last("event_id")).select(
        F.col("event_date").alias("Date"), F.col("event_name").alias("Event"), F.col("event_type").alias("Type")
    )
