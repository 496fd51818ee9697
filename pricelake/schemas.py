"""Explicit schemas for the stored tables, landed responses and record batches.

Nothing is inferred: every reader binds columns by name to these types.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)
AMOUNT = T.DecimalType(24, 2)

COINS = T.StructType(
    [
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("category", T.StringType(), True),
    ]
)

DAILY_PRICES = T.StructType(
    [
        T.StructField("price_id", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("price_date", T.DateType(), False),
        T.StructField("open_price", PRICE, True),
        T.StructField("close_price", PRICE, True),
        T.StructField("high_price", PRICE, True),
        T.StructField("low_price", PRICE, True),
        T.StructField("volume", AMOUNT, True),
        T.StructField("market_cap", AMOUNT, True),
    ]
)

MARKET_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("event_date", T.DateType(), False),
        T.StructField("event_name", T.StringType(), False),
        T.StructField("event_type", T.StringType(), True),
    ]
)

# One landed API response per row, as written by the poller.
RESPONSES = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("requested_days", T.IntegerType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

COIN_LISTINGS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)

EVENT_LISTINGS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("event_date", T.StringType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
    ]
)

# JSON payload shapes.  A candle is [epoch_ms, open, high, low, close]; a
# market series point is [epoch_ms, value].  Other keys of the market object
# (such as `prices`) are ignored.
CANDLE_BODY = T.ArrayType(T.ArrayType(T.DoubleType()))
MARKET_BODY = T.StructType(
    [
        T.StructField("total_volumes", T.ArrayType(T.ArrayType(T.DoubleType())), True),
        T.StructField("market_caps", T.ArrayType(T.ArrayType(T.DoubleType())), True),
    ]
)

# Declared limits of the stored tables, in Unicode code points.
COIN_LENGTHS = {"coin_id": 50, "name": 100, "symbol": 10, "category": 50}
EVENT_LENGTHS = {"event_name": 200, "event_type": 50}

# Integer digits allowed by the stored decimal types.
PRICE_INT_DIGITS = 10
AMOUNT_INT_DIGITS = 22

PRICE_COLUMNS = ("open_price", "close_price", "high_price", "low_price")
AMOUNT_COLUMNS = ("volume", "market_cap")
MEASURES = ("open_price", "close_price", "high_price", "low_price", "volume", "market_cap")
# The same measures in the order a candle lists its prices.
MEASURES_FEED = ("open_price", "high_price", "low_price", "close_price", "volume", "market_cap")

STORED = {"coins": COINS, "daily_prices": DAILY_PRICES, "market_events": MARKET_EVENTS}
LANDED = {
    "ohlc_responses": RESPONSES,
    "market_responses": RESPONSES,
    "coin_listings": COIN_LISTINGS,
    "event_listings": EVENT_LISTINGS,
}
