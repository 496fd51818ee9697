"""Small hand-built tables with known answers (edge cases of the analytics)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from pricelake import schemas

D = dt.date


def _d(s):
    return dt.date.fromisoformat(s)


COINS = [
    ("bitcoin", "Bitcoin", "BTC", "Layer1"),
    ("ethereum", "Ethereum", "ETH", "Layer1"),
    ("flat", "Flat", "FLT", "Stablecoin"),
    ("solo", "Solo", "SOL", None),
    ("empty", "Empty", "EMP", "DeFi"),
]

CLOSES = {
    "bitcoin": [
        ("2023-12-29", "80"),
        ("2024-01-28", "100"),
        ("2024-01-29", "110"),
        ("2024-01-30", "104.5055"),
        ("2024-01-31", "104.5055"),
        ("2024-02-01", "120"),
        ("2024-02-03", "90"),
        ("2024-02-04", "99"),
        ("2024-02-05", "108.9"),
        ("2024-02-27", "125"),
    ],
    "ethereum": [
        ("2024-01-28", "10"),
        ("2024-01-29", None),
        ("2024-01-30", "12"),
        ("2024-01-31", "9"),
        ("2024-02-01", "9.9"),
    ],
    "flat": [("2024-01-28", "1"), ("2024-01-29", "1"), ("2024-01-30", "1")],
    "solo": [("2024-02-27", "5")],
}

EVENTS = [
    (1, "2020-05-11", "Out of range", None),
    (2, "2024-01-28", "Full window", "halving"),
    (3, "2024-01-30", "Down day", "crash"),
    (4, "2024-02-01", "Up day", "ath"),
    (5, "2024-02-02", "In gap", "regulation"),
]


def coins_df(spark: SparkSession, rows=COINS):
    return spark.createDataFrame(rows, schemas.COINS)


def prices_df(spark: SparkSession, closes=CLOSES):
    rows = []
    pid = 0
    # Rows are created out of date order on purpose.
    for coin, series in closes.items():
        for day, close in reversed(series):
            pid += 1
            rows.append(
                (pid, coin, _d(day), None, None if close is None else Decimal(close), None, None, None, None)
            )
    return spark.createDataFrame(rows, schemas.DAILY_PRICES).repartition(3)


def events_df(spark: SparkSession, rows=EVENTS):
    return spark.createDataFrame([(i, _d(d), n, t) for i, d, n, t in rows], schemas.MARKET_EVENTS)
