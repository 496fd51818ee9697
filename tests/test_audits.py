"""Checks of stored tables, and tail percentiles of returns, against known answers."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import types as T

from pricelake import schemas
from pricelake.operators import constraints, quantiles
from pricelake.plans import analytics, ingestion


def nullable(schema: T.StructType) -> T.StructType:
    """The columns as Parquet files hand them over: any of them may be null."""
    return T.StructType([T.StructField(field.name, field.dataType) for field in schema])


def test_every_broken_rule_is_listed(spark):
    day = dt.date(2024, 1, 1)
    price = lambda price_id, coin, date: tuple(
        {"price_id": price_id, "coin_id": coin, "price_date": date}.get(name) for name in schemas.DAILY_PRICES.names
    )
    coins = [("a", "A", "AAA", None), ("a", "A", "AAA", None), ("b", None, "much too long", None), (None, "C", "C", None)]
    prices = [price(1, "a", day), price(1, "a", day), price(2, "gone", day), price(3, "gone", None), price(None, None, day)]
    events = [(1, day, "x" * 201, None), (1, None, "y", "z" * 51)]
    found = constraints.audit_stored_constraints(
        spark.createDataFrame(coins, nullable(schemas.COINS)),
        spark.createDataFrame(prices, nullable(schemas.DAILY_PRICES)),
        spark.createDataFrame(events, nullable(schemas.MARKET_EVENTS)),
    )
    assert {tuple(row) for row in found.collect()} == {
        ("coins", "primary_key", "coin_id", "a", 2),
        ("coins", "not_null", "coin_id", None, 1),
        ("coins", "not_null", "name", None, 1),
        ("coins", "length", "symbol", None, 1),
        ("daily_prices", "primary_key", "price_id", "1", 2),
        ("daily_prices", "unique", "coin_id,price_date", "a|2024-01-01", 2),
        ("daily_prices", "not_null", "price_id", None, 1),
        ("daily_prices", "not_null", "coin_id", None, 1),
        ("daily_prices", "not_null", "price_date", None, 1),
        ("daily_prices", "foreign_key", "coin_id", "gone", 2),
        ("market_events", "primary_key", "event_id", "1", 2),
        ("market_events", "not_null", "event_date", None, 1),
        ("market_events", "length", "event_name", None, 1),
        ("market_events", "length", "event_type", None, 1),
    }


def test_clean_tables_break_no_rule(spark, sf001):
    assert ingestion.audit_stored_constraints(spark, sf001).count() == 0


def test_percentiles_are_returns_of_about_that_rank(spark, sf001):
    returns = defaultdict(list)
    for row in analytics.daily_returns(spark, sf001).where("daily_return_pct is not null").collect():
        returns[row.coin_id].append(row.daily_return_pct)
    found = {row.coin_id: row for row in analytics.return_quantiles_approx(spark, sf001).collect()}
    assert found.keys() == returns.keys()
    for coin, values in returns.items():
        row = found[coin]
        assert row.n_returns == len(values)
        for share, value in zip(quantiles.QUANTILES, row[2:]):
            below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
            assert value in values
            assert below - 1 <= share * len(values) <= up_to + 1


def test_percentiles_of_few_prices(spark):
    day = dt.date(2024, 1, 1)
    closes = {"one": ["5"], "two": ["100", "110"], "gap": ["1", None, "2"]}
    rows = []
    for coin, some in closes.items():
        for i, close in enumerate(some):
            known = {"coin_id": coin, "price_date": day + dt.timedelta(i), "close_price": close and Decimal(close)}
            rows.append(tuple(known.get(name) for name in schemas.DAILY_PRICES.names))
    found = quantiles.return_quantiles_approx(spark.createDataFrame(rows, nullable(schemas.DAILY_PRICES))).collect()
    assert [(r.coin_id, r.n_returns, {round(float(v), 9) for v in r[2:]}) for r in found] == [("two", 1, {10.0})]
