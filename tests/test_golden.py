"""Hand-derived answers on the edge fixture, row order included."""

import datetime as dt
from decimal import Decimal

import pytest

import fixtures as fx
from pricelake.operators import dashboard, events, returns, risk, scorecard, summary, trend


@pytest.fixture(scope="module")
def tabs(spark):
    return fx.coins_df(spark), fx.prices_df(spark), fx.events_df(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_coin_catalog(tabs):
    coins, _, _ = tabs
    assert [r[1] for r in rows(summary.coin_catalog(coins))] == ["Bitcoin", "Empty", "Ethereum", "Flat", "Solo"]


def test_data_coverage(tabs):
    coins, prices, _ = tabs
    got = rows(summary.data_coverage(prices, coins))
    assert got == [
        ("Bitcoin", 10, dt.date(2023, 12, 29), dt.date(2024, 2, 27)),
        ("Ethereum", 5, dt.date(2024, 1, 28), dt.date(2024, 2, 1)),
        ("Flat", 3, dt.date(2024, 1, 28), dt.date(2024, 1, 30)),
        ("Solo", 1, dt.date(2024, 2, 27), dt.date(2024, 2, 27)),
    ]


def test_latest_snapshot_drops_stale(tabs):
    coins, prices, _ = tabs
    got = rows(summary.latest_snapshot(prices, coins))
    assert [(r[0], r[3]) for r in got] == [("Bitcoin", Decimal("125")), ("Solo", Decimal("5"))]


def test_price_summary_rounds_half_up(tabs):
    coins, prices, _ = tabs
    got = rows(summary.price_summary(prices, coins))
    assert got == [
        ("Bitcoin", 104.19, 125.0, 80.0),
        ("Ethereum", 10.23, 12.0, 9.0),
        ("Solo", 5.0, 5.0, 5.0),
        ("Flat", 1.0, 1.0, 1.0),
    ]


def test_best_worst_day(tabs):
    coins, prices, _ = tabs
    assert rows(returns.best_worst_day(prices, coins)) == [
        ("Bitcoin", 25.0, -25.0),
        ("Ethereum", 10.0, -25.0),
        ("Flat", 0.0, 0.0),
    ]


def test_up_down_days_flat_in_denominator(tabs):
    coins, prices, _ = tabs
    assert rows(returns.up_down_days(prices, coins)) == [
        ("Bitcoin", 6, 2, 66.7),
        ("Ethereum", 1, 1, 50.0),
        ("Flat", 0, 0, 0.0),
    ]


def test_large_drop_counts_rounded_minus_five(tabs):
    coins, prices, _ = tabs
    assert rows(returns.large_drop_days(prices, coins)) == [("Bitcoin", 2), ("Ethereum", 1)]


def test_monthly_avg_return(tabs):
    coins, prices, _ = tabs
    assert rows(returns.monthly_avg_return(prices, coins)) == [
        ("Bitcoin", "2023-12", None),
        ("Bitcoin", "2024-01", 7.5),
        ("Bitcoin", "2024-02", 4.92),
        ("Ethereum", "2024-01", -25.0),
        ("Ethereum", "2024-02", 10.0),
        ("Flat", "2024-01", 0.0),
        ("Solo", "2024-02", None),
    ]


def test_volatility(tabs):
    coins, prices, _ = tabs
    assert rows(risk.volatility(prices, coins)) == [
        ("Ethereum", 24.7487, 472.82),
        ("Bitcoin", 14.4996, 277.02),
        ("Flat", 0.0, 0.0),
    ]


def test_sharpe_null_first(tabs):
    coins, prices, _ = tabs
    assert rows(risk.sharpe_ratio(prices, coins)) == [("Flat", None), ("Bitcoin", 7.9958), ("Ethereum", -5.7897)]


def test_max_drawdown(tabs):
    coins, prices, _ = tabs
    assert rows(risk.max_drawdown(prices, coins)) == [
        ("Bitcoin", -25.0),
        ("Ethereum", -25.0),
        ("Flat", 0.0),
        ("Solo", 0.0),
    ]


def test_moving_averages_partial_windows(tabs):
    _, prices, _ = tabs
    got = rows(trend.moving_averages(prices, "bitcoin"))
    assert [r[2] for r in got] == [80.0, 90.0, 96.67, 98.63, 99.8, 103.17, 101.29, 104.0, 105.27, 107.42]
    assert [r[3] for r in got] == [80.0, 90.0, 96.67, 98.63, 99.8, 103.17, 101.29, 101.0, 101.88, 104.19]


def test_strict_moving_averages_need_full_window(tabs):
    coins, prices, _ = tabs
    got = rows(trend.coin_trend(prices, coins, "bitcoin"))
    ma7 = [None if r[2] is None else round(r[2], 6) for r in got]
    assert ma7 == [None] * 6 + [101.287286, 104.001571, 105.273, 107.415857]
    assert all(r[3] is None for r in got)
    eth = rows(trend.coin_trend(prices, coins, "ethereum"))
    assert all(r[2] is None for r in eth)


def test_week_over_week(tabs):
    coins, prices, _ = tabs
    btc = [r for r in rows(returns.week_over_week(prices, coins)) if r[0] == "Bitcoin"]
    assert [r[3] for r in btc] == [None] * 7 + [80.0, 100.0, 110.0]
    assert [r[4] for r in btc] == [None] * 7 + [23.75, 8.9, 13.64]


def test_event_window(tabs):
    _, prices, evs = tabs
    got = rows(events.event_window(evs, prices, "bitcoin"))
    assert [(r[0], r[3], r[4], r[5], r[6]) for r in got] == [
        ("Out of range", None, None, None, None),
        ("Full window", Decimal("80"), Decimal("100"), Decimal("125"), 56.25),
        ("Down day", None, Decimal("104.5055"), None, None),
        ("Up day", None, Decimal("120"), None, None),
        ("In gap", None, None, None, None),
    ]


def test_event_day_move(tabs):
    _, prices, evs = tabs
    got = rows(events.event_day_move(evs, prices, "bitcoin"))
    assert [(r[0], r[2], r[3], r[4]) for r in got] == [
        ("Down day", Decimal("104.5055"), Decimal("110"), -5.0),
        ("Up day", Decimal("120"), Decimal("104.5055"), 14.83),
        ("Full window", Decimal("100"), None, None),
    ]


def test_latest_change_keeps_stale(tabs):
    coins, prices, _ = tabs
    got = {r[0]: (r[4], None if r[5] is None else round(r[5], 2)) for r in rows(dashboard.latest_change(prices, coins))}
    assert got == {
        "bitcoin": (Decimal("125"), 14.78),
        "ethereum": (Decimal("9.9"), 10.0),
        "flat": (Decimal("1"), 0.0),
        "solo": (Decimal("5"), None),
    }


def test_quote_summary_strings(spark):
    coins = fx.coins_df(spark, [("a", "Velqora", "VQR", None), ("b", "Bee", "B", None)])
    prices = fx.prices_df(
        spark, {"a": [("2024-01-01", "40000"), ("2024-01-02", "41234.495")], "b": [("2024-01-01", "0.004")]}
    )
    got = {r[0]: r[1:] for r in rows(dashboard.quote_summary(prices, coins))}
    assert got["a"] == ("Velqora (VQR)", "$41,234.50", "+3.09% today")
    assert got["b"] == ("Bee (B)", "$0.00", None)


def test_shared_names_pool(spark):
    coins = fx.coins_df(spark, [("x1", "Twin", "TW1", None), ("x2", "Twin", "TW2", None)])
    prices = fx.prices_df(spark, {"x1": [("2024-01-01", "10"), ("2024-01-02", "20")], "x2": [("2024-01-03", "1")]})
    # Returns never cross coin_ids: x2's only row has no return.
    assert rows(returns.best_worst_day(prices, coins)) == [("Twin", 100.0, 100.0)]
    assert rows(summary.data_coverage(prices, coins))[0][1] == 3


def test_zero_close_gives_null_return(spark):
    coins = fx.coins_df(spark, [("z", "Zed", "Z", None)])
    prices = fx.prices_df(spark, {"z": [("2024-01-01", "0"), ("2024-01-02", "1"), ("2024-01-03", "2")]})
    assert rows(returns.best_worst_day(prices, coins)) == [("Zed", 100.0, 100.0)]
    dd = rows(risk.max_drawdown(prices, coins))
    assert dd == [("Zed", 0.0)]


def test_scorecard_and_risk_report_agree_with_parts(tabs):
    coins, prices, _ = tabs
    card = {r[0]: r for r in rows(scorecard.coin_scorecard(prices, coins))}
    assert card["Bitcoin"][1:] == (10, dt.date(2023, 12, 29), dt.date(2024, 2, 27), 104.19, 25.0, -25.0, 66.7, 2)
    assert card["Solo"][5:] == (None, None, None, 0)
    rep = {r[0]: r for r in rows(risk.risk_report(prices, coins))}
    assert rep["Flat"][1:] == (0.0, 0.0, None, 0.0)
    assert rep["Solo"][1:] == (None, None, None, 0.0)
