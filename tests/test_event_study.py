"""Backtests and event studies on series with known answers."""

import datetime as dt
from decimal import Decimal

from pricelake import schemas
from pricelake.operators.backtest import crossover_backtest
from pricelake.operators.event_study import event_study

START = dt.date(2024, 1, 1)


def _prices(spark, series):
    rows = [
        (1, coin, START + dt.timedelta(days=day), None, Decimal(f"{close:.8f}"), None, None, None, Decimal(100))
        for coin, closes in series.items()
        for day, close in enumerate(closes)
    ]
    return spark.createDataFrame(rows, schemas.DAILY_PRICES)


def test_equal_averages_hold_cash_and_zero_closes_do_not_count(spark):
    series = {"flat": [5.0] * 31, "short": [1.0] * 30, "up": [0.0, *range(1, 33)], "zeros": [0.0] * 40}
    found = {r.coin_id: r for r in crossover_backtest(_prices(spark, series)).collect()}
    assert found.keys() == {"flat", "up"}
    flat, up = found["flat"], found["up"]
    assert (flat.n_trades, flat.n_held, flat.strategy_return_pct, flat.hold_return_pct) == (0, 0, 0, 0)
    assert (up.first_date, up.n_trades, up.n_held) == (START + dt.timedelta(days=30), 1, 2)
    assert abs(up.strategy_return_pct - (32 / 30 - 1) * 100) < 1e-9 and abs(up.hold_return_pct - up.strategy_return_pct) < 1e-9


def test_an_asset_that_is_the_market_has_no_scatter(spark):
    closes = [100 + day % 7 + day % 3 for day in range(200)]
    events = [(1, START + dt.timedelta(days=160), "a", None), (2, START + dt.timedelta(days=160), "a", None), (3, START, "early", None)]
    events = spark.createDataFrame(events, schemas.MARKET_EVENTS)
    coins = spark.createDataFrame([("only", "Only", "O", None)], schemas.COINS)
    found = event_study(events, _prices(spark, {"only": closes}), coins).collect()
    assert sorted(r.event_id for r in found) == [1, 2]
    for row in found:
        assert (row.n_window, row.n_estimation, row.t_stat) == (61, 120, None)
        assert abs(row.beta - 1) < 1e-9 and abs(row.abnormal_pct) < 1e-9
    still = _prices(spark, {"only": [7.0] * 200})
    assert event_study(events, still, coins).collect() == []
