"""Blocks of assets give the same pairs as one block."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np

from pricelake import schemas
from pricelake.operators import correlation


def test_every_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK", 3)
    pick, start, series = random.Random(4), dt.date(2024, 1, 1), {}
    for coin in ["Z", "a", "é", *(f"c{i}" for i in range(8))]:
        series[coin] = {day: 1 + pick.random() for day in pick.sample(range(40), pick.choice([8, 15, 30]))}
    series["flat"] = dict.fromkeys(range(40), 5.0)
    rows = [(1, coin, start + dt.timedelta(day), None, Decimal(f"{close:.8f}")) for coin, days in series.items() for day, close in days.items()]
    prices = spark.createDataFrame([(*row, None, None, None, None) for row in rows], schemas.DAILY_PRICES)
    returns = {}
    for coin, days in series.items():
        order = sorted(days)
        closes = [float(f"{days[day]:.8f}") for day in order]
        returns[coin] = {day: (new / old - 1) * 100 for day, old, new in zip(order[1:], closes, closes[1:])}
    expected = {}
    for a in returns:
        for b in returns:
            shared = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(shared) >= 2:
                value = None if "flat" in (a, b) else np.corrcoef([returns[a][d] for d in shared], [returns[b][d] for d in shared])[0, 1]
                expected[a, b] = (len(shared), value)
    found = correlation.return_correlations(prices).collect()
    assert len(found) == len(expected) > 20
    for row in found:
        n, value = expected[row.coin_id_a, row.coin_id_b]
        assert row.n_shared == n and (row.correlation is None if value is None else abs(row.correlation - value) < 1e-9)


def test_no_prices(spark):
    assert correlation.return_correlations(spark.createDataFrame([], schemas.DAILY_PRICES)).collect() == []
