"""How closely the daily returns of two assets move together, for all pairs of assets.

Assets are dealt to blocks, and each pair of blocks is compared in one task.  So a return is
sent once for each block, not once for each other asset, and no task holds more than the
series of two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.returns import daily_returns

#: Assets in a block, on average.
BLOCK = 64
SCHEMA = "coin_id_a string, coin_id_b string, n_shared long, correlation double"


def _matrix(coins: np.ndarray, days: np.ndarray, returns: np.ndarray, calendar: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Ids and their returns, a column for each asset and a row for each day, NaN where there is none."""
    names, column = np.unique(coins, return_inverse=True)
    out = np.full((len(calendar), len(names)), np.nan)
    out[np.searchsorted(calendar, days), column] = returns
    return names.tolist(), out


def _correlated(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared days of one series with each of the others, and their correlation (NaN if one is constant)."""
    shared = ~np.isnan(others) & ~np.isnan(one)[:, None]
    count = shared.sum(axis=0)
    x, y = np.where(shared, one[:, None], 0.0), np.where(shared, others, 0.0)
    constant = np.zeros(len(count), bool)
    for values in (x, y):
        low, high = np.where(shared, values, np.inf).min(axis=0), np.where(shared, values, -np.inf).max(axis=0)
        constant |= low >= high
    size = np.maximum(count, 1)
    x, y = np.where(shared, x - x.sum(axis=0) / size, 0.0), np.where(shared, y - y.sum(axis=0) / size, 0.0)
    spread = np.sqrt((x * x).sum(axis=0)) * np.sqrt((y * y).sum(axis=0))
    found = np.clip((x * y).sum(axis=0) / np.where(spread > 0, spread, 1.0), -1, 1)
    return count, np.where(constant | (spread == 0), np.nan, found)


def _compare(rows: pa.Table) -> Iterator[tuple]:
    coins, days, returns, block = (rows.column(name).to_numpy() for name in ("coin_id", "day", "daily_return_pct", "block"))
    calendar = np.unique(days)
    first = block == rows.column("low")[0].as_py()
    names, series = _matrix(coins[first], days[first], returns[first], calendar)
    within = first.all()
    others, other_series = (names, series) if within else _matrix(coins[~first], days[~first], returns[~first], calendar)
    for i, name in enumerate(names):
        start = i + 1 if within else 0
        if start < len(others):
            count, found = _correlated(series[:, i], other_series[:, start:])
            for other, n, value in zip(others[start:], count.tolist(), found.tolist()):
                if n >= 2:
                    # UTF-8 sorts like code points.
                    yield *sorted((name, other)), n, None if np.isnan(value) else value


def return_correlations(prices: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of assets over the dates on which both have a return.

    Pairs with fewer than two such dates are left out; a constant series gives NULL.
    """
    returns = daily_returns(prices).filter("daily_return_pct is not null")
    blocks = prices.agg(F.ceil(F.count_distinct("coin_id") / BLOCK)).first()[0] or 1
    dealt = returns.select(
        "coin_id", F.unix_date("price_date").alias("day"), "daily_return_pct", F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).alias("block")
    )
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")

    def compare(rows: pa.Table) -> pa.Table:
        columns = list(zip(*_compare(rows))) or [[]] * 4
        kinds = (pa.string(), pa.string(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["coin_id_a", "coin_id_b", "n_shared", "correlation"])

    return pairs.groupBy("low", "high").applyInArrow(compare, SCHEMA)
