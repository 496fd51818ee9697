"""Series windows, also long ones, against plain Python.

The rows are built here: gaps, NULL closes and an asset with a single row.
"""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from pricelake.functions.series import over_series, prev_close, running_peak, trailing


# A window longer than any that the library's own series use.
LONG = 90


def _rows():
    rng = random.Random(7)
    out = []
    days = [dt.date(2019, 12, 31)]  # a year holding one row
    days += [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 9, 3)]  # a year of three rows
    days += [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(400)]  # runs into the next year
    days += [dt.date(2023, 6, 1)]
    for i, day in enumerate(days):
        close = None if i in (0, 4, 5, 30) or rng.random() < 0.05 else decimal.Decimal(rng.randint(1, 10**9)) / 10**4
        out.append(("long", day, close))
    out.append(("single", dt.date(2024, 1, 1), decimal.Decimal("3.5")))
    out += [("pair", dt.date(2022, 12, 31), decimal.Decimal("2")), ("pair", dt.date(2023, 1, 1), decimal.Decimal("1"))]
    return out


def _expected(rows):
    by_coin = {}
    for coin, day, close in sorted(rows, key=lambda r: (r[0], r[1])):
        by_coin.setdefault(coin, []).append((day, close))
    out = {}
    for coin, seq in by_coin.items():
        peak = None
        for i, (day, close) in enumerate(seq):
            if close is not None:
                peak = close if peak is None else max(peak, close)
            prev1 = seq[i - 1][1] if i >= 1 else None
            prev7 = seq[i - 7][1] if i >= 7 else None
            window = [c for _, c in seq[max(0, i - LONG + 1) : i + 1] if c is not None]
            count = len(window)
            out[(coin, day)] = (prev1, prev7, peak, count)
    return out


def test_windows_match_plain_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "coin_id string, price_date date, close_price decimal(18,8)")
    got = over_series(
        df,
        prev_close().alias("p1"),
        prev_close(7).alias("p7"),
        running_peak().alias("peak"),
        F.count("close_price").over(trailing(LONG)).alias("n"),
    ).collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["p1"], r["p7"], r["peak"], r["n"]) == expected[(r["coin_id"], r["price_date"])], r
