"""Per-asset time-series expressions over windows in date order.

Windows partition by `coin_id`; every lag, running peak and trailing mean over
one DataFrame shares a single exchange and sort.  No series can grow hot: an
asset has at most one row for each date, so even a century of prices is some
36,000 small rows, whatever the number of assets.

"Previous row" always means the previous stored row of the same asset,
whatever the calendar gap; nothing here fills missing dates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def over_series(prices: DataFrame, *cols: Column) -> DataFrame:
    """The stored rows (coin_id, price_date, close_price) with `cols`, window
    columns over `by_coin()`."""
    return prices.select("coin_id", "price_date", "close_price", *cols)


def by_coin() -> WindowSpec:
    """The per-asset window in date order."""
    return Window.partitionBy("coin_id").orderBy("price_date")


def trailing(n: int) -> WindowSpec:
    """This row and the n - 1 rows before it in the same series."""
    return by_coin().rowsBetween(1 - n, Window.currentRow)


def to_date_so_far() -> WindowSpec:
    """Every row of the series up to and including this one."""
    return by_coin().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def prev_close(offset: int = 1) -> Column:
    """Close of the row `offset` rows earlier in the same series."""
    return F.lag("close_price", offset).over(by_coin())


def running_peak() -> Column:
    """Largest non-NULL close on this or any earlier row of the series."""
    return F.max("close_price").over(to_date_so_far())


def ratio_change(new: Column, old: Column) -> Column:
    """(new - old) / old, exact in decimals; NULL on a NULL input or zero base.

    On `decimal(18,8)` closes the result is `decimal(38,19)`.  `try_divide`
    keeps one zero price from aborting a whole job.
    """
    return F.try_divide(new - old, old)


def pct_change(new: Column, old: Column) -> Column:
    """Unrounded percent change as a decimal."""
    return ratio_change(new, old) * F.lit(100)


def pct_change_rounded(new: Column, old: Column, digits: int = 2) -> Column:
    """Percent change rounded half away from zero to `digits` decimals.

    The ratio is rounded to `digits + 2` places before scaling by 100, so only
    one rounding step happens after the exact 19-digit quotient.
    """
    return F.round(ratio_change(new, old), digits + 2) * F.lit(100)


def as_double(c: Column) -> Column:
    """Decimal result to the double the reports expose."""
    return c.cast("double")
