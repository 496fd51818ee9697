"""Exact means and rounding helpers.

Spark's `round` on decimals rounds half away from zero, which is the rule
every report uses.  Means are formed as an exact decimal sum over a count so a
value like 10.225 rounds to 10.23, never to 10.22 through a binary double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(c: Column) -> Column:
    """Mean of the non-NULL values of a decimal column, at >= 18 decimals."""
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def round_double(c: Column, digits: int) -> Column:
    """Round half away from zero, then expose as double."""
    return F.round(c, digits).cast("double")


def share_pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """part / whole * 100 rounded half away from zero, computed in decimals."""
    return F.round(
        F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)")),
        digits,
    ).cast("double")
