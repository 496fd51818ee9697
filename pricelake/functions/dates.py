"""Session-time-zone independent date arithmetic.

Epoch milliseconds and timestamps are turned into UTC calendar dates by
integer arithmetic, so the result never shifts with
`spark.sql.session.timeZone`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def utc_date_from_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond number (double or long)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def parse_iso_date(s: Column) -> Column:
    """`YYYY-MM-DD`, optionally followed by `THH:MM:SS`, to a date.

    Anything else (NULL, empty, impossible dates such as February 30, other
    formats or surrounding spaces) gives NULL.  The time part is checked for
    shape and then ignored.
    """
    shaped = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
    return F.when(shaped, F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
