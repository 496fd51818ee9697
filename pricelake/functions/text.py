"""Display strings for quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def asset_label(name: Column, symbol: Column) -> Column:
    """'Name (SYM)'."""
    return F.concat(name, F.lit(" ("), symbol, F.lit(")"))


def dollars(amount: Column) -> Column:
    """'$41,234.50': rounded half away from zero, thousands separated."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount, 2), 2))


def signed_change(pct: Column) -> Column:
    """'+1.25% today' / '-0.40% today'; zero or more takes '+'.

    `pct` should be a decimal so the rounding is exact and never yields a
    negative zero; the digits are the plain text of the rounded decimal.
    """
    rounded = F.round(pct, 2).cast("decimal(38,2)")
    sign = F.when(rounded >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.concat(sign, F.abs(rounded).cast("string"), F.lit("% today"))
