"""Dense, ordered surrogate ids without a window over the rows.

The rows are dealt to ranges of their order and sorted within each range.  A range's ids
continue where those of the range before end, so only one count for each range is summed up
outside of the tasks.  A range holds about as many rows as any other, however many of them
belong to one asset.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.workspace import stage


def number_rows(df: DataFrame, order: list[str], start: Column | int, name: str) -> DataFrame:
    """Add `name` = start + 1, start + 2, ... in ascending `order`.

    The dealt rows are written once: ranges are chosen by a sample, and counts and ids must
    come from the same ones.
    """
    # This built-in holds the range's number in its upper bits and the row's place in the lower 33.
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    dealt = stage(dealt, "numbered-ranges")
    part = F.shiftright("_at", 33)
    sizes = sorted(dealt.groupBy(part.alias("part")).count().collect())
    before = accumulate((size for _, size in sizes), initial=0)
    offsets = dealt.sparkSession.createDataFrame([(i, n) for (i, _), n in zip(sizes, before)], "_part long, _before long")
    first = start if isinstance(start, Column) else F.lit(start)
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (
        dealt.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (first + F.col("_before") + place).cast("long"))
        .drop("_at", "_part", "_before")
    )


def max_id(df: DataFrame, col: str) -> Column:
    """Largest stored id as a scalar subquery, 0 for an empty table."""
    return F.coalesce(df.select(F.max(col)).scalar(), F.lit(0)).cast("long")
