"""What the feed has said about each asset's day, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators.ingest import dedupe_daily_prices


def price_revisions(merged: DataFrame) -> DataFrame:
    """One row per asset, date and stretch of time in which the feed's values stayed the same.

    `merged` is `merge_price_feeds` output.  The newest poll decides, so the value that a poll
    brings is in force from its `fetched_at` until another poll brings a different one; a poll
    that landed late takes its place in the past.  `valid_to` is NULL for the current value.
    A group holds the polls of one asset and date at most.
    """
    series = Window.partitionBy("coin_id", "price_date").orderBy("fetched_at")
    values = F.struct(*schemas.MEASURES_FEED)
    told = dedupe_daily_prices(merged, by=("fetched_at",)).withColumn("new", ~values.eqNullSafe(F.lag(values).over(series)))
    return told.filter("new").select(
        "coin_id",
        "price_date",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(series).alias("valid_to"),
        *schemas.MEASURES_FEED,
    )
