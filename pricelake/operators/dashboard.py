"""Latest quotes per asset and their display strings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.series import as_double, pct_change
from pricelake.functions.text import asset_label, dollars, signed_change
from pricelake.operators.assets import with_assets


def last_two_rows(prices: DataFrame) -> DataFrame:
    """Each asset's latest row with the close of the row before it.

    `row_number() <= 2` over a descending window is planned as a group limit
    that runs before the shuffle, so at most two rows per asset and input
    partition are exchanged.  `lead` is added only after that filter, which
    keeps the rewrite.
    """
    newest_first = Window.partitionBy("coin_id").orderBy(F.desc("price_date"))
    top2 = (
        prices.select("coin_id", "price_date", "close_price")
        .withColumn("rn", F.row_number().over(newest_first))
        .where(F.col("rn") <= 2)
    )
    return (
        top2.withColumn("earlier_close", F.lead("close_price").over(newest_first))
        .where(F.col("rn") == 1)
        .drop("rn")
    )


def _latest_change_rows(prices: DataFrame, coins: DataFrame) -> DataFrame:
    rows = last_two_rows(prices).withColumn("change", pct_change(F.col("close_price"), F.col("earlier_close")))
    return with_assets(rows, coins, "name", "symbol")


def latest_change(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Each asset's own latest row and unrounded percent change from the row before.

    Unlike `latest_snapshot`, a stale asset keeps its last row.
    """
    return _latest_change_rows(prices, coins).select(
        "coin_id", "name", "symbol", "price_date", "close_price", as_double(F.col("change")).alias("change_pct")
    )


def quote_summary(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Display strings of each asset's latest quote: label, dollar value, signed change."""
    return _latest_change_rows(prices, coins).select(
        "coin_id",
        asset_label(F.col("name"), F.col("symbol")).alias("label"),
        dollars(F.col("close_price")).alias("value"),
        signed_change(F.col("change")).alias("delta"),
    )
