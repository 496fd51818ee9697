"""Daily indices of the whole market and of its categories, weighted by market capitalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.series import by_coin

START_LEVEL = 100.0


def market_index(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per group and date: assets priced, weighted mean return in percent, index level.

    A group is the whole market (`category` NULL) or a category, whatever its case and spaces.
    Rows without a positive close and capitalisation do not count.  A return is against the
    asset's previous row that counts, and its weight is the capitalisation of that row.
    """
    counting = prices.filter("close_price > 0 and market_cap > 0")
    close, cap = F.col("close_price").cast("double"), F.col("market_cap").cast("double")
    weight = F.lag(cap).over(by_coin())
    moved = counting.select("coin_id", "price_date", (close / F.lag(close).over(by_coin()) - 1).alias("return"), weight.alias("weight"))
    name = F.lower(F.replace("category", F.lit(" "), F.lit("")))
    named = coins.select("coin_id", F.when(name != "", name).alias("name"))
    groups = F.when(F.col("name").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array(F.lit(None), "name"))
    daily = (
        moved.join(named, "coin_id", "left")
        .withColumn("category", F.explode(groups))
        .groupBy("category", "price_date")
        .agg(
            F.count("*").alias("n_assets"),
            F.coalesce(F.try_divide(F.sum(F.col("return") * F.col("weight")), F.sum("weight")), F.lit(0.0)).alias("mean"),
        )
    )
    # The product of all growth factors so far, which are above 0, as a sum of logarithms.
    so_far = Window.partitionBy("category").orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = F.lit(START_LEVEL) * F.exp(F.sum(F.log1p("mean")).over(so_far))
    return daily.select("category", "price_date", "n_assets", (F.col("mean") * 100).alias("index_return_pct"), level.alias("index_level"))
