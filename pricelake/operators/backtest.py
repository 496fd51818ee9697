"""What trading on crossings of two trailing averages would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.series import by_coin, trailing

SHORT, LONG = 7, 30


def crossover_backtest(prices: DataFrame) -> DataFrame:
    """Per asset, the return of holding it only while its short average is above its long one.

    Only rows with a close above 0 count.  A step goes from one row to the next, beginning at
    the first row with a full long average; assets without a step give no row.  Cash earns
    nothing and trades are free.  The averages are compared as exact decimals.
    """
    close = F.col("close_price").cast("double")
    total = lambda n: F.sum("close_price").over(trailing(n))
    steps = (
        prices.filter("close_price > 0")
        .select(
            "coin_id",
            "price_date",
            close.alias("close"),
            F.row_number().over(by_coin()).alias("row"),
            F.lead(close).over(by_coin()).alias("next"),
            (total(SHORT) * LONG > total(LONG) * SHORT).alias("above"),
        )
        .withColumn("held", F.col("above") & (F.col("row") >= LONG) & F.col("next").isNotNull())
        .withColumn("bought", F.col("held") & ~F.lag("held", 1, False).over(by_coin()))
        .filter(F.col("row") >= LONG)
    )
    # The product of growth factors, which are above 0, as a sum of logarithms.
    growth = F.sum(F.when(F.col("held"), F.log(F.col("next") / F.col("close"))))
    first, last = F.min_by("close", "price_date"), F.max_by("close", "price_date")
    return (
        steps.groupBy("coin_id")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            F.count_if("bought").alias("n_trades"),
            F.count_if("held").alias("n_held"),
            (F.expm1(F.coalesce(growth, F.lit(0.0))) * 100).alias("strategy_return_pct"),
            ((last / first - 1) * 100).alias("hold_return_pct"),
            F.count("next").alias("n_steps"),
        )
        .filter("n_steps > 0")
        .drop("n_steps")
    )
