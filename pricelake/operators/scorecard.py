"""One summary row per asset name, from a single window pass and one aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import exact_mean, round_double, share_pct
from pricelake.functions.series import as_double, over_series, pct_change_rounded, prev_close
from pricelake.operators.assets import with_assets
from pricelake.operators.returns import LARGE_DROP_THRESHOLD


def coin_scorecard(prices: DataFrame, coins: DataFrame, threshold: float = LARGE_DROP_THRESHOLD) -> DataFrame:
    """Coverage, mean close, best and worst day, up-day share and large-drop count per name."""
    rows = over_series(prices, prev_close().alias("prev"))
    rows = rows.select(
        "coin_id",
        "price_date",
        "close_price",
        pct_change_rounded(F.col("close_price"), F.col("prev"), 2).alias("ret"),
        (F.col("close_price") - F.col("prev")).alias("change"),
    )
    return (
        with_assets(rows, coins, "name")
        .groupBy("name")
        .agg(
            F.count("price_date").alias("days_of_data"),
            F.min("price_date").alias("earliest_date"),
            F.max("price_date").alias("latest_date"),
            round_double(exact_mean(F.col("close_price")), 2).alias("avg_price"),
            as_double(F.max("ret")).alias("best_day_pct"),
            as_double(F.min("ret")).alias("worst_day_pct"),
            F.count_if(F.col("change") > 0).alias("up"),
            F.count("change").alias("changes"),
            F.count_if(F.col("ret") <= F.lit(threshold)).alias("days_dropped_5pct_or_more"),
        )
        .select(
            "name",
            "days_of_data",
            "earliest_date",
            "latest_date",
            "avg_price",
            "best_day_pct",
            "worst_day_pct",
            F.when(F.col("changes") > 0, share_pct(F.col("up"), F.col("changes"), 1)).alias("positive_day_pct"),
            "days_dropped_5pct_or_more",
        )
        .orderBy(F.asc_nulls_last("name"))
    )
