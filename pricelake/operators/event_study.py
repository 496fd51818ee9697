"""How far assets moved around market events beyond what the market's own move explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.market import market_index
from pricelake.operators.returns import daily_returns

#: Days on each side of an event that form its window, and days before the window that the fit uses.
AROUND, BEFORE = 30, 120
#: Differences below this are rounding errors of doubles.
TINY = 1e-9


def total(points: Column, value) -> Column:
    return F.aggregate(points, F.lit(0.0), lambda sum_, point: sum_ + value(point))


def event_study(events: DataFrame, prices: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per event and asset with returns in both periods: the fit and the abnormal return.

    Each asset's returns before the window are fitted as alpha + beta * market return.  The
    abnormal return is what the window's returns add up to beyond that line; `t_stat` sets it
    against the fit's own scatter and is NULL if there is none.  Assets with fewer than three
    returns to fit, or a market that didn't move then, give no row.

    Events of one date share one fit.  A fit looks at no more than the 181 days around its
    date, so its points travel as one small array, and residuals are taken from them directly.
    """
    market = market_index(prices, coins).filter("category is null").select("price_date", F.col("index_return_pct").alias("m"))
    days = F.sequence(F.date_sub("event_date", AROUND + BEFORE), F.date_add("event_date", AROUND))
    near = events.select("event_date").distinct().select("event_date", F.explode(days).alias("price_date"))
    near = near.withColumn("inside", F.col("price_date") >= F.date_sub("event_date", AROUND)).join(market, "price_date")
    returns = daily_returns(prices).select("coin_id", "price_date", F.col("daily_return_pct").alias("r")).filter("r is not null")
    points = returns.join(near, "price_date").groupBy("event_date", "coin_id").agg(
        F.collect_list(F.when(F.col("inside"), F.struct("r", "m"))).alias("window"),
        F.collect_list(F.when(~F.col("inside"), F.struct("r", "m"))).alias("fitted"),
    )
    market_moves = F.transform("fitted", lambda p: p["m"])
    sized = points.withColumns({"n_window": F.size("window").cast("long"), "n_estimation": F.size("fitted").cast("long")})
    usable = sized.filter((F.col("n_window") > 0) & (F.col("n_estimation") > 2)).filter(
        F.array_max(market_moves) - F.array_min(market_moves) > TINY
    )
    n = F.col("n_estimation")
    means = usable.withColumns({key: total(F.col("fitted"), lambda p: p[key]) / n for key in ("r", "m")})
    from_mean = lambda p, key: p[key] - F.col(key)
    covariance = total(F.col("fitted"), lambda p: from_mean(p, "r") * from_mean(p, "m"))
    variance = total(F.col("fitted"), lambda p: from_mean(p, "m") * from_mean(p, "m"))
    residual = lambda p: from_mean(p, "r") - F.col("beta") * from_mean(p, "m")
    scatter = F.sqrt(total(F.col("fitted"), lambda p: residual(p) * residual(p)) / (n - 2))
    studied = means.withColumn("beta", covariance / variance).select(
        "event_date",
        "coin_id",
        "n_estimation",
        "n_window",
        "beta",
        total(F.col("window"), residual).alias("abnormal_pct"),
        scatter.alias("scatter"),
    )
    t_stat = F.when(F.col("scatter") >= TINY, F.col("abnormal_pct") / (F.col("scatter") * F.sqrt("n_window")))
    return events.join(studied, "event_date").select(
        "event_id", "event_name", "event_type", "event_date", "coin_id", "n_estimation", "n_window", "beta", "abnormal_pct",
        t_stat.alias("t_stat"),
    )
