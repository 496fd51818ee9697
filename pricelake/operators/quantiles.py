"""Approximate tail percentiles of each asset's one-row returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.returns import daily_returns

QUANTILES = (0.01, 0.05, 0.50, 0.95, 0.99)
# Relative rank error of the sketch is 1 / ACCURACY (0.0001 * n here), well
# inside the 0.01 * n rank tolerance the report allows.
ACCURACY = 10_000


def return_quantiles_approx(prices: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per asset: count of non-NULL returns and approximate p01, p05, p50, p95, p99.

    `percentile_approx` is a mergeable sketch, so each task pre-aggregates and
    only sketches cross the shuffle; every reported value is one of the
    asset's returns.
    """
    rets = daily_returns(prices).where(F.col("daily_return_pct").isNotNull())
    q = F.percentile_approx("daily_return_pct", list(QUANTILES), accuracy)
    return (
        rets.groupBy("coin_id")
        .agg(F.count(F.lit(1)).alias("n_returns"), q.alias("q"))
        .select(
            "coin_id",
            "n_returns",
            *[F.col("q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(QUANTILES)],
        )
    )
