"""Report jobs: compute a family of datasets over the stored tables and write
each to its own folder.

Every analytical and dashboard dataset reads only `coin_id`, `price_date` and
`close_price` of the prices, and most of them window over each asset's
series.  The jobs therefore hash-partition those columns by asset once and
persist them (memory, spilling to disk); every windowed dataset then finds
its input already clustered and plans no exchange of its own.  The other
datasets read the same persisted rows.  Only the small per-name aggregates
and the final sorts shuffle.  A lost cached block is recomputed from the
Parquet scan, so losing an executor costs time, not the run.

Each dataset is written with Spark's commit protocol into a folder of its own
under a new run folder, and the job returns a manifest read back from what
was written: one row per dataset with its folder and row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import dashboard, events, returns, risk, summary, trend
from pricelake.sources import tables
from pricelake.workspace import scratch_dir


@dataclass
class Inputs:
    """What the datasets read: the price rows (`p`), the assets (`c`) and the
    events (`e`)."""

    p: DataFrame
    c: DataFrame
    e: DataFrame


Build = Callable[[Inputs], DataFrame]

# The fifteen analyses of the analysis report.
ANALYSES: dict[str, Build] = {
    "coin_catalog": lambda i: summary.coin_catalog(i.c),
    "data_coverage": lambda i: summary.data_coverage(i.p, i.c),
    "latest_snapshot": lambda i: summary.latest_snapshot(i.p, i.c),
    "price_summary": lambda i: summary.price_summary(i.p, i.c),
    "best_worst_day": lambda i: returns.best_worst_day(i.p, i.c),
    "up_down_days": lambda i: returns.up_down_days(i.p, i.c),
    "large_drop_days": lambda i: returns.large_drop_days(i.p, i.c),
    "monthly_avg_return": lambda i: returns.monthly_avg_return(i.p, i.c),
    "volatility": lambda i: risk.volatility(i.p, i.c),
    "sharpe_ratio": lambda i: risk.sharpe_ratio(i.p, i.c),
    "max_drawdown": lambda i: risk.max_drawdown(i.p, i.c),
    "moving_averages": lambda i: trend.moving_averages(i.p),
    "week_over_week": lambda i: returns.week_over_week(i.p, i.c),
    "event_window": lambda i: events.event_window(i.e, i.p),
    "event_day_move": lambda i: events.event_day_move(i.e, i.p),
}

# The dashboard's datasets for all assets.
DASHBOARD: dict[str, Build] = {
    "price_history": lambda i: trend.price_history(i.p, i.c),
    "strict_moving_averages": lambda i: trend.strict_moving_averages(i.p, i.c),
    "latest_change": lambda i: dashboard.latest_change(i.p, i.c),
    "quote_summary": lambda i: dashboard.quote_summary(i.p, i.c),
    "event_listing": lambda i: events.event_listing(i.e),
}


def clustered_series(prices: DataFrame) -> DataFrame:
    """The close series of every asset, hash-partitioned by asset and
    persisted, for several windows to share."""
    return prices.select("coin_id", "price_date", "close_price").repartition("coin_id").persist(StorageLevel.MEMORY_AND_DISK)


def manifest(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per written dataset: its name, folder and row count."""
    parts = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), F.lit(path).alias("path"), "rows")
        for name, path in written.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_datasets(
    spark: SparkSession, root: str, out_dir: str, builds: dict[str, Build]
) -> dict[str, str]:
    """Compute each dataset over the tables under `root` and write it to
    `<out_dir>/<name>`; returns the written folders by name."""
    series = clustered_series(tables.daily_prices(spark, root))
    # Fill the cache first: only a materialized cache reports its hash
    # partitioning to the planner, which then drops each window's exchange.
    series.count()
    inputs = Inputs(series, tables.coins(spark, root), tables.market_events(spark, root))
    written = {}
    try:
        for name, build in builds.items():
            path = f"{out_dir.rstrip('/')}/{name}"
            build(inputs).write.mode("errorifexists").parquet(path)
            written[name] = path
    finally:
        series.unpersist()
    return written


def analysis_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the fifteen analyses over the stored tables under `root`, write each
    result to its own folder under `out_dir`, and return the manifest.

    Without `out_dir` the report goes to a new folder under the cluster's
    shared checkpoint root.
    """
    out = out_dir or scratch_dir(spark, "analysis-report")
    return manifest(spark, write_datasets(spark, root, out, ANALYSES))


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the dashboard's datasets for all assets (history, strict moving
    averages, latest quotes, their display strings, events), write each to its
    own folder under `out_dir`, and return the manifest."""
    out = out_dir or scratch_dir(spark, "dashboard")
    return manifest(spark, write_datasets(spark, root, out, DASHBOARD))
