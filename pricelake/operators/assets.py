"""Attaching asset labels to per-row facts.

No broadcast hint is forced: the planner broadcasts `coins` while its
estimated size is under `spark.sql.autoBroadcastJoinThreshold`, and adaptive
execution re-checks that size at run time.  Past the threshold the join is a
sort-merge join on `coin_id`, which reuses the `coin_id` partitioning that the
per-asset window already produced, so only `coins` is shuffled.
"""

from pyspark.sql import DataFrame


def with_assets(facts: DataFrame, coins: DataFrame, *cols: str) -> DataFrame:
    """Inner-join facts to `coins` on `coin_id`, adding the given columns."""
    return facts.join(coins.select("coin_id", *cols), "coin_id")
