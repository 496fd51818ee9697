"""Raw record batches: rule checks and whole-batch acceptance.

A batch is loaded as one unit, in `batch_id` order, and is accepted exactly
when it breaks no rule.  Batch-local rules (not-null, length, repeated ids
inside the batch) and clashes with the stored assets are evaluated for all
batches in one aggregation.  The only rule that depends on earlier decisions
is a clash with an asset added by an earlier *accepted* batch; that is
resolved in rounds over the small (batch_id, coin_id) table of the
remaining candidate batches, each round a window per coin_id, until every
candidate is decided.  The number of rounds is the longest chain of
candidate batches that share ids, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions.dates import parse_iso_date
from pricelake.operators.constraints import _row_rule_counts, _unpivot
from pricelake.operators.ids import max_id, number_rows
from pricelake.workspace import stage

COIN_CHECK_COLUMNS = ["batch_id", "rule", "column_name", "coin_id", "n_rows"]
EVENT_CHECK_COLUMNS = ["batch_id", "rule", "column_name", "n_rows"]


def _coin_groups(listings: DataFrame) -> DataFrame:
    """Per (batch_id, coin_id as submitted): record count and row-rule counts."""
    aggs, _ = _row_rule_counts(["coin_id", "name", "symbol"], schemas.COIN_LENGTHS)
    return listings.groupBy("batch_id", "coin_id").agg(F.count(F.lit(1)).alias("n"), *aggs)


def _local_coin_violations(groups: DataFrame, coins: DataFrame) -> DataFrame:
    _, names = _row_rule_counts(["coin_id", "name", "symbol"], schemas.COIN_LENGTHS)
    rows = _unpivot(groups, ["batch_id", "coin_id"], names)
    dup = groups.where(F.col("coin_id").isNotNull() & (F.col("n") > 1)).select(
        "batch_id", F.lit("duplicate").alias("rule"), F.lit("coin_id").alias("column_name"), "coin_id", F.col("n").alias("n_rows")
    )
    stored = (
        groups.where(F.col("coin_id").isNotNull())
        .join(coins.select("coin_id"), "coin_id", "left_semi")
        .select("batch_id", F.lit("primary_key").alias("rule"), F.lit("coin_id").alias("column_name"), "coin_id", F.col("n").alias("n_rows"))
    )
    return rows.select(*COIN_CHECK_COLUMNS).unionByName(dup).unionByName(stored)


def _decide_in_rounds(pairs: DataFrame) -> DataFrame:
    """Accept/reject candidate batches whose ids also occur in other candidates.

    `pairs` holds distinct (batch_id, coin_id) of such batches.  A batch is
    rejected once an earlier batch sharing one of its ids is accepted, and
    accepted once every earlier batch sharing its ids is decided and none was
    accepted.  Every round decides at least the earliest undecided batch of
    each chain of shared ids, so the loop ends; each round's decisions are
    staged to cut the lineage.
    """
    status = stage(pairs.select("batch_id").distinct().withColumn("accepted", F.lit(None).cast("boolean")), "status")
    earlier = Window.partitionBy("coin_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    while not status.where(F.col("accepted").isNull()).isEmpty():
        seen = pairs.join(status, "batch_id").select(
            "batch_id",
            F.max(F.col("accepted").cast("int")).over(earlier).alias("prior_accepted"),
            F.max(F.col("accepted").isNull().cast("int")).over(earlier).alias("prior_undecided"),
        )
        verdict = seen.groupBy("batch_id").agg(
            F.max(F.coalesce("prior_accepted", F.lit(0))).alias("a"),
            F.max(F.coalesce("prior_undecided", F.lit(0))).alias("u"),
        )
        status = stage(
            status.join(verdict, "batch_id", "left").select(
                "batch_id",
                F.when(F.col("accepted").isNotNull(), F.col("accepted"))
                .when(F.col("a") == 1, F.lit(False))
                .when(F.col("u") == 0, F.lit(True))
                .alias("accepted"),
            ),
            "batch-status",
        )
    return status


def coin_batch_decisions(listings: DataFrame, coins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, accepted): every rule broken per batch, and the accepted batch ids."""
    groups = stage(_coin_groups(listings), "groups")
    local = _local_coin_violations(groups, coins)
    batches = groups.select("batch_id").distinct()
    candidates = batches.join(local.select("batch_id"), "batch_id", "left_anti")
    pairs = groups.where(F.col("coin_id").isNotNull()).select("batch_id", "coin_id").join(candidates, "batch_id", "left_semi")
    sharing = pairs.groupBy("coin_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).select("coin_id")
    shared_pairs = pairs.join(sharing, "coin_id", "left_semi")
    contested = shared_pairs.select("batch_id").distinct()
    free = candidates.join(contested, "batch_id", "left_anti")
    decided = _decide_in_rounds(shared_pairs)
    accepted = free.unionByName(decided.where(F.col("accepted")).select("batch_id"))
    # Each id is added by at most one accepted batch; later records of it clash.
    added_by = pairs.join(accepted, "batch_id", "left_semi").select("coin_id", F.col("batch_id").alias("added_in"))
    earlier_clash = (
        groups.where(F.col("coin_id").isNotNull())
        .join(added_by, "coin_id")
        .where(F.col("added_in") < F.col("batch_id"))
        .select("batch_id", F.lit("primary_key").alias("rule"), F.lit("coin_id").alias("column_name"), "coin_id", F.col("n").alias("n_rows"))
    )
    return local.unionByName(earlier_clash).select(*COIN_CHECK_COLUMNS), accepted


def check_coin_listings(listings: DataFrame, coins: DataFrame) -> DataFrame:
    """Every rule broken by each batch of asset records."""
    return coin_batch_decisions(listings, coins)[0]


def accepted_coin_records(listings: DataFrame, accepted: DataFrame) -> DataFrame:
    return listings.join(accepted, "batch_id", "left_semi")


def load_coin_listings(listings: DataFrame, coins: DataFrame) -> DataFrame:
    """The asset table after appending every accepted batch."""
    _, accepted = coin_batch_decisions(listings, coins)
    added = accepted_coin_records(listings, accepted).select(*schemas.COINS.fieldNames())
    return coins.select(*schemas.COINS.fieldNames()).unionByName(added)


def parsed_event_records(listings: DataFrame) -> DataFrame:
    return listings.select(
        "batch_id", parse_iso_date(F.col("event_date")).alias("event_date"), "event_name", "event_type"
    )


def check_event_listings(listings: DataFrame) -> DataFrame:
    """Rules broken by each batch of event records after parsing their dates."""
    parsed = parsed_event_records(listings)
    aggs, names = _row_rule_counts(["event_date", "event_name"], schemas.EVENT_LENGTHS)
    return _unpivot(parsed.groupBy("batch_id").agg(*aggs), ["batch_id"], names).select(*EVENT_CHECK_COLUMNS)


def accepted_event_records(listings: DataFrame) -> DataFrame:
    """Parsed records of the batches that break no rule (repeats kept)."""
    rejected = check_event_listings(listings).select("batch_id")
    return parsed_event_records(listings).join(rejected, "batch_id", "left_anti")


def number_events(records: DataFrame, events: DataFrame) -> DataFrame:
    """New event ids above every stored id, consecutive by batch, date, name, type."""
    order = ["batch_id", "event_date", "event_name", "event_type"]
    return number_rows(records, order, max_id(events, "event_id"), "event_id")


def load_event_listings(listings: DataFrame, events: DataFrame) -> DataFrame:
    """The event table after appending every accepted batch with new ids."""
    added = number_events(accepted_event_records(listings), events).drop("batch_id")
    return events.select(*schemas.MARKET_EVENTS.fieldNames()).unionByName(added)
