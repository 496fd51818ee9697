"""Load jobs: landed responses and record batches into a table store.

Each job reads landed tables from `landed_root` and writes into the `Store`
at `store_root`.  Intermediate batches are checkpointed (reliably, under the
cluster's checkpoint folder) between validation and writing, so the checked
rows are exactly the written rows and a lost executor does not recompute the
decode.  Every write is a single atomic Spark job; rejected batches write
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions.dates import utc_date_of
from pricelake.operators import ingest, listings, loading
from pricelake.operators.constraints import check_price_batch
from pricelake.sources import tables
from pricelake.sources.store import Store
from pricelake.workspace import scratch_dir, stage


@dataclass
class LoadReport:
    """What a load did: rows written, and the rows it rejected or skipped."""

    rows_written: int = 0
    accepted: bool = True
    violations: DataFrame | None = None
    skipped: DataFrame | None = None
    per_batch: dict = field(default_factory=dict)
    inserted: int = 0
    updated: int = 0


def _counts(df: DataFrame, key: str, value: str = "n") -> dict:
    return {r[0]: r[1] for r in df.groupBy(key).agg(F.count(F.lit(1)).alias(value)).collect()}


def reset_tables(spark: SparkSession, store_root: str) -> Store:
    """Make the three stored tables empty, in a new store or an existing one."""
    store = Store(spark, store_root)
    store.switch_to(store.new_generation())
    return store


def price_batch(spark: SparkSession, landed_root: str) -> DataFrame:
    """The conformed batch of the landed responses: one row per asset and date."""
    ohlc, market = tables.ohlc_responses(spark, landed_root), tables.market_responses(spark, landed_root)
    return ingest.conform_price_types(ingest.dedupe_daily_prices(ingest.merge_price_feeds(ohlc, market)))


def load_price_batch(spark: SparkSession, landed_root: str, store_root: str) -> LoadReport:
    """Decode, merge, de-duplicate, conform, validate and append one price batch.

    Any violation rejects the whole batch and nothing is written.
    """
    store = Store(spark, store_root)
    ohlc, market = tables.ohlc_responses(spark, landed_root), tables.market_responses(spark, landed_root)
    skipped = ingest.failed_polls(ohlc, market)
    batch = stage(price_batch(spark, landed_root), "batch")
    prices, coins = store.prices(), store.read("coins")
    violations = stage(check_price_batch(batch, prices, coins), "violations")
    if not violations.isEmpty():
        return LoadReport(accepted=False, violations=violations, skipped=skipped)
    rows = stage(loading.appended_prices(batch, prices), "rows")
    store.append("daily_prices", rows)
    return LoadReport(rows_written=rows.count(), violations=violations, skipped=skipped, inserted=rows.count())


def upsert_daily_prices(spark: SparkSession, landed_root: str, store_root: str) -> LoadReport:
    """Merge the landed feed into the stored prices by (coin_id, price_date).

    Unknown assets and overflowing values are quarantined (returned as
    `violations`); other rows replace stored measures or are inserted with new
    ids.  The changes are appended to the store's price change log as one new
    version.
    """
    store = Store(spark, store_root)
    ohlc, market = tables.ohlc_responses(spark, landed_root), tables.market_responses(spark, landed_root)
    batch = stage(price_batch(spark, landed_root), "batch")
    coins = store.read("coins")
    changes = stage(loading.upsert_changes(batch, store.known_prices(), coins), "changes")
    store.append_price_changes(changes)
    counts = _counts(changes, "change")
    return LoadReport(
        rows_written=sum(counts.values()),
        violations=loading.quarantined(batch, coins),
        skipped=ingest.failed_polls(ohlc, market),
        inserted=counts.get("insert", 0),
        updated=counts.get("update", 0),
    )


def replay_price_loads(spark: SparkSession, landed_root: str, store_root: str) -> DataFrame:
    """Replay the landed polls as one upsert per UTC fetch day, in day order.

    Each day's changes are committed before the next day's, with the day; a
    rerun starts from the current table and takes only days not committed yet.
    Returns the report of the days it committed (load_day, inserted, updated).
    """
    store = Store(spark, store_root)
    ohlc, market = tables.ohlc_responses(spark, landed_root), tables.market_responses(spark, landed_root)
    merged = ingest.merge_price_feeds(ohlc, market).withColumn("load_day", utc_date_of(F.col("fetched_at")))
    merged = merged.join(store.replayed_days(), "load_day", "left_anti")
    # Staged once: the change pass below reads the day batches several times.
    days = stage(
        ingest.conform_price_types(ingest.dedupe_daily_prices(merged, by=("load_day",)), keep=("load_day",)),
        "replay-days",
    )
    # Every day's changes follow from one pass; they are staged once,
    # partitioned by day, so each day's commit reads only its own partition.
    staged = scratch_dir(spark, "replay-changes")
    found = loading.replay_changes(days, store.known_prices(), store.read("coins"))
    found.withColumn("day", F.col("load_day")).write.partitionBy("day").parquet(staged)
    changes = spark.read.schema(found.withColumn("day", F.col("load_day")).schema).parquet(staged)
    days = changes.select("day").distinct().orderBy("day").collect()
    for version, (day,) in enumerate(days, store.last_version() + 1):
        store.append_price_changes(changes.where(F.col("day") == F.lit(day)), day, version)
    return (
        changes.groupBy("load_day")
        .agg(F.count_if(F.col("change") == "insert").alias("inserted"), F.count_if(F.col("change") == "update").alias("updated"))
        .orderBy("load_day")
    )


def load_coin_listings(spark: SparkSession, listings_root: str, store_root: str) -> LoadReport:
    """Append every accepted batch of asset records to the store's assets.

    Batches are judged in batch_id order against the stored assets plus the
    batches accepted before them; a batch breaking any rule adds nothing.
    """
    store = Store(spark, store_root)
    records = tables.coin_listings(spark, listings_root)
    report, accepted = listings.coin_batch_decisions(records, store.read("coins"))
    report = stage(report, "report")
    added = stage(listings.accepted_coin_records(records, accepted), "added")
    store.append("coins", added)
    return LoadReport(rows_written=added.count(), violations=report, per_batch=_counts(added, "batch_id"))


def onboard_assets(spark: SparkSession, landed_root: str, store_root: str) -> dict[str, LoadReport]:
    """Accept new asset records and load the price history already landed for them.

    Prices of other assets stay as they are.  Rows with values that do not fit are set aside
    (`violations` of the price report) and failed polls of the new assets are skipped.  Only
    their responses are parsed.  Prices are written before the assets: a run that stops in
    between is made good by the next, which takes the same records for new and finds their
    prices stored.
    """
    store = Store(spark, store_root)
    records = tables.coin_listings(spark, landed_root)
    report, accepted = listings.coin_batch_decisions(records, store.read("coins"))
    report = stage(report, "report")
    added = stage(listings.accepted_coin_records(records, accepted), "added")
    ohlc = tables.ohlc_responses(spark, landed_root).join(added.select("coin_id"), "coin_id", "left_semi")
    market = tables.market_responses(spark, landed_root).join(ohlc.select("poll_id"), "poll_id", "left_semi")
    merged = ingest.merge_price_feeds(ohlc, market)
    batch = stage(ingest.conform_price_types(ingest.dedupe_daily_prices(merged)), "batch")
    rows = loading.number_prices(loading.insertable(batch, store.prices(), added), store.known_prices())
    rows = stage(rows.withColumn("change", F.lit("insert")), "rows")
    # The change log also brings back days that were deleted before.
    store.append_price_changes(rows)
    store.append("coins", added)
    written = rows.count()
    return {
        "coins": LoadReport(rows_written=added.count(), violations=report, per_batch=_counts(added, "batch_id")),
        "daily_prices": LoadReport(
            rows_written=written,
            violations=loading.quarantined(batch, added),
            skipped=ingest.failed_polls(ohlc, market),
            inserted=written,
        ),
    }


def load_event_listings(spark: SparkSession, listings_root: str, store_root: str) -> LoadReport:
    """Parse dates and append every clean batch of event records with new ids."""
    store = Store(spark, store_root)
    records = tables.event_listings(spark, listings_root)
    report = stage(listings.check_event_listings(records), "report")
    accepted = stage(listings.accepted_event_records(records), "accepted")
    added = stage(listings.number_events(accepted, store.read("market_events")), "added")
    store.append("market_events", added)
    return LoadReport(rows_written=added.count(), violations=report, per_batch=_counts(accepted, "batch_id"))


def rebuild_store(
    spark: SparkSession, landed_root: str, store_root: str, seed_root: str | None = None
) -> dict[str, LoadReport]:
    """Load assets, events and prices anew, in place of all rows of an existing store.

    The assets and events start from those of `seed_root`, if given.  Price rows of unknown
    assets or with values that do not fit are set aside (`violations` of the price report),
    failed polls are skipped, and all other rows are loaded with ids from 1 on, by asset and
    date.  The tables are filled aside and take the place of the old ones at the end, all at
    once; a run that stops before leaves the store as it was.
    """
    store = Store(spark, store_root)
    fresh = store.new_generation()
    for name in ("coins", "market_events") if seed_root else ():
        fresh.append(name, tables.read_table(spark, seed_root, name))
    reports = {
        "coins": load_coin_listings(spark, landed_root, fresh.root),
        "market_events": load_event_listings(spark, landed_root, fresh.root),
    }
    batch, coins, prices = stage(price_batch(spark, landed_root), "batch"), fresh.read("coins"), fresh.read("daily_prices")
    rows = loading.number_prices(loading.insertable(batch, prices, coins), prices)
    fresh.append("daily_prices", rows)
    written = fresh.read("daily_prices").count()
    ohlc, market = tables.ohlc_responses(spark, landed_root), tables.market_responses(spark, landed_root)
    reports["daily_prices"] = LoadReport(
        rows_written=written,
        violations=loading.quarantined(batch, coins),
        skipped=ingest.failed_polls(ohlc, market),
        inserted=written,
    )
    store.switch_to(fresh)
    return reports


def initial_load(spark: SparkSession, landed_root: str, store_root: str) -> dict[str, LoadReport]:
    """Empty the three tables of a new or existing store, then load assets, events and prices."""
    return rebuild_store(spark, landed_root, store_root)
