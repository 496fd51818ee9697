"""Record batches arriving on a stream, decided whole and in batch_id order.

A batch is complete once a record of a later batch has arrived (batches land
in batch_id order) or when the stream is closed with `close_*`.  Complete,
undecided batches are judged exactly as the batch loads judge them, against
the stored table, which holds every batch accepted before.  Accepted batches are appended to
that table, tagged with their number; decisions and violations are written under the
micro-batch's epoch.  A restart finds both, so it neither re-appends an accepted batch nor
reconsiders a rejected one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import listings
from pricelake.sources.store import Store
from pricelake.streaming.commits import EpochLog
from pricelake.workspace import stage

COIN_RECORD = "batch_id long, coin_id string, name string, symbol string, category string"
EVENT_RECORD = "batch_id long, event_date string, event_name string, event_type string"


def _ready(arrived: DataFrame, decided: DataFrame, final: bool) -> DataFrame:
    batches = arrived.select("batch_id").distinct().join(decided, "batch_id", "left_anti")
    if final:
        return batches
    top = arrived.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") < F.lit(top))


def _judged(ready: DataFrame, accepted: DataFrame) -> DataFrame:
    """The decision on each ready batch."""
    return ready.join(accepted.withColumn("accepted", F.lit(True)), "batch_id", "left").fillna(False, ["accepted"])


def _tagged(rows: DataFrame, log: EpochLog) -> DataFrame:
    return rows.withColumn("load_tag", F.concat(F.lit(f"{log.root}/"), F.col("batch_id").cast("string")))


def _coin_step(spark: SparkSession, log: EpochLog, store: Store, micro: DataFrame, epoch: int, final: bool) -> None:
    if log.is_committed(epoch):
        return
    attempt = log.new_attempt()
    micro = micro.select(*schemas.COIN_LISTINGS.fieldNames())
    log.write("arrivals", micro, epoch, attempt)
    arrived = log.rows("arrivals", COIN_RECORD).drop("epoch").unionByName(micro)
    decided = log.rows("decisions", "batch_id long, accepted boolean").select("batch_id")
    ready = stage(_ready(arrived, decided, final), "ready")
    if not ready.isEmpty():
        # Batches that a step added before it was stopped.
        added = stage(store.steps_in("coins", log.root).toDF("batch_id").join(ready, "batch_id", "left_semi"), "added")
        records = arrived.join(ready.join(added, "batch_id", "left_anti"), "batch_id", "left_semi")
        report, accepted = listings.coin_batch_decisions(records, store.read("coins"))
        report, accepted = stage(report, "report"), stage(accepted, "accepted")
        log.write("decisions", _judged(ready, accepted.union(added)), epoch, attempt)
        store.append("coins", _tagged(records.join(accepted, "batch_id", "left_semi"), log))
        log.write("violations", report, epoch, attempt)
    log.commit(epoch, attempt)


def start_coin_listings(
    spark: SparkSession, source_dir: str, state_dir: str, store_root: str, max_files: int | None = None
):
    """Start loading asset record batches from a landing folder; returns the query."""
    log, store = EpochLog(spark, f"{state_dir}/tables"), Store(spark, store_root)
    reader = spark.readStream.schema(schemas.COIN_LISTINGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, epoch: _coin_step(spark, log, store, df, epoch, False))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def close_coin_listings(spark: SparkSession, state_dir: str, store_root: str) -> None:
    """Decide the batches still open after the stream has drained."""
    log = EpochLog(spark, f"{state_dir}/tables")
    empty = spark.createDataFrame([], schemas.COIN_LISTINGS)
    _coin_step(spark, log, Store(spark, store_root), empty, log.closing_epoch(), True)


def _event_step(spark: SparkSession, log: EpochLog, store: Store, micro: DataFrame, epoch: int, final: bool) -> None:
    if log.is_committed(epoch):
        return
    attempt = log.new_attempt()
    micro = micro.select(*schemas.EVENT_LISTINGS.fieldNames())
    log.write("arrivals", micro, epoch, attempt)
    arrived = log.rows("arrivals", EVENT_RECORD).drop("epoch").unionByName(micro)
    decided = log.rows("decisions", "batch_id long, accepted boolean").select("batch_id")
    ready = stage(_ready(arrived, decided, final), "ready")
    if not ready.isEmpty():
        added = stage(store.steps_in("market_events", log.root).toDF("batch_id").join(ready, "batch_id", "left_semi"), "added")
        records = arrived.join(ready.join(added, "batch_id", "left_anti"), "batch_id", "left_semi")
        report = stage(listings.check_event_listings(records), "report")
        accepted = ready.join(report.select("batch_id"), "batch_id", "left_anti")
        new = stage(listings.number_events(listings.accepted_event_records(records), store.read("market_events")), "new-events")
        log.write("decisions", _judged(ready, accepted), epoch, attempt)
        store.append("market_events", _tagged(new, log))
        log.write("violations", report, epoch, attempt)
    log.commit(epoch, attempt)


def start_event_listings(
    spark: SparkSession, source_dir: str, state_dir: str, store_root: str, max_files: int | None = None
):
    """Start loading event record batches from a landing folder; returns the query."""
    log, store = EpochLog(spark, f"{state_dir}/tables"), Store(spark, store_root)
    reader = spark.readStream.schema(schemas.EVENT_LISTINGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, epoch: _event_step(spark, log, store, df, epoch, False))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def close_event_listings(spark: SparkSession, state_dir: str, store_root: str) -> None:
    log = EpochLog(spark, f"{state_dir}/tables")
    empty = spark.createDataFrame([], schemas.EVENT_LISTINGS)
    _event_step(spark, log, Store(spark, store_root), empty, log.closing_epoch(), True)
