"""Keep the stored prices current from the two landed response streams.

Candle and market responses are read as two file streams, unioned into one
micro-batch handler.  Landed rows of a poll are carried from micro-batch to
micro-batch until both its responses are in or its candle response turns out
unusable, so each micro-batch reads only the open polls, not everything landed
so far.  Each newly complete poll is then decoded, merged, de-duplicated and
conformed like the batch load.  Per (coin_id, price_date)
the store remembers the poll that last won the key (`fetched_at`, then
`poll_id`), so a late-landed older poll never overwrites a newer one, and a
repeated landed row changes nothing.  Winning rows go to the store's own change
log, tagged with the micro-batch, which a repeated micro-batch finds there: updates keep the
stored id, and new keys get ids above all that were ever given.  A winning row that cannot be stored (unknown asset,
overflowing value) is quarantined; the key then shows what it showed before
any poll wrote it, exactly as a one-shot upsert over all polls would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import ingest, loading
from pricelake.sources import responses
from pricelake.sources.store import Store
from pricelake.streaming.commits import EpochLog
from pricelake.workspace import stage

LANDED = "kind string, poll_id long, coin_id string, requested_days int, fetched_at timestamp, status int, body string"
WINNER = "coin_id string, price_date date, fetched_at timestamp, poll_id long"
MEASURES = [f"{field.name} {field.dataType.simpleString()}" for field in schemas.DAILY_PRICES.fields[3:]]
QUARANTINED = ", ".join([WINNER, *MEASURES, "overflow boolean, reason string"])


def _price_step(spark: SparkSession, log: EpochLog, store: Store, micro: DataFrame, epoch: int) -> None:
    if log.is_committed(epoch):
        return
    attempt = log.new_attempt()
    applied = log.rows("applied", "poll_id long").select("poll_id")
    # Landed rows of polls still open after the last committed micro-batch,
    # plus this micro-batch; rows of polls already applied are repeats.
    carried = log.rows("open", LANDED).where(F.col("epoch") == log.last_epoch()).drop("epoch")
    landed = stage(carried.unionByName(micro).join(applied, "poll_id", "left_anti"), "landed")
    ohlc = landed.where(F.col("kind") == "ohlc").drop("kind")
    market = landed.where(F.col("kind") == "market").drop("kind")
    complete = stage(
        ohlc.select("poll_id").distinct().join(market.select("poll_id"), "poll_id", "left_semi"),
        "complete-polls",
    )
    # After an unusable candle response no market request follows, so the poll is done.
    states = responses.response_states(responses.parsed_candles(ohlc))
    closed = stage(complete.union(states.where("not usable").select("poll_id")).distinct(), "closed-polls")
    if not complete.isEmpty():
        o = ohlc.join(complete, "poll_id", "left_semi")
        m = market.join(complete, "poll_id", "left_semi")
        deduped = ingest.dedupe_daily_prices(ingest.merge_price_feeds(o, m))
        fetched = o.dropDuplicates(["poll_id"]).select("poll_id", "fetched_at")
        batch = ingest.conform_price_types(deduped.join(fetched, "poll_id"), keep=("poll_id", "fetched_at"))
        keys = ["coin_id", "price_date"]
        winners = (
            log.rows("winners", WINNER)
            .groupBy(*keys)
            .agg(F.max(F.struct("fetched_at", "poll_id")).alias("w"))
        )
        newer = stage(
            batch.join(winners, keys, "left")
            .where(F.col("w").isNull() | (F.struct("fetched_at", "poll_id") > F.col("w")))
            .drop("w"),
            "newer-rows",
        )
        coins = store.read("coins")
        known = store.known_prices()
        changes = loading.upsert_changes(newer, known, coins)
        # A new winner that cannot be stored puts the key back as it was
        # before this stream wrote it: the earlier row, or no row at all.
        blocked = newer.where(F.col("overflow")).join(coins.select("coin_id"), "coin_id", "left_semi").select(*keys)
        base = store.prices_without(log.root)
        restored = base.join(blocked, keys, "left_semi").withColumn("change", F.lit("restore"))
        dropped = (
            blocked.join(base.select(*keys), keys, "left_anti")
            .join(known.select(*keys, "price_id"), keys)
            .select(
                "price_id", *keys, *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DAILY_PRICES.fields[3:]]
            )
            .withColumn("change", F.lit("delete"))
        )
        out = changes.unionByName(restored).unionByName(dropped.select(*changes.columns))
        tag = f"{log.root}/{epoch}"
        if not store.has_change_tag(tag):
            store.append_price_changes(stage(out, "stream-changes"), tag=tag)
        log.write("winners", newer.select(*keys, "fetched_at", "poll_id"), epoch, attempt)
        log.write("quarantine", loading.quarantined(newer, coins), epoch, attempt)
    log.write("applied", closed, epoch, attempt)
    log.write("open", landed.join(closed, "poll_id", "left_anti"), epoch, attempt)
    log.commit(epoch, attempt)


def start_price_responses(
    spark: SparkSession, ohlc_dir: str, market_dir: str, state_dir: str, store_root: str, max_files: int | None = None
):
    """Start the two response streams into one handler; returns the query."""
    log = EpochLog(spark, f"{state_dir}/tables")
    store = Store(spark, store_root)

    def read(path: str, kind: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.RESPONSES)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path).select(F.lit(kind).alias("kind"), *schemas.RESPONSES.fieldNames())

    return (
        read(ohlc_dir, "ohlc")
        .unionByName(read(market_dir, "market"))
        .writeStream.foreachBatch(lambda df, epoch: _price_step(spark, log, store, df, epoch))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def quarantined_after_stream(spark: SparkSession, state_dir: str) -> DataFrame:
    """Winning rows that cannot be stored, with the reason; rows that a newer poll replaced are left out."""
    log = EpochLog(spark, f"{state_dir}/tables")
    keys = ["coin_id", "price_date"]
    newest = log.rows("winners", WINNER).groupBy(*keys).agg(F.max(F.struct("fetched_at", "poll_id")).alias("w"))
    newest = newest.select(*keys, "w.*")
    return log.rows("quarantine", QUARANTINED).join(newest, [*keys, "fetched_at", "poll_id"], "left_semi").drop("epoch")
