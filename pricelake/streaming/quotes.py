"""Latest quote per asset from a stream of stored price rows.

Rows may arrive in any order and in any number of micro-batches.  Per asset
the stream keeps, in the state store, only the two latest rows seen (by
price_date); each micro-batch emits the updated pair of the assets it
touched, and the newest emitted pair per asset is the current quote.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricelake import schemas
from pricelake.functions.series import as_double, pct_change
from pricelake.operators.assets import with_assets
from pricelake.streaming.commits import EpochLog

PAIR_SCHEMA = "coin_id string, day int, close string, prev_day int, prev_close string"
STATE_SCHEMA = "day int, close string, prev_day int, prev_close string"


def _keep_two_latest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = {}
    if state.exists:
        day, close, prev_day, prev_close = state.get
        rows[day] = close
        if prev_day is not None and not pd.isna(prev_day):
            rows[int(prev_day)] = prev_close
    for pdf in batches:
        for day, close in zip(pdf["day"], pdf["close"]):
            rows[int(day)] = None if close is None or (isinstance(close, float) and pd.isna(close)) else close
    latest = sorted(rows, reverse=True)[:2]
    day, close = latest[0], rows[latest[0]]
    prev_day, prev_close = (latest[1], rows[latest[1]]) if len(latest) > 1 else (None, None)
    state.update((day, close, prev_day, prev_close))
    yield pd.DataFrame(
        {"coin_id": [key[0]], "day": [day], "close": [close], "prev_day": [prev_day], "prev_close": [prev_close]}
    ).astype({"prev_day": "Int64"})


def latest_pairs(stream: DataFrame) -> DataFrame:
    """Streaming DataFrame of each touched asset's updated two latest rows."""
    rows = stream.select(
        "coin_id", F.unix_date("price_date").alias("day"), F.col("close_price").cast("string").alias("close")
    )
    return rows.groupBy("coin_id").applyInPandasWithState(
        _keep_two_latest, PAIR_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def start_latest_change(
    spark: SparkSession, source_dir: str, state_dir: str, trigger: dict | None = None, max_files: int | None = None
):
    """Start the stream from a folder of landed price files; returns the query."""
    log = EpochLog(spark, f"{state_dir}/tables")
    reader = spark.readStream.schema(schemas.DAILY_PRICES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.is_committed(epoch):
            return
        attempt = log.new_attempt()
        log.write("pairs", batch, epoch, attempt)
        log.commit(epoch, attempt)

    writer = (
        latest_pairs(reader.parquet(source_dir))
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_change_table(spark: SparkSession, state_dir: str, coins: DataFrame) -> DataFrame:
    """The current quotes: per asset the newest emitted pair, as `latest_change` rows."""
    pairs = EpochLog(spark, f"{state_dir}/tables").rows("pairs", PAIR_SCHEMA)
    newest = pairs.groupBy("coin_id").agg(F.max_by(F.struct("day", "close", "prev_close"), "epoch").alias("p"))
    close = F.col("p.close").cast(schemas.PRICE)
    prev = F.col("p.prev_close").cast(schemas.PRICE)
    rows = newest.select(
        "coin_id",
        F.date_from_unix_date("p.day").alias("price_date"),
        close.alias("close_price"),
        as_double(pct_change(close, prev)).alias("change_pct"),
    )
    return with_assets(rows, coins, "name", "symbol").select(
        "coin_id", "name", "symbol", "price_date", "close_price", "change_pct"
    )
