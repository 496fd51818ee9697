"""Ingestion steps over the landed tables under `root`."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import constraints, history, ingest, listings, loading
from pricelake.sources import responses, tables
from pricelake.workspace import scratch_dir


def decode_ohlc_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.decode_ohlc_responses(tables.ohlc_responses(spark, root))


def decode_market_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.decode_market_responses(tables.market_responses(spark, root))


def merge_price_feeds(spark: SparkSession, root: str) -> DataFrame:
    return ingest.merge_price_feeds(tables.ohlc_responses(spark, root), tables.market_responses(spark, root))


def failed_polls(spark: SparkSession, root: str) -> DataFrame:
    return ingest.failed_polls(tables.ohlc_responses(spark, root), tables.market_responses(spark, root))


def dedupe_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedupe_daily_prices(merge_price_feeds(spark, root))


def conform_price_types(spark: SparkSession, root: str) -> DataFrame:
    return ingest.conform_price_types(dedupe_daily_prices(spark, root))


def check_price_batch(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_price_batch(
        conform_price_types(spark, root), tables.daily_prices(spark, root), tables.coins(spark, root)
    )


def assign_price_ids(spark: SparkSession, root: str) -> DataFrame:
    return loading.assign_price_ids(
        conform_price_types(spark, root), tables.daily_prices(spark, root), tables.coins(spark, root)
    )


def audit_stored_constraints(spark: SparkSession, root: str) -> DataFrame:
    return constraints.audit_stored_constraints(
        tables.coins(spark, root), tables.daily_prices(spark, root), tables.market_events(spark, root)
    )


def check_coin_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.check_coin_listings(tables.coin_listings(spark, root), tables.coins(spark, root))


def check_event_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.check_event_listings(tables.event_listings(spark, root))


def failed_poll_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.failed_poll_summary(failed_polls(spark, root))


def feed_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far each close that the feed would load lies from the median of all polls' closes for its day."""
    return ingest.feed_agreement(dedupe_daily_prices(spark, root), decode_ohlc_responses(spark, root))


def price_revisions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the history of the feed's values to `path`, or a new folder, and read it back."""
    path = path or scratch_dir(spark, "price-revisions")
    history.price_revisions(merge_price_feeds(spark, root)).write.parquet(path)
    return spark.read.parquet(path)
