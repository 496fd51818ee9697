"""Read tables from a root folder of Parquet datasets, with explicit schemas.

A table `name` lives at `<root>/<name>.parquet` (a file or a folder of part
files).  Tables are read with their declared schema, by column name, so column order
in storage does not matter and nothing is inferred.  Scans stay lazy: Catalyst prunes the columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas

PRICE_CHANGES = "daily_prices_changes"
GENERATIONS = "generations"
#: A row of the change log: the stored row, whether it was an update, insert, restore or
#: delete, its version, and the fetch day or stream step that it completes.
CHANGE_ROW = (
    T.StructType(list(schemas.DAILY_PRICES.fields))
    .add("change", "string")
    .add("version", "long")
    .add("load_day", "date")
    .add("load_tag", "string")
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet dataset at `path`, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder of the stored tables: `root`, or the newest generation after a rebuild."""
    root = root.rstrip("/")
    log = read_if_there(spark, f"{root}/{GENERATIONS}", "number long, folder string")
    newest = None if log is None else log.agg(F.max_by("folder", "number")).first()[0]
    return f"{root}/{newest}" if newest else root


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of `root` bound to its declared schema."""
    if schema is None:
        schema = {**schemas.STORED, **schemas.LANDED}[name]
    folder = current_folder(spark, root) if name in schemas.STORED else root
    return spark.read.schema(schema).parquet(table_path(folder, name))


def coins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coins")


def price_changes(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of upserted price rows, or None if nothing was upserted yet."""
    return read_if_there(spark, table_path(current_folder(spark, root), PRICE_CHANGES), CHANGE_ROW)


def merged_prices(base: DataFrame, log: DataFrame | None) -> DataFrame:
    """Stored rows merged with the newest change of each asset and date, deleted rows included.

    `change` is NULL for rows that never changed.
    """
    if log is None:
        return base.withColumn("change", F.lit(None).cast("string"))
    row = F.struct(*schemas.DAILY_PRICES.fieldNames(), "change")
    latest = log.groupBy("coin_id", "price_date").agg(F.max_by(row, "version").alias("row")).select("row.*")
    kept = base.join(latest, ["coin_id", "price_date"], "left_anti")
    return kept.withColumn("change", F.lit(None).cast("string")).unionByName(latest)


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """The current price table."""
    base, log = read_table(spark, root, "daily_prices"), price_changes(spark, root)
    if log is None:
        return base
    return conform(merged_prices(base, log).filter("change is null or change <> 'delete'"), schemas.DAILY_PRICES)


def market_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_events")


def ohlc_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ohlc_responses")


def market_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_responses")


def coin_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coin_listings")


def event_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_listings")
