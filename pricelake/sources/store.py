"""A folder of stored tables that jobs append to.

Layout: `<root>/coins.parquet`, `<root>/daily_prices.parquet` and
`<root>/market_events.parquet`, readable by every analytic, plus
`<root>/daily_prices_changes.parquet`, an append-only log of upserted price
rows tagged with a `version`.  Parquet has no in-place update, so an upsert
appends its changed rows to the log and readers merge on read: the current
table is the base table without the changed keys plus the newest change of
each key.  Every write is one Spark job that commits atomically, so a job
stopped part-way leaves the store as it was, and the committed versions tell
a restarted job where to resume.

A rebuild replaces all tables without deleting any file: it fills a new folder below the
root, a generation, and then appends its name to `<root>/generations`.  Readers go to the
newest generation named there, so they see either all old or all new tables.

Rows may carry a `load_tag`, which readers don't see: the step of a stream that added them.
A step repeated after a stop finds its tag and adds nothing again.

Check-then-append is safe for one writer at a time; concurrent writers to
one store are not coordinated.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.sources import tables
from pricelake.sources.tables import PRICE_CHANGES, conform, table_path

TAG = T.StructField("load_tag", T.StringType())


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @cached_property
    def folder(self) -> str:
        """Where the current tables are."""
        return tables.current_folder(self.spark, self.root)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.STORED[name]).parquet(self.path(name))

    def create(self, name: str, schema) -> None:
        """Create an empty table; the folder must not exist yet."""
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows of the table's columns, with their `load_tag` if they have one."""
        tag = F.col(TAG.name) if TAG.name in df.columns else F.lit(None)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED[name]]
        df.select(*columns, tag.cast("string").alias(TAG.name)).write.mode("append").parquet(self.path(name))

    def steps_in(self, name: str, stream: str) -> DataFrame:
        """The `step` of each tag `<stream>/<step>` that a table's rows carry."""
        tagged = self.spark.read.schema(T.StructType([TAG])).parquet(self.path(name))
        found = tagged.filter(F.col(TAG.name).startswith(f"{stream}/")).distinct()
        return found.select(F.substring(TAG.name, len(stream) + 2, 30).cast("long").alias("step"))

    # Generations ------------------------------------------------------
    def new_generation(self) -> Store:
        """Empty tables in a new folder below the root; nobody reads them before `switch_to`."""
        fresh = Store(self.spark, f"{self.root}/generation-{uuid.uuid4().hex}")
        for name, schema in schemas.STORED.items():
            fresh.create(name, schema)
        return fresh

    def switch_to(self, generation: Store) -> None:
        """Make a filled generation the current one."""
        log = tables.read_if_there(self.spark, f"{self.root}/{tables.GENERATIONS}", "number long, folder string")
        last = (log.agg(F.max("number")).first()[0] if log is not None else None) or 0
        row = [(last + 1, generation.root.removeprefix(f"{self.root}/"))]
        self.spark.createDataFrame(row, "number long, folder string").coalesce(1).write.mode("append").parquet(
            f"{self.root}/{tables.GENERATIONS}"
        )
        self.__dict__.pop("folder", None)

    # Price change log -------------------------------------------------
    def changes(self) -> DataFrame | None:
        return tables.read_if_there(self.spark, self.path(PRICE_CHANGES), tables.CHANGE_ROW)

    def append_price_changes(
        self, changes: DataFrame, load_day: date | None = None, version: int | None = None, tag: str | None = None
    ) -> None:
        """Append changed rows as the next version (or the one given, which saves reading the log).

        A replay also records the fetch day that they complete, a stream its step.
        """
        version = self.last_version() + 1 if version is None else version
        rows = changes.select(
            *schemas.DAILY_PRICES.fieldNames(),
            "change",
            F.lit(version).cast("long").alias("version"),
            F.lit(load_day).cast("date").alias("load_day"),
            F.lit(tag).cast("string").alias(TAG.name),
        )
        rows.write.mode("append").parquet(self.path(PRICE_CHANGES))

    def last_version(self) -> int:
        log = self.changes()
        return 0 if log is None else log.agg(F.max("version")).first()[0] or 0

    def has_change_tag(self, tag: str) -> bool:
        log = self.changes()
        return log is not None and not log.filter(F.col(TAG.name) == tag).isEmpty()

    def replayed_days(self) -> DataFrame:
        """Fetch days (`load_day`) whose changes a replay has committed."""
        log = self.changes()
        if log is None:
            return self.spark.createDataFrame([], "load_day date")
        return log.select("load_day").filter("load_day is not null").distinct()

    def prices(self) -> DataFrame:
        """The current price table, upserts included."""
        return conform(self.known_prices().filter("change is null or change <> 'delete'"), schemas.DAILY_PRICES)

    def known_prices(self) -> DataFrame:
        """Like `prices`, with deleted rows, whose ids stay taken."""
        return tables.merged_prices(self.read("daily_prices"), self.changes())

    def prices_without(self, stream: str) -> DataFrame:
        """The price table as it would be if a stream had changed nothing."""
        log = self.changes()
        others = None if log is None else log.filter(~F.coalesce(F.col(TAG.name).startswith(f"{stream}/"), F.lit(False)))
        merged = tables.merged_prices(self.read("daily_prices"), others)
        return conform(merged.filter("change is null or change <> 'delete'"), schemas.DAILY_PRICES)
