"""Exactly-once effects for `foreachBatch` handlers, without deleting anything.

Every row a handler writes carries its micro-batch `epoch` and a fresh
`attempt` id, and the handler appends a marker (epoch, attempt) to the log
only after all its writes have committed.  Readers see only rows of committed
attempts, the first one per epoch.  A micro-batch replayed after a stop is
skipped when its epoch is already committed, and rows of an attempt that
died part-way are never read.  Tables are partitioned by epoch, so a reader
of one epoch's rows lists only that epoch's folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EpochLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def committed(self) -> DataFrame:
        log = self._read("_epochs")
        if log is None:
            return self.spark.createDataFrame([], "epoch long, attempt string")
        return log.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, epoch: int) -> bool:
        return not self.committed().where(F.col("epoch") == epoch).isEmpty()

    def last_epoch(self) -> int:
        top = self.committed().agg(F.max("epoch")).first()[0]
        return -1 if top is None else int(top)

    def closing_epoch(self) -> int:
        """A new number for a step outside of the stream.  These run downwards
        from -1, so they never take the number of a later micro-batch."""
        lowest = self.committed().agg(F.min("epoch")).first()[0]
        return min(0, lowest or 0) - 1

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write(self, name: str, df: DataFrame, epoch: int, attempt: str) -> None:
        (
            df.withColumn("epoch", F.lit(epoch).cast("long"))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("epoch")
            .parquet(self.path(name))
        )

    def commit(self, epoch: int, attempt: str) -> None:
        self.spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string").write.mode("append").parquet(
            self.path("_epochs")
        )

    def rows(self, name: str, schema: str | None = None) -> DataFrame:
        """Rows of `name` written by committed attempts (epoch column kept)."""
        df = self._read(name)
        if df is None:
            if schema is None:
                raise ValueError(f"no rows written to {name} yet")
            return self.spark.createDataFrame([], f"{schema}, epoch long")
        df = df.withColumn("epoch", F.col("epoch").cast("long"))
        return df.join(self.committed(), ["epoch", "attempt"], "left_semi").drop("attempt")
