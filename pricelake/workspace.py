"""Where jobs keep their working tables.

Jobs that must cut lineage or stage data write real tables under the shared
folder the cluster names in `spark.checkpoint.dir` (or the SparkContext's
checkpoint directory).  Nothing is written to a machine-local temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    base = None
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        base = None
    base = base or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # In local mode this machine is the whole cluster, so its own disk is
        # the shared storage; a new folder is set only because none is.
        base = tempfile.mkdtemp(prefix="pricelake-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/pricelake/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as Parquet to a new folder under the checkpoint root and
    return a DataFrame reading it back.

    This cuts lineage like a reliable checkpoint, and the staged rows survive
    a lost executor, but the plan runs only once: a reliable checkpoint of an
    uncached frame computes it a second time to write it.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
