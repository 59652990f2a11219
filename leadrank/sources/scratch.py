"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may name none at all; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="leadrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    app_id = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/{app_id}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it can be reused without recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def as_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table in scratch storage and read it back.

    A checkpoint inherits its source plan's size estimate, whereas a table reports its actual size.
    Iterative joins need this, as estimates multiply on each iteration until planning stalls.
    """
    return write_and_read_back(df, scratch_folder(df.sparkSession, prefix))


def as_bucketed_table(
    df: DataFrame, prefix: str, key: str, n_buckets: int
) -> DataFrame:
    """Write a DataFrame to a scratch table bucketed by ``key`` and read it back.

    Identically bucketed tables join on ``key`` without a shuffle. Bucketing metadata is only
    available through the catalog, so the table is registered there until it has been loaded.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid4().hex}"
    writer = df.write.bucketBy(min(n_buckets, MAX_BUCKETS), key)
    writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, prefix))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
