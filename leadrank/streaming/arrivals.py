"""Run streaming jobs on incoming files or on a replay of stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadrank.concurrency import run_concurrently
from leadrank.sources.folder import Folder
from leadrank.sources.inputs import Inputs, ensure_scan_parallelism
from leadrank.sources.schemas import INPUT_SCHEMAS
from leadrank.sources.scratch import scratch_folder

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A streaming job bound to its sink.

    Attributes:
        tables: Names of the input tables to read as streams.
        writer: Builds the stream writer from one stream per table and a ``checkpoint`` directory.
        stored: Reads the output that the job has written so far.
    """

    tables: tuple[str, ...]
    writer: Callable[..., DataStreamWriter]
    stored: Callable[[], DataFrame]


def read_input_stream(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the input table's schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.option("recursiveFileLookup", True).parquet(path)


def run_stream_job(
    spark: SparkSession,
    job: StreamJob,
    landing_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Run a job on the new files under ``<landing_dir>/<table>``, resuming from its checkpoint.

    Stops after processing all available files, unless ``trigger_interval`` is set (e.g. "5 minutes").
    """
    streams = [
        read_input_stream(spark, table, f"{landing_dir}/{table}")
        for table in job.tables
    ]
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = job.writer(*streams, checkpoint=checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    inputs: Inputs, job: StreamJob, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay full input tables through a job for a backfill or test run, and return its output.

    Rows are delivered unchanged but out of time order, split into ``n_batches`` batches. The job
    stops after each batch and restarts from its checkpoint for the next one.
    """
    spark = inputs.spark
    folder = Folder(spark, scratch_folder(spark, "replay"))

    def stage_batches(table: str) -> None:
        df = ensure_scan_parallelism(inputs.table(table))
        batched_df = df.withColumn(
            "batch", F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
        )
        batched_df.write.parquet(folder / f"waiting/{table}", partitionBy="batch")
        for batch_number in range(n_batches):
            if not folder.exists(f"waiting/{table}/batch={batch_number}"):
                df.limit(0).write.parquet(
                    folder / f"waiting/{table}/batch={batch_number}"
                )

    run_concurrently(spark, stage_batches, job.tables)
    folder.claim("arrived")
    for batch_number in range(n_batches):
        for table in job.tables:
            folder.rename(
                f"waiting/{table}/batch={batch_number}",
                f"arrived/{table}/{batch_number}",
            )
        run_stream_job(spark, job, folder / "arrived", folder / "checkpoint")
    folder.remove_if_claimed("arrived")
    return job.stored()
