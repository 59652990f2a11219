"""Parquet and foreachBatch streaming sinks for exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from leadrank.sources.keyed_table import BatchId


def append_by_date(
    df: DataFrame, date_col: str, path: str, checkpoint: str
) -> DataStreamWriter:
    """Append to Parquet partitioned by a date column.

    The sink's metadata log hides uncommitted files from readers. Rebalancing limits the number of
    files per date while still splitting the skewed current date, which holds most of a batch.
    """
    return (
        df.hint("rebalance", date_col)
        .writeStream.format("parquet")
        .partitionBy(date_col)
        .options(path=path, checkpointLocation=checkpoint)
    )


def build_foreach_batch_writer(
    df: DataFrame, write_batch: Callable[[DataFrame, BatchId], None], checkpoint: str
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` per micro-batch. Retries keep the same batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, BatchId(f"stream {query_id}", batch_id))

    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
