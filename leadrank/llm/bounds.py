"""Helpers that bound group and broadcast sizes regardless of data skew."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.operators.grouping import broadcast_if_small
from leadrank.sources.sizing import at_most

# Narrow join sides are counted, and broadcast up to this many rows. Larger ones are shuffled.
MAX_BROADCAST_ROWS = 500_000

# Each Arrow batch has several off-heap copies as it is built, buffered and read by Python.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches sent to Python at ``ARROW_BATCH_BYTES`` for jobs run in this context."""
    original_value = spark.conf.get(ARROW_BATCH_SETTING)
    spark.conf.set(
        ARROW_BATCH_SETTING, at_most(spark, ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_value)


def maybe_broadcast(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, MAX_BROADCAST_ROWS)


def salt_groups(
    df: DataFrame, key: str, weight: Column, max_weight: int, hash_col: str
) -> DataFrame:
    """Salt each group into ``n_parts`` buckets, each with a weight of up to about ``max_weight``.

    The salt column ``part`` is derived from a hash of ``hash_col``. ``df`` is scanned twice, and
    only the groups that need multiple buckets are joined back.
    """
    bucket_counts_df = df.groupBy(key).agg(
        F.ceil(F.sum(weight) / max_weight).alias("n_parts")
    )
    joined_df = df.join(
        maybe_broadcast(bucket_counts_df.filter("n_parts > 1")), key, "left"
    ).fillna({"n_parts": 1})
    return joined_df.withColumn("part", F.pmod(F.xxhash64(hash_col), "n_parts"))


def collect_most_frequent(counts_df: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest counts, keeping or dropping ties as a group.

    The threshold comes from a histogram of the counts, so no single task ranks all the rows.
    """
    histogram_df = counts_df.groupBy(count_col).agg(F.count("*").alias("n_rows"))
    top_counts = histogram_df.orderBy(F.desc(count_col)).limit(limit).toArrow()
    selected_counts = top_counts[count_col].to_numpy()[
        np.cumsum(top_counts["n_rows"].to_numpy()) <= limit
    ]
    meets_threshold = (
        F.col(count_col) >= int(selected_counts[-1])
        if len(selected_counts)
        else F.lit(False)
    )
    return counts_df.filter(meets_threshold).toArrow()
