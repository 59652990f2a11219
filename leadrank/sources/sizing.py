"""Session tuning that keeps task sizes bounded as the input grows.

Spark sizes tasks by compressed bytes. A row of the lead tables takes about five bytes on disk
but a hundred or more in a hash table or sort buffer, so a default-sized task needs gigabytes.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import SparkSession

# Inputs up to this size cannot overload a task, regardless of partitioning.
SMALL_INPUT_BYTES = 32 << 20

INPUT_BYTES_PER_PARTITION = 8 << 20
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Spark's default state store keeps several versions of all streaming state on the executor heap.
STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_SETTINGS = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def tune_session_for_input(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return ``spark`` for small inputs, or a new session with bounded task sizes for large ones.

    The new session inherits the original's settings, preserving smaller task sizes, a higher
    shuffle partition count and any configured state store. The original is never modified.
    """
    if input_bytes <= SMALL_INPUT_BYTES:
        return spark
    settings = ROCKSDB_SETTINGS | spark.conf.getAll
    settings |= {
        name: at_most(spark, name, limit) for name, limit in TASK_SIZE_SETTINGS.items()
    }
    min_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    settings[SHUFFLE_PARTITIONS_SETTING] = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), min_partitions
    )
    tuned_session = spark.newSession()
    inherited_settings = tuned_session.conf.getAll
    for name, value in settings.items():
        if inherited_settings.get(name) != value:
            tuned_session.conf.set(name, value)
    return tuned_session


def at_most(spark: SparkSession, setting: str, max_bytes: int) -> int:
    """Return the value of a size setting (e.g. "64m") in bytes, capped at ``max_bytes``."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    return min(int(number) << 10 * "bkmgtp".index(unit or "b"), max_bytes)
