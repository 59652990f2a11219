"""Output tables and paths for a pipeline run."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession

from leadrank.sources.dated_table import DatePartitionedTable
from leadrank.sources.keyed_table import KeyedTable, Resolver
from leadrank.sources.scratch import scratch_folder

BEHAVIOR_SNAPSHOT = "behavior_snapshot"
STAGED_SCORES = "staged_scores"
CALL_LIST = "call_list"

# Cluster each table by the columns that readers filter on within a date partition.
CLUSTER_COLUMNS = {CALL_LIST: ("lead_tier", "product_target")}


class Outputs:
    """Output tables and files under one root directory.

    If ``database`` is set, date-partitioned tables are also registered in it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.database = database
        self._dated: dict[str, DatePartitionedTable] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Outputs:
        """Create outputs under a new directory in the session's shared scratch storage."""
        return cls(spark, scratch_folder(spark, "outputs"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def fresh_path(self, name: str, run_date: date) -> str:
        """Return a unique directory path, so reruns add files instead of overwriting them."""
        return self.path(f"{name}/{run_date}-{uuid4().hex[:12]}")

    def dated(self, name: str) -> DatePartitionedTable:
        if name not in self._dated:
            catalog_name = f"{self.database}.{name}" if self.database else None
            cluster_by = CLUSTER_COLUMNS.get(name, ())
            self._dated[name] = DatePartitionedTable(
                self.spark, self.path(name), cluster_by, catalog_name
            )
        return self._dated[name]

    def keyed(self, name: str, resolver: Resolver) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), resolver)
