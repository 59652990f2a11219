"""Published Parquet tables partitioned by ``score_date``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadrank.domain import DateRange, RunDates
from leadrank.functions.dates import in_date_range
from leadrank.sources.folder import Folder

log = logging.getLogger(__name__)

DATE_COLUMN = "score_date"
EXPIRED_MARKER = "_EXPIRED"


class PartitionNotFoundError(LookupError):
    """Raised when the table has no partition for any of the requested dates."""


class DatePartitionedTable:
    """A date-partitioned table in which each run overwrites only its own partitions.

    ``cluster_by`` sorts the rows within each date partition. If ``catalog_name`` is set, the table
    is also registered in the catalog as an external table for SQL clients and dashboards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cluster_by: Sequence[str] = (),
        catalog_name: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.cluster_by = tuple(cluster_by)
        self.catalog_name = catalog_name

    def dates(self) -> list[date]:
        """Return the sorted dates of all published, unexpired partitions."""
        partitions = self.folder.matches(f"{DATE_COLUMN}=*")
        expired = self.folder.matches(f"{DATE_COLUMN}=*/{EXPIRED_MARKER}")
        return sorted(
            set(map(_parse_partition_date, partitions))
            - set(map(_parse_partition_date, expired))
        )

    def read(self, dates: RunDates | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (default: all). Raise if none of them is published."""
        available_dates = [
            day for day in self.dates() if dates is None or day in DateRange.of(dates)
        ]
        if not available_dates:
            raise PartitionNotFoundError(
                f"{self.folder.path} has nothing for {dates or 'any date'}"
            )
        partition_paths = (
            self.folder / _partition_name(day) for day in available_dates
        )
        return self.spark.read.option("basePath", self.folder.path).parquet(
            *partition_paths
        )

    def replace(self, df: DataFrame, dates: RunDates) -> None:
        """Overwrite the partitions for ``dates`` with ``df``.

        Dates with no rows get an empty partition, and rows outside ``dates`` are ignored. Existing
        data stays in place until all new files have been written.
        """
        date_range = DateRange.of(dates)
        previous_files = {}
        for name in map(_partition_name, date_range):
            self.folder.claim(name)
            previous_files[name] = self.folder.first_match(f"{name}/part-*")
        writer = self._clustered(
            df.filter(in_date_range(DATE_COLUMN, date_range))
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, mode="overwrite", partitionBy=DATE_COLUMN
        )
        # Dynamic overwrite skips partitions with no new rows, so clear their stale files here.
        for name, previous_file in previous_files.items():
            if self.folder.first_match(f"{name}/part-*") == previous_file:
                df.drop(DATE_COLUMN).limit(0).write.parquet(
                    self.folder / name, mode="overwrite"
                )
        if self.catalog_name:
            self._register(df.schema)

    def expire(self, before: date) -> list[date]:
        """Expire all partitions earlier than ``before`` and return their dates.

        Partitions created by this run are deleted. Partitions from earlier runs are marked
        ``_EXPIRED`` instead, leaving file cleanup to the storage lifecycle rules.
        """
        expired_dates = [day for day in self.dates() if day < before]
        if (
            expired_dates
            and self.catalog_name
            and self.spark.catalog.tableExists(self.catalog_name)
        ):
            self._alter(
                "DROP IF EXISTS " + ", ".join(map(_partition_spec, expired_dates))
            )
        for name in map(_partition_name, expired_dates):
            if not self.folder.remove_if_claimed(name):
                self.folder.write_note(
                    f"{name}/{EXPIRED_MARKER}", {"older_than": str(before)}
                )
                log.warning(
                    "%s has expired and its files can be purged", self.folder / name
                )
        return expired_dates

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Co-locate and sort rows by cluster key. The rebalance hint splits skewed partitions."""
        if not self.cluster_by:
            return df
        cluster_columns = (DATE_COLUMN, *self.cluster_by)
        return df.hint("rebalance", *cluster_columns).sortWithinPartitions(
            *cluster_columns
        )

    def _register(self, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schema.toNullable().toDDL()}) "
            f"USING parquet PARTITIONED BY ({DATE_COLUMN}) LOCATION :folder",
            {"table": self.catalog_name, "folder": self.folder.path},
        )
        self._alter("ADD IF NOT EXISTS " + " ".join(map(_partition_spec, self.dates())))
        self.spark.catalog.refreshTable(self.catalog_name)

    def _alter(self, clause: str) -> None:
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) {clause}", {"table": self.catalog_name}
        )


def _partition_name(day: date) -> str:
    return f"{DATE_COLUMN}={day}"


def _partition_spec(day: date) -> str:
    return f"PARTITION ({DATE_COLUMN} = '{day}')"


def _parse_partition_date(name: str) -> date:
    return date.fromisoformat(name.removeprefix(f"{DATE_COLUMN}=").partition("/")[0])
