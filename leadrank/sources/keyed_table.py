"""A Parquet table with upsert support, used by the incremental and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadrank.operators.grouping import first_per_group, filter_by_keys, union_all
from leadrank.sources.folder import Folder

# Merges the rows from any sequence of consecutive batches into one row per key.
Resolver = Callable[[DataFrame], DataFrame]

# Optional tombstone column on upserted rows: true deletes the key from the table.
DELETED_COLUMN = "_deleted"
BATCH_COLUMN = "_batch"

MAX_BATCHES = 8


class BatchId(NamedTuple):
    """Identifies a batch of changes. Batch numbers must be strictly increasing per source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    batches: list[str] = field(default_factory=list)
    deliveries: dict[str, int] = field(default_factory=dict)


def make_latest_row_resolver(key: Sequence[str]) -> Resolver:
    """Return a resolver that keeps the row from the latest batch for each key."""
    return lambda rows: first_per_group(rows, key, [F.desc(BATCH_COLUMN)])


class KeyedTable:
    """A merge-on-read table: upserts append rows, and reads resolve them to one row per key.

    Each batch is written to a new directory and then recorded in a commit file, so a job that fails
    mid-write leaves the table unchanged. As batches accumulate, size-tiered compaction merges them,
    rewriting each row only a logarithmic number of times. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, resolve: Resolver) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._resolve = resolve
        self._known: _Commit | None = None
        self._superseded: list[str] = []

    def exists(self) -> bool:
        return bool(self._latest().batches)

    def has(self, batch_id: BatchId) -> bool:
        return batch_id.number <= self._latest().deliveries.get(batch_id.source, -1)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering by ``keys_df`` to avoid resolving other keys."""
        commit = self._latest()
        if not commit.batches:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        return _exclude_deleted(
            self._merged(commit.schema, commit.batches, keys_df)
        ).drop(DELETED_COLUMN)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        *,
        resolved: bool = False,
    ) -> None:
        """Upsert rows. Passing a ``batch_id`` makes the write idempotent.

        Set ``resolved`` if ``rows`` already has one row per key, to skip the resolver.
        """
        if batch_id and self.has(batch_id):
            return
        current_commit = self._latest()
        resolved_df = rows if resolved else self._reduced([rows])
        schema = resolved_df.schema.jsonValue()
        batches, superseded = self._compacted(
            schema, [*current_commit.batches, self._write(resolved_df)]
        )
        last_batch_by_source = current_commit.deliveries | dict(
            [batch_id] if batch_id else []
        )
        commit = _Commit(
            current_commit.version + 1, schema, batches, last_batch_by_source
        )
        self.folder.write_note(_commit_path(commit.version), asdict(commit))
        # Delay deleting this run's superseded files by one version, as readers may still use them.
        for name in self._superseded:
            self.folder.remove_if_claimed(name)
        self._superseded = superseded

    def _compacted(
        self, schema: dict, batches: list[str]
    ) -> tuple[list[str], list[str]]:
        """Compact batches if needed, and return the active and superseded batch names.

        Compaction starts at the first batch that is no larger than all later batches combined.
        """
        if len(batches) <= MAX_BATCHES:
            return batches, []
        sizes = list(map(self.folder.size, batches))
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = next(candidates, len(batches) - 2)
        merged_df = self._merged(schema, batches[start:])
        return [
            *batches[:start],
            self._write(merged_df if start else _exclude_deleted(merged_df)),
        ], batches[start:]

    def _merged(
        self, schema: dict, names: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema))
        batch_dfs = [reader.parquet(self.folder / name) for name in names]
        return (
            batch_dfs[0]
            if len(batch_dfs) == 1 and keys_df is None
            else self._reduced(batch_dfs, keys_df)
        )

    def _reduced(
        self, batch_dfs: list[DataFrame], keys_df: DataFrame | None = None
    ) -> DataFrame:
        rows = union_all(
            df.withColumn(BATCH_COLUMN, F.lit(index))
            for index, df in enumerate(batch_dfs)
        )
        return self._resolve(
            rows if keys_df is None else filter_by_keys(rows, keys_df)
        ).drop(BATCH_COLUMN)

    def _write(self, rows: DataFrame) -> str:
        name = f"data/{uuid4().hex}"
        self.folder.claim(name)
        rows.write.parquet(self.folder / name)
        return name

    def _latest(self) -> _Commit:
        """Return the latest commit. List the commit log once, then only probe for newer versions."""
        if self._known is None:
            commit_files = self.folder.matches("commits/*.json")
            self._known = (
                _Commit(**self.folder.read_note(commit_files[-1]))
                if commit_files
                else _Commit()
            )
        while self.folder.exists(commit_file := _commit_path(self._known.version + 1)):
            self._known = _Commit(**self.folder.read_note(commit_file))
        return self._known


def _exclude_deleted(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(~F.col(DELETED_COLUMN)) if DELETED_COLUMN in rows.columns else rows
    )


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"
