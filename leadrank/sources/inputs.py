"""Readers for input tables stored as Parquet, CSV or catalog tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadrank.sources.folder import Folder
from leadrank.sources.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS
from leadrank.sources.sizing import tune_session_for_input
from leadrank.sources.text_files import read_csv

CSV, SINGLE_LINE_CSV = "csv", "single-line-csv"
INPUT_FORMATS = ("parquet", CSV, SINGLE_LINE_CSV, "catalog")


class Inputs:
    """Lazy access to the input tables, with their declared types.

    ``location`` is a directory containing ``<table>.parquet`` or ``<table>.csv``, each a file or a
    directory of files, or a database name when ``input_format`` is ``catalog``.
    ``single-line-csv`` assumes no value contains a line break, which makes the files splittable.
    ``format_overrides`` overrides ``input_format`` for individual tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        input_format: str = "parquet",
        format_overrides: Mapping[str, str] | None = None,
    ) -> None:
        self._given = spark
        self.location = location
        self.formats = {
            **dict.fromkeys(INPUT_SCHEMAS, input_format),
            **(format_overrides or {}),
        }
        if unknown_formats := set(self.formats.values()) - set(INPUT_FORMATS):
            raise ValueError(
                f"input format {unknown_formats.pop()!r} is not one of {INPUT_FORMATS}"
            )

    @cached_property
    def spark(self) -> SparkSession:
        """The session used to read the tables, tuned for the total size of the input files."""
        if "catalog" in self.formats.values():
            return self._given
        folder = Folder(self._given, self.location)
        file_names = (self.path(name).rpartition("/")[2] for name in INPUT_SCHEMAS)
        return tune_session_for_input(
            self._given, sum(map(folder.size, filter(folder.exists, file_names)))
        )

    def table(self, name: str) -> DataFrame:
        if self.formats[name] == "catalog":
            df = self.spark.table(f"{self.location}.{name}")
            available_columns = [
                column for column in INPUT_SCHEMAS[name].names if column in df.columns
            ]
            return df.to(_resolve_schema(name, available_columns))
        if self.formats[name] == "parquet":
            return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))
        return read_extract(
            self.spark, self.path(name), name, self.formats[name] == CSV
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.{'parquet' if self.formats[name] == 'parquet' else 'csv'}"

    @property
    def leads(self) -> DataFrame:
        return self.table("leads")

    @property
    def events(self) -> DataFrame:
        return self.table("lead_events")

    @property
    def products(self) -> DataFrame:
        return self.table("lead_products")

    @property
    def crm(self) -> DataFrame:
        return self.table("lead_crm")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("dim_leads")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customers")

    @property
    def predictions(self) -> DataFrame:
        return ensure_scan_parallelism(self.table("raw_predictions"))

    @property
    def arguments(self) -> DataFrame:
        return self.table("lead_arguments")

    @property
    def csv_lines(self) -> DataFrame:
        return self.table("lead_csv_lines")

    @property
    def calls(self) -> DataFrame:
        return self.table("lead_calls")


class ValidatedInputs(Inputs):
    """Inputs for publishing jobs. Reading a Parquet table fails if a required column is missing.

    Missing Parquet columns are read as nulls, so a renamed one would silently null out a feature.
    """

    def table(self, name: str) -> DataFrame:
        if self.formats[name] == "parquet":
            actual_columns = self.spark.read.parquet(self.path(name)).columns
            missing_columns = (
                set(INPUT_SCHEMAS[name].names) - set(actual_columns) - OPTIONAL_COLUMNS
            )
            if missing_columns:
                raise ValueError(
                    f"{self.path(name)} lacks the columns {sorted(missing_columns)}"
                )
        return super().table(name)


def read_extract(
    spark: SparkSession, path: str, table: str, multi_line: bool = True
) -> DataFrame:
    """Read a CSV extract of an input table from any path, using the columns in its header."""
    header = spark.read.csv(path, header=True).columns
    return read_csv(spark, path, _resolve_schema(table, header), multi_line)


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row processing.

    Spark sizes scan tasks by compressed bytes, and text compresses very well. A DataFrame that
    already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 4 <= parallelism
        else df
    )


def _resolve_schema(table: str, columns: list[str]) -> StructType:
    """Build a schema for ``columns`` in source order, using declared types or else string.

    Extracts often omit columns that their job does not need, such as the label or load timestamp.
    """
    declared_schema = INPUT_SCHEMAS[table]
    schema = StructType()
    for column in columns:
        schema.add(
            column,
            (
                declared_schema[column].dataType
                if column in declared_schema.names
                else "string"
            ),
        )
    return schema
