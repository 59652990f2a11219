"""Helpers that build small tables and compare results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leadrank.plans import plain_sql
from leadrank.sources.schemas import INPUT_SCHEMAS

TODAY = date(2024, 1, 30)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


def _arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named input schema, padding short rows with nulls."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    return spark.createDataFrame(_arrow_table(name, rows), INPUT_SCHEMAS[name])


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_scored_leads(
    spark: SparkSession, pairs: Sequence[tuple[float, int | None]]
) -> DataFrame:
    """Build scored leads from (score, label) pairs, with lead IDs that sort in input order."""
    return make_df(
        spark,
        lead_id=pa.array([f"L{i:06d}" for i in range(len(pairs))], pa.string()),
        score=pa.array([score for score, _ in pairs], pa.float64()),
        converted=pa.array([label for _, label in pairs], pa.int32()),
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def document(
    lead_id: object, score: object, timestamp: object = None, version: object = "m1"
) -> str:
    """Return a JSON prediction document in the service's standard format."""
    fields = {
        "lead_id": lead_id,
        "score": score,
        "model_version": version,
        "score_timestamp": timestamp or f"{TODAY}T06:00:00Z",
    }
    return json.dumps(fields, separators=(",", ":"))


def collect_by_lead(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_lead = {row.lead_id: row for row in rows}
    assert len(rows_by_lead) == len(rows), "a lead appears twice"
    return rows_by_lead


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run the named reference SQL statement in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = f"{data_dir}/{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(plain_sql.statement(name))
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, with a small floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(data: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            round(value, 9) for value in row if isinstance(value, float)
        ]

    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
