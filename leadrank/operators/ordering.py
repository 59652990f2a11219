"""Exact row numbers, ranks and running totals over groups of any size.

A window function processes each group in a single task. To avoid that, rows are range-partitioned
into contiguous slices of the sort order. The window runs within each slice, and groups that span
multiple slices add an offset from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadrank.functions.numeric import null_to_zero
from leadrank.operators.grouping import join_null_safe
from leadrank.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<name>`` and ``total_<name>`` for each measure, within each group of ``by``.

    ``order_by`` must be unique within a group, so that tied scores can be split across slices.
    """
    slices = _materialize_range_partitions(df, by, order_by)
    return _add_cumulative_sums(
        _repartition_by_slice(slices), slices, by, order_by, measures
    ).drop(SLICE_COLUMN)


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``."""
    numbered = with_running_totals(df, order_by, {"rows": F.lit(1)}, by)
    return numbered.withColumnRenamed("cum_rows", output_col).drop("total_rows")


def with_rank(
    df: DataFrame, output_col: str, score_col: str, key: str, by: Sequence[str]
) -> DataFrame:
    """Rank each group by descending score, like ``rank``: ties share a rank and leave a gap.

    ``key`` must be unique within a group. It splits large ties across slices without affecting rank.
    """
    order_by = [F.desc(score_col), F.asc(key)]
    slices = _materialize_range_partitions(df, by, order_by)
    with_row_counts = _add_cumulative_sums(
        _repartition_by_slice(slices), slices, by, order_by, {"rows": F.lit(1)}
    )
    with_tie_counts = _add_cumulative_sums(
        with_row_counts, slices, [*by, score_col], [F.asc(key)], {"tied": F.lit(1)}
    )
    return with_tie_counts.select(
        *df.columns, (F.col("cum_rows") - F.col("cum_tied") + 1).alias(output_col)
    )


def with_previous_row(
    df: DataFrame, output_col: str, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add the previous row in each group as a struct, like ``lag``; null for a group's first row.

    ``order_by`` lists ascending sort columns that together are unique within a group.
    """
    row_struct = F.struct(
        *order_by, *(column for column in df.columns if column not in (*order_by, *by))
    )
    slices = _materialize_range_partitions(df, by, list(map(F.asc, order_by)))
    last_rows = slices.groupBy(SLICE_COLUMN, *by).agg(F.max(row_struct).alias("_last"))
    prev_slice_last_row = F.lag("_last").over(
        Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    )
    # Broadcasts at most one row per slice: only its first group can start in an earlier slice.
    boundary_rows = F.broadcast(
        last_rows.withColumn("_last", prev_slice_last_row).filter("_last IS NOT NULL")
    )
    prev_row = F.lag(row_struct).over(
        Window.partitionBy(SLICE_COLUMN, *by).orderBy(*order_by)
    )
    lagged = _repartition_by_slice(slices).withColumn(output_col, prev_row)
    joined = join_null_safe(lagged, boundary_rows, [SLICE_COLUMN, *by], "left")
    return joined.select(*df.columns, F.coalesce(output_col, "_last").alias(output_col))


def _materialize_range_partitions(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition and materialize ``df``, so the randomly sampled boundaries stay fixed on reuse."""
    partitioned = df.repartitionByRange(*by, *order_by)
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def _repartition_by_slice(slices: DataFrame) -> DataFrame:
    """Assign one slice per partition; hash partitioning would send several to the same task."""
    return slices.repartitionById(
        max(slices.rdd.getNumPartitions(), 1), F.col(SLICE_COLUMN)
    )


def _add_cumulative_sums(
    df: DataFrame,
    slices: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    slice_window = Window.partitionBy(SLICE_COLUMN, *by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {}
    for name, measure in measures.items():
        local_sums[f"cum_{name}"] = F.sum(measure).over(running_window)
        local_sums[f"total_{name}"] = F.sum(measure).over(full_window)
    # Broadcasts at most two rows per slice: only its first and last groups can span other slices.
    offsets = F.broadcast(_compute_slice_offsets(slices, by, measures))
    joined = join_null_safe(
        df.withColumns(local_sums), offsets, [SLICE_COLUMN, *by], "left"
    )
    return joined.select(
        *df.columns,
        *(
            (F.col(name) + null_to_zero(f"_other_{name}")).alias(name)
            for name in local_sums
        ),
    )


def _compute_slice_offsets(
    slices: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """For each slice of a multi-slice group, sum the measures over preceding and all other slices."""
    subtotals = slices.groupBy(SLICE_COLUMN, *by).agg(
        *(F.sum(measure).alias(f"_own_{name}") for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = []
    for name in measures:
        subtotal = F.col(f"_own_{name}")
        offset_cols.append(
            F.sum(subtotal).over(preceding_window).alias(f"_other_cum_{name}")
        )
        offset_cols.append(
            (F.sum(subtotal).over(full_window) - subtotal).alias(f"_other_total_{name}")
        )
    offsets = subtotals.select(
        SLICE_COLUMN,
        *by,
        *offset_cols,
        F.count("*").over(full_window).alias("_n_slices"),
    )
    return offsets.filter(F.col("_n_slices") > 1).drop("_n_slices")
