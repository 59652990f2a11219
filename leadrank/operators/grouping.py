"""Skew-tolerant grouping and join helpers, for data where one key can hold a third of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadrank.sources.scratch import materialize

NUM_SALT_BUCKETS = 1024
MAX_BROADCAST_KEYS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def stack_rows(rows: Iterable[Mapping[str, Column | object]]) -> Column:
    """Return a generator expression that emits one row per mapping of column names to values."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(v).alias(name) for name, v in row.items()))
                for row in rows
            )
        )
    )


def grand_total(column: Column | str) -> Column:
    """Sum over all rows in a single partition. Use only on small, fixed-size summaries."""
    return F.sum(column).over(Window.partitionBy())


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition narrow rows by key before an aggregation with many measures.

    Each scan task sees few rows per key, so it would shuffle a wide partial aggregate for most rows.
    Rebalancing on a copy gives no partitioning guarantee on the key, so hot keys can still be split.
    """
    return df.withColumn("_copy", F.col(key)).hint("rebalance", "_copy").drop("_copy")


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``row_number_col``.

    Spark also applies the limit before the shuffle, so a group's task gets at most ``limit`` rows
    from each input partition.
    """
    ranked = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(row_number_col) <= limit)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_per_group(df, by, order_by, 1, "_position").drop("_position")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared column names, using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize ``df`` and mark it for broadcast if it has at most ``max_rows`` rows.

    A larger input is shuffled as materialized, which lets adaptive execution split skewed keys.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, broadcasting a small key set to avoid a shuffle."""
    matched = df.join(
        broadcast_if_small(keys, MAX_BROADCAST_KEYS), keys.columns, "left_semi"
    )
    return matched.select(*df.columns)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they can be broadcast; otherwise return ``df`` unchanged.

    This is only an optimization for plans that join on the same keys later.
    """
    materialized_keys = materialize(keys)
    if materialized_keys.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(F.broadcast(materialized_keys), keys.columns, "left_semi").select(
        *df.columns
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting the join key to handle skew.

    The salt is a hash of ``spread_by``. Each lookup row is replicated only for the salts that its
    key uses, so rare keys add no overhead and neither side has to be small enough to broadcast.
    ``df`` is read twice. The join is null-safe.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = join_null_safe(salted.select(*on, "_salt").distinct(), lookup, on)
    return join_null_safe(salted, salted_lookup, [*on, "_salt"], how).drop("_salt")
