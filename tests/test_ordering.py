"""Tests that the skew-resistant operators match Spark's built-in window functions and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadrank.operators.grouping import (
    broadcast_if_small,
    salted_lookup_join,
    top_per_group,
)
from leadrank.operators.ordering import (
    with_running_totals,
    with_row_number,
    with_previous_row,
    with_rank,
)
from tests.support import assert_same_rows, make_df, physical_plan

N_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spread_out):
    """Return a DataFrame where over half the rows share a group and score, and one group key is null."""
    id_col = F.col("id")
    return spread_out.range(N_ROWS).select(
        "id",
        F.when(id_col % 10 < 7, 0).when(id_col % 10 < 9, id_col % 41).alias("team"),
        F.when(id_col % 7 < 6, 0.5)
        .otherwise(F.pmod(F.hash("id"), F.lit(20)) / 19)
        .alias("score"),
        (id_col % 3).alias("amount"),
    )


def score_desc_order():
    return [F.desc("score"), F.asc("id")]


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_sum(skewed, by):
    window = Window.partitionBy(*by)
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(*score_desc_order())),
        F.sum("amount").over(window),
    )
    totals_df = with_running_totals(
        skewed, score_desc_order(), {"amount": F.col("amount")}, by
    )
    assert_same_rows(totals_df, expected_df)


def test_rank_matches_window_rank_when_ties_span_partitions(skewed):
    expected_rank = (
        F.rank().over(Window.partitionBy("team").orderBy(F.desc("score"))).cast("long")
    )
    assert_same_rows(
        with_rank(skewed, "rank", "score", "id", ["team"]),
        skewed.select("*", expected_rank),
    )


def test_skewed_group_is_split_across_partitions(skewed):
    ranked_df = with_rank(skewed, "rank", "score", "id", ["team"]).filter("rank > 0")
    assert max_partition_size(ranked_df) < N_ROWS / 3


def test_row_numbers_are_independent_of_partitioning(skewed):
    def add_row_numbers(df):
        return with_row_number(df, "position", score_desc_order(), ["team"])

    assert_same_rows(
        add_row_numbers(skewed.repartition(7)), add_row_numbers(skewed.coalesce(1))
    )


def test_row_number_handles_empty_input(skewed):
    assert (
        with_row_number(skewed.filter("id < 0"), "position", score_desc_order()).count()
        == 0
    )


def test_top_rows_are_limited_before_the_shuffle(skewed):
    top_df = top_per_group(skewed, ["team"], score_desc_order(), 3, "place")
    assert "row_number(), 3, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_null_safe_join(spread_out, skewed, how):
    lookup_df = make_df(spread_out, team=[0, 7, None], name=["big", "small", "none"])
    expected_df = skewed.join(
        lookup_df, skewed.team.eqNullSafe(lookup_df.team), how
    ).drop(lookup_df.team)
    salted_df = salted_lookup_join(skewed, lookup_df, ["team"], ["id"], how)
    assert_same_rows(salted_df, expected_df)
    assert max_partition_size(salted_df) < N_ROWS / 3


def test_broadcasts_only_within_row_limit(spread_out, skewed):
    small_df = spread_out.range(10)
    assert "Broadcast" in physical_plan(
        skewed.join(broadcast_if_small(small_df, 10), "id")
    )
    assert "Broadcast" not in physical_plan(
        skewed.join(broadcast_if_small(small_df, 9), "id")
    )


def test_previous_rows_match_lag(skewed):
    expected_lag = F.lag("amount").over(
        Window.partitionBy("team").orderBy("score", "id")
    )
    actual_df = with_previous_row(skewed, "before", ["score", "id"], ["team"])
    assert_same_rows(
        actual_df.select("id", "before.amount"), skewed.select("id", expected_lag)
    )
