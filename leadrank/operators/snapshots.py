"""Daily CRM lead snapshots. Each run reads the snapshot from the day before its run date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadrank.domain import CLOSED_STATUSES, DateRange, RunDates
from leadrank.functions.dates import in_date_range

LEAD_DAY_KEY = ["score_date", "lead_id"]
STATE_COLUMNS = ("status", "broker_id", "assigned_to")


def is_active() -> Column:
    """Return a predicate for open leads. A null status yields null, so filters drop the row."""
    return ~F.col("status").isin(*CLOSED_STATUSES)


def get_leads_as_of(snapshots: DataFrame, run_dates: RunDates | None) -> DataFrame:
    """Return one prior-day snapshot row per lead and ``score_date``, for the given or all dates."""
    if run_dates is not None:
        snapshots = snapshots.filter(
            in_date_range("partition_date", DateRange.of(run_dates).shifted(-1))
        )
    return (
        snapshots.withColumn("score_date", F.date_add("partition_date", 1))
        .drop("partition_date")
        .dropDuplicates(LEAD_DAY_KEY)
    )


def get_active_leads(snapshots: DataFrame, run_dates: RunDates) -> DataFrame:
    """Return the active leads for each run date."""
    return get_leads_as_of(snapshots.filter(is_active()), run_dates).select(
        "lead_id", "score_date"
    )


def build_state_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive days with the same status, broker and assignee into SCD Type 2 rows."""
    daily_states = snapshots.dropDuplicates(["lead_id", "partition_date"])
    # Gaps and islands: per lead and state, date minus row number is constant on consecutive days.
    state_window = Window.partitionBy("lead_id", *STATE_COLUMNS).orderBy(
        "partition_date"
    )
    island_id = F.unix_date("partition_date") - F.row_number().over(state_window)
    latest_date = snapshots.select(F.max("partition_date")).scalar()
    return (
        daily_states.withColumn("run", island_id)
        .groupBy("lead_id", *STATE_COLUMNS, "run")
        .agg(
            F.min("partition_date").alias("valid_from"),
            F.max("partition_date").alias("valid_to"),
        )
        .select(
            "lead_id",
            "valid_from",
            "valid_to",
            *STATE_COLUMNS,
            (F.col("valid_to") == latest_date).alias("is_current"),
        )
    )
