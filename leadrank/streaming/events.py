"""Streaming jobs that process incoming CRM events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadrank.domain import ENGAGEMENT_EVENTS, HOT, QUOTE_VIEWED
from leadrank.functions.dates import utc_date, utc_midnight
from leadrank.operators.behavior_snapshot import (
    events_per_run_date,
    snapshot_rows,
    snapshot_tally,
)
from leadrank.operators.call_timing import calls
from leadrank.operators.grouping import stack_rows
from leadrank.operators.snapshots import LEAD_DAY_KEY, get_active_leads
from leadrank.operators.staging import stage_scores
from leadrank.sources.keyed_table import BatchId, KeyedTable
from leadrank.sources.scratch import materialize
from leadrank.sources.tallied_table import EventAggregateTable
from leadrank.streaming.sinks import append_by_date, build_foreach_batch_writer

SURGE_WINDOW_DAYS = 7
MIN_SURGE_ENGAGEMENTS = 5
SURGE_KEY = ["lead_id", "window_end"]


def land_events(events: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append raw events to the date-partitioned table that the daily jobs read."""
    return append_by_date(events, "event_date", path, checkpoint)


def maintain_behavior_snapshot(
    events: DataFrame,
    snapshots: DataFrame,
    run_date: date,
    features: EventAggregateTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Initialize a row per active lead, then update features for the leads in each micro-batch."""

    def build_active_lead_snapshot(aggregates_df: DataFrame) -> DataFrame:
        materialized_df = materialize(aggregates_df)
        return snapshot_rows(
            materialized_df,
            features.read(materialized_df.select(*LEAD_DAY_KEY)).select(*LEAD_DAY_KEY),
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        empty_aggregates_df = snapshot_tally().of(batch_df.limit(0), LEAD_DAY_KEY)
        initial_snapshot_df = snapshot_rows(
            empty_aggregates_df, get_active_leads(snapshots, run_date)
        )
        features.upsert(initial_snapshot_df, BatchId("active leads"))
        features.absorb(batch_df, batch_id, build_active_lead_snapshot)

    return build_foreach_batch_writer(
        events_per_run_date(events, run_date, ["channel"]), process_batch, checkpoint
    )


def flag_engagement_surges(
    events: DataFrame,
    surges: KeyedTable,
    checkpoint: str,
    min_engagements: int = MIN_SURGE_ENGAGEMENTS,
    max_delay_days: int | None = None,
) -> DataStreamWriter:
    """Upsert each lead and date whose trailing one-week window reaches ``min_engagements``.

    Both window bounds are inclusive, so each event falls in eight windows. Eight consecutive
    windows share one state row, reducing state updates per event from eight to two.
    Late events are never dropped by default. ``max_delay_days`` sets a watermark to bound state.
    """
    window_length = SURGE_WINDOW_DAYS + 1
    engagements_df = events.filter(
        F.col("event_type").isin(*ENGAGEMENT_EVENTS) & F.col("lead_id").isNotNull()
    ).withColumn("day", utc_midnight(F.col("event_date")))
    windowed_df = _with_optional_watermark(engagements_df, max_delay_days).withColumn(
        "block",
        F.window("day", f"{2 * window_length - 1} days", f"{window_length} days"),
    )
    block_start = utc_date(F.col("block.start"))
    day_offset = F.datediff("event_date", block_start)
    is_quote = F.col("event_type") == QUOTE_VIEWED
    count_exprs, windows = [], []
    for start_offset in range(window_length):
        in_window = day_offset.between(start_offset, start_offset + SURGE_WINDOW_DAYS)
        count_exprs.append(F.count_if(in_window).alias(f"engagements_{start_offset}"))
        count_exprs.append(
            F.count_if(in_window & is_quote).alias(f"quotes_{start_offset}")
        )
        windows.append(
            {
                "window_end": F.date_add(block_start, start_offset + SURGE_WINDOW_DAYS),
                "n_engagements": F.col(f"engagements_{start_offset}"),
                "n_quotes_viewed": F.col(f"quotes_{start_offset}"),
            }
        )
    # Counts only increase, so a window that reaches the threshold never needs to be retracted.
    flagged_df = (
        windowed_df.groupBy("lead_id", "block")
        .agg(*count_exprs)
        .select("lead_id", stack_rows(windows))
        .filter(F.col("n_engagements") >= max(min_engagements, 1))
    )
    return _build_upsert_writer(flagged_df, surges, checkpoint)


def match_hot_lead_calls(
    predictions: DataFrame,
    events: DataFrame,
    matches: KeyedTable,
    checkpoint: str,
    max_delay_days: int | None = None,
) -> DataStreamWriter:
    """Upsert counts of same-day and next-day calls for each lead and date with a HOT score.

    Uses a union and one aggregation instead of a stream-stream join, so state is a few values
    per lead and date, regardless of the number or arrival order of predictions and calls.
    Late data is never dropped by default. ``max_delay_days`` sets a watermark to bound state.
    """
    hot_scores_df = stage_scores(predictions).filter(F.col("lead_tier") == HOT)
    call_date = F.col("event_date")
    candidate_score_dates = F.explode(
        F.array(call_date, F.date_sub(call_date, 1))
    ).alias("score_date")
    calls_df = calls(events).filter(call_date.isNotNull())
    combined_df = hot_scores_df.select(
        *LEAD_DAY_KEY, F.lit(True).alias("hot")
    ).unionByName(
        calls_df.select(candidate_score_dates, "lead_id", "event_date", "answered"),
        allowMissingColumns=True,
    )
    aggregates_df = (
        _with_optional_watermark(
            combined_df.withColumn("day", utc_midnight(F.col("score_date"))),
            max_delay_days,
        )
        .groupBy("lead_id", "day")
        .agg(
            F.bool_or("hot").alias("hot"),
            F.count(call_date).alias("n_calls"),
            F.count_if("answered").alias("n_answered"),
            F.min(call_date).alias("first_call_date"),
        )
    )
    daily_df = aggregates_df.withColumn(
        "day", utc_date(F.col("day"))
    ).withColumnRenamed("day", "score_date")
    matched_df = daily_df.filter("hot").drop("hot")
    return _build_upsert_writer(matched_df, matches, checkpoint)


def _with_optional_watermark(df: DataFrame, max_delay_days: int | None) -> DataFrame:
    return (
        df
        if max_delay_days is None
        else df.withWatermark("day", f"{max_delay_days} days")
    )


def _build_upsert_writer(
    aggregates_df: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Build an update-mode writer that upserts each micro-batch into ``table``.

    Retried batches are not skipped, as they must be evaluated to update the state store.
    Repeating the upsert is safe.
    """
    writer = build_foreach_batch_writer(
        aggregates_df, lambda batch_df, _: table.upsert(batch_df), checkpoint
    )
    return writer.outputMode("update")
