"""Queries that replay full input tables through a streaming job and read its output.

Each replay delivers rows out of order in several batches, restarting the job between batches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.jobs import streams
from leadrank.plans.common import RUN_DATE
from leadrank.sources.inputs import Inputs
from leadrank.sources.outputs import Outputs
from leadrank.streaming.arrivals import replay
from leadrank.streaming.events import MIN_SURGE_ENGAGEMENTS


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct leads and late-arriving events per date in the landed table."""
    inputs, outputs = _create_inputs_and_outputs(spark, data_dir)
    landed_df = replay(inputs, streams.event_landing(outputs))
    return landed_df.groupBy("event_date").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("lead_id").alias("n_leads"),
        F.count_if(F.col("loaded_at").cast("date") > F.col("event_date")).alias(
            "n_late"
        ),
    )


def stream_behavior_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the behavior snapshot, updated incrementally from the event stream."""
    inputs, outputs = _create_inputs_and_outputs(spark, data_dir)
    return replay(inputs, streams.behavior_snapshot(inputs, outputs, run_date))


def stream_engagement_surges(
    spark: SparkSession, data_dir: str, min_engagements: int = MIN_SURGE_ENGAGEMENTS
) -> DataFrame:
    """Return each lead's sliding one-week windows that reach ``min_engagements``."""
    inputs, outputs = _create_inputs_and_outputs(spark, data_dir)
    job = streams.engagement_surges(outputs, min_engagements)
    return replay(inputs, job)


def stream_hot_lead_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the prediction and event streams to show if each HOT score got a call within a day."""
    inputs, outputs = _create_inputs_and_outputs(spark, data_dir)
    return replay(inputs, streams.hot_lead_calls(outputs))


def stream_staged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid predictions for all dates from the stream's append-only output table."""
    inputs, outputs = _create_inputs_and_outputs(spark, data_dir)
    return replay(inputs, streams.staged_scores(outputs))


def stream_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's latest score and tier, updated from the prediction stream."""
    inputs, outputs = _create_inputs_and_outputs(spark, data_dir)
    job = streams.latest_scores(outputs)
    return replay(inputs, job).drop("scored_at")


def stream_customer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked lead per tax ID and date, updated from the prediction stream."""
    inputs, outputs = _create_inputs_and_outputs(spark, data_dir)
    return replay(inputs, streams.customer_winners(inputs, outputs))


def _create_inputs_and_outputs(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Outputs]:
    inputs = Inputs(spark, data_dir)
    return inputs, Outputs.in_scratch(inputs.spark)
