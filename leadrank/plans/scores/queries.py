"""Queries that stage, tier and monitor the prediction service's scores."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadrank.domain import DateRange
from leadrank.operators import monitoring
from leadrank.operators.staging import stage_scores, to_predictions
from leadrank.plans.common import (
    RUN_DATE,
    RUN_DATES,
    get_daily_scores,
    get_labelled_scores,
)
from leadrank.sources.inputs import Inputs
from leadrank.sources.outputs import Outputs
from leadrank.sources.scratch import scratch_folder
from leadrank.sources.text_files import read_json_lines, write_json_lines


def prediction_handoff(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_version: str = "best",
) -> DataFrame:
    """Write each lead's highest daily score to JSON Lines, then read and stage the files."""
    daily_scores = get_daily_scores(Inputs(spark, data_dir), run_date)
    daily_scores = daily_scores.withColumnRenamed("score", "propensity_score")
    path = scratch_folder(spark, "predictions")
    write_json_lines(
        to_predictions(daily_scores, model_version, datetime.combine(run_date, time())),
        path,
    )
    return stage_scores(read_json_lines(spark, path), run_date)


def tier_migration(
    spark: SparkSession, data_dir: str, run_dates: DateRange = RUN_DATES
) -> DataFrame:
    """Compute day-over-day lead tier transitions within a date range."""
    staged = stage_scores(Inputs(spark, data_dir).predictions, run_dates)
    transition_dates = DateRange(run_dates.first + timedelta(1), run_dates.last)
    return monitoring.tier_migration(staged, transition_dates)


def score_drift(
    spark: SparkSession, data_dir: str, baseline: date = RUN_DATES.first
) -> DataFrame:
    """Measure daily score drift from a baseline date. Drift makes fixed thresholds stale."""
    return monitoring.score_drift(
        stage_scores(Inputs(spark, data_dir).predictions), baseline
    )


def scoring_coverage(
    spark: SparkSession, data_dir: str, run_dates: DateRange = RUN_DATES
) -> DataFrame:
    """Check whether the service scored every active lead exactly once per day, and no others."""
    inputs = Inputs(spark, data_dir)
    staged = stage_scores(inputs.predictions, run_dates)
    return monitoring.scoring_coverage(staged, inputs.snapshots, run_dates)
