"""Queries over lead activity history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadrank.domain import DateRange, RunDates
from leadrank.jobs.features import publish_behavior
from leadrank.operators import behavior_history as history
from leadrank.operators import profiling, sketches, snapshots
from leadrank.plans.common import RUN_DATE, RUN_DATES
from leadrank.sources.inputs import Inputs
from leadrank.sources.outputs import BEHAVIOR_SNAPSHOT, Outputs


def active_leads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the leads for the daily feature and scoring jobs: those open the previous day."""
    return snapshots.get_active_leads(Inputs(spark, data_dir).snapshots, run_date)


def behavior_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the model's 29 behaviour features for every lead that has an event."""
    return history.build_behavior_history(Inputs(spark, data_dir).events, run_date)


def pre_conversion_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the model's behaviour features using only data from before each lead converted."""
    inputs = Inputs(spark, data_dir)
    return history.build_pre_conversion_history(
        inputs.leads, inputs.snapshots, inputs.events, run_date
    )


def approx_channel_reach(
    spark: SparkSession, data_dir: str, run_dates: DateRange = RUN_DATES
) -> DataFrame:
    """Estimate distinct leads per channel, run date and trailing window."""
    return sketches.approx_channel_reach(Inputs(spark, data_dir).events, run_dates)
