"""Queries that build, deliver and report on the call list."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.domain import HOT, WARM, DateRange, RunDates
from leadrank.functions.numeric import null_to_zero
from leadrank.operators import call_reports, contacts, dedup
from leadrank.operators.grouping import union_all
from leadrank.operators.identity import identity_groups
from leadrank.operators.staging import stage_scores
from leadrank.plans.common import RUN_DATE, RUN_DATES
from leadrank.sources.inputs import Inputs
from leadrank.sources.outputs import (
    BEHAVIOR_SNAPSHOT,
    CALL_LIST,
    STAGED_SCORES,
    Outputs,
)
from leadrank.sources.scratch import as_scratch_table, scratch_folder

CALLS_PER_BROKER = 25
MIN_HOT_DAYS = 3
MAX_CONTACT_GAP_HOURS = 168


def crm_context(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each lead's owner, target product and customer details as of the run date."""
    inputs = Inputs(spark, data_dir)
    return dedup.build_crm_context(inputs.snapshots, inputs.customers, run_date).select(
        "lead_id",
        "broker_id",
        "product_target",
        "assigned_to",
        "customer_name",
        "uf",
        "customer_segment",
    )


def customer_dedup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the highest-scoring lead and the lead count per tax id, across all tiers."""
    sources = _load_dedup_sources(Inputs(spark, data_dir), run_date)
    return dedup.deduplicate_with_lead_counts(*sources, run_date).select(
        "lead_id",
        "cpf_cnpj",
        "customer_id",
        "propensity_score",
        "lead_tier",
        "model_version",
        "n_leads",
    )


def dedup_suppressed_leads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return callable leads removed by deduplication, with the retained lead and its broker."""
    sources = _load_dedup_sources(Inputs(spark, data_dir), run_date)
    return dedup.suppressed_leads(*sources, run_date).drop("score_date")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leads into connected components linked by customer records and tax ids."""
    inputs = Inputs(spark, data_dir)
    return identity_groups(inputs.snapshots, inputs.customers)


def _load_dedup_sources(
    inputs: Inputs, run_dates: RunDates
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        stage_scores(inputs.predictions, run_dates),
        inputs.snapshots,
        inputs.customers,
    )
