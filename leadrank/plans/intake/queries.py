"""Queries that ingest new source data and audit existing data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from leadrank.operators.profiling import audit_join_keys
from leadrank.operators.snapshots import build_state_periods
from leadrank.plans.common import RUN_DATE
from leadrank.sources.inputs import Inputs
from leadrank.sources.outputs import Outputs
from leadrank.sources.scratch import scratch_folder

LEAD_KEYED_TABLES = (
    "leads",
    "lead_events",
    "lead_products",
    "lead_crm",
    "dim_leads",
    "lead_arguments",
)


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each table joined on ``lead_id`` for null, duplicate, orphaned and skewed keys."""
    inputs = Inputs(spark, data_dir)
    return audit_join_keys(
        {name: inputs.table(name) for name in LEAD_KEYED_TABLES}, inputs.leads
    )


def lead_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each lead's status, broker and assignee."""
    return build_state_periods(Inputs(spark, data_dir).snapshots)
