"""Deduplicate leads by tax id, so that two brokers never call the same customer.

Tax ids are matched exactly, and all missing ones form a single group. ``suppressed_leads``
reports the leads dropped as a result; ``identity`` links customers that exact matching misses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.domain import COLD, RunDates
from leadrank.operators.grouping import (
    first_per_group,
    join_null_safe,
    salted_lookup_join,
)
from leadrank.operators.snapshots import LEAD_DAY_KEY, get_leads_as_of
from leadrank.sources.scratch import materialize

CUSTOMER_DAY_KEY = ["score_date", "customer_id"]
TAX_ID_DAY_KEY = ["score_date", "cpf_cnpj"]


def has_tax_id() -> Column:
    """Return false for null, empty and all-zero placeholder tax ids."""
    return F.coalesce(F.col("cpf_cnpj").rlike("[1-9]"), F.lit(False))


def lead_priority_order() -> list[Column]:
    return [
        F.desc("propensity_score"),
        F.asc("lead_id"),
        F.asc_nulls_last("model_version"),
    ]


def best_per_tax_id(candidates: DataFrame) -> DataFrame:
    return first_per_group(candidates, TAX_ID_DAY_KEY, lead_priority_order())


def join_customers(
    leads: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join leads to their customers, salting the join key to handle skew."""
    return salted_lookup_join(
        materialize(leads), customers, ["customer_id"], ["lead_id"], how
    )


def build_crm_context(
    snapshots: DataFrame, customers: DataFrame, run_dates: RunDates
) -> DataFrame:
    """Join each lead's snapshot row to its customer, dropping leads with no matching customer."""
    return join_customers(get_leads_as_of(snapshots, run_dates), customers)


def customer_winners(
    staged: DataFrame,
    snapshots: DataFrame,
    customers: DataFrame,
    run_dates: RunDates | None,
) -> DataFrame:
    """Return the top staged row per run date and tax id, with its snapshot and customer columns.

    Rows are deduplicated by lead, then by customer, then by tax id. Deduplicating before each
    join avoids shuffling all rows of a hot key to one task.
    """
    return _deduplicate_leads(
        _join_scores_to_leads(staged, snapshots, run_dates), customers
    )


def deduplicate_with_lead_counts(
    staged: DataFrame, snapshots: DataFrame, customers: DataFrame, run_dates: RunDates
) -> DataFrame:
    """Deduplicate like ``customer_winners`` and add ``n_leads``, each group's original lead count."""
    leads = materialize(
        _join_scores_to_leads(
            staged, _select_snapshot_columns(snapshots, "customer_id"), run_dates
        )
    )
    tax_ids = customers.select("customer_id", "cpf_cnpj")
    lead_counts = (
        leads.groupBy(*CUSTOMER_DAY_KEY)
        .count()
        .join(tax_ids, "customer_id")
        .groupBy(*TAX_ID_DAY_KEY)
        .agg(F.sum("count").alias("n_leads"))
    )
    return join_null_safe(
        _deduplicate_leads(leads, tax_ids), lead_counts, TAX_ID_DAY_KEY
    )


def suppressed_leads(
    staged: DataFrame, snapshots: DataFrame, customers: DataFrame, run_dates: RunDates
) -> DataFrame:
    """Return the HOT and WARM leads dropped by tax id deduplication, each with the retained lead."""
    non_cold_scores = staged.filter(F.col("lead_tier") != COLD)
    leads = _join_scores_to_leads(
        non_cold_scores,
        _select_snapshot_columns(snapshots, "customer_id", "broker_id"),
        run_dates,
    )
    candidates = materialize(
        join_customers(leads, customers.select("customer_id", "cpf_cnpj"))
    )
    retained_leads = best_per_tax_id(candidates).select(
        *TAX_ID_DAY_KEY,
        F.col("lead_id").alias("winner_lead_id"),
        F.col("propensity_score").alias("winner_score"),
        F.col("broker_id").alias("winner_broker_id"),
    )
    return (
        salted_lookup_join(
            candidates, retained_leads, TAX_ID_DAY_KEY, spread_by=["lead_id"]
        )
        .filter(F.col("lead_id") != F.col("winner_lead_id"))
        .select(
            *LEAD_DAY_KEY,
            "propensity_score",
            "broker_id",
            "winner_lead_id",
            "winner_score",
            "winner_broker_id",
            (~F.col("broker_id").eqNullSafe(F.col("winner_broker_id"))).alias(
                "other_broker"
            ),
            (~has_tax_id()).alias("tax_id_missing"),
        )
    )


def _select_snapshot_columns(snapshots: DataFrame, *columns: str) -> DataFrame:
    return snapshots.select("lead_id", "partition_date", *columns)


def _join_scores_to_leads(
    staged: DataFrame, snapshots: DataFrame, run_dates: RunDates | None
) -> DataFrame:
    top_scores = first_per_group(staged, LEAD_DAY_KEY, lead_priority_order())
    with_customer = snapshots.filter(F.col("customer_id").isNotNull())
    return top_scores.join(get_leads_as_of(with_customer, run_dates), LEAD_DAY_KEY)


def _deduplicate_leads(leads: DataFrame, customers: DataFrame) -> DataFrame:
    best_per_customer = first_per_group(leads, CUSTOMER_DAY_KEY, lead_priority_order())
    return best_per_tax_id(best_per_customer.join(customers, "customer_id"))
