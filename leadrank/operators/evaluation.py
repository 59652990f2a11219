"""Evaluation reports on lead ranking quality, built on ``metrics``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.domain import CAPTURE_PERCENTS, LABEL
from leadrank.functions.numeric import integer_divide
from leadrank.operators.grouping import stack_rows
from leadrank.operators.metrics import (
    METRIC_COLUMNS,
    capture_thresholds,
    compute_score_thresholds,
    with_cumulative_counts,
    compute_ranking_metrics,
)
from leadrank.operators.sampling import FOLDS, stratify
from leadrank.operators.snapshots import get_leads_as_of
from leadrank.operators.staging import get_highest_scores, with_outcomes
from leadrank.sources.scratch import materialize

CAPACITY_PERCENTS = (5, 10, 20, 30, 50)
SEGMENT_ATTRIBUTES = ("broker_segment", "lead_source", "uf", "campaign_id")


def decile_lift(scored: DataFrame) -> DataFrame:
    """Compute conversions, lift and cumulative capture for each decile of the ranked leads."""
    decile = integer_divide((F.col("cum_leads") - 1) * 10, F.col("total_leads")) + 1
    total_converters = F.max("total_converters")
    return (
        with_cumulative_counts(scored)
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("n_leads"),
            F.sum(LABEL).alias("n_converted"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.try_divide(F.avg(LABEL), total_converters / F.max("total_leads")).alias(
                "lift"
            ),
            F.try_divide(F.max("cum_converters"), total_converters).alias(
                "cum_capture"
            ),
        )
    )


def contact_efficiency(
    scored: DataFrame, capacities: Sequence[int] = CAPACITY_PERCENTS
) -> DataFrame:
    """Compare the converters reached at each call capacity under SCORE and QUEUE ordering.

    QUEUE calls the least recently contacted lead first, so ``scored`` needs ``last_contact_date``.
    """
    last_contact_day = F.coalesce(
        F.unix_date("last_contact_date").cast("double"), F.lit(-math.inf)
    )
    call_order_rows = stack_rows(
        [
            {"call_order": "SCORE", "sort_key": -F.col("score")},
            {"call_order": "QUEUE", "sort_key": last_contact_day},
        ]
    )
    ranked = with_cumulative_counts(
        scored.select("lead_id", LABEL, call_order_rows),
        ["call_order"],
        [F.asc("sort_key"), F.asc("lead_id")],
    )
    cutoff_rank = integer_divide(F.col("total_leads") * F.col("capacity_pct") + 99, 100)
    base_rate = F.col("total_converters") / F.col("total_leads")
    precision_at_k = F.col("cum_converters") / F.col("cum_leads")
    return (
        ranked.withColumn("capacity_pct", F.explode(F.lit(list(capacities))))
        .filter(F.col("cum_leads") == cutoff_rank)
        .select(
            "call_order",
            "capacity_pct",
            F.col("cum_leads").alias("n_called"),
            F.col("cum_converters").alias("n_converted"),
            F.try_divide("cum_converters", "total_converters").alias("capture_share"),
            F.try_divide(precision_at_k, base_rate).alias("lift_over_random"),
        )
    )


def threshold_cross_validation(
    scored: DataFrame, folds: int = FOLDS, percents: Sequence[int] = CAPTURE_PERCENTS
) -> DataFrame:
    """Evaluate capture thresholds on each held-out fold after fitting them on the other folds."""
    stratified = materialize(
        stratify(scored, folds=folds, seed=None).select("fold", "score", LABEL)
    )
    other_folds = F.explode(F.array_remove(F.lit(list(range(folds))), F.col("fold")))
    fold_thresholds = compute_score_thresholds(
        stratified.select("score", LABEL, other_folds.alias("fold")), ["fold"], percents
    )
    threshold_rows = stack_rows(
        {"capture_pct": p, "threshold": F.col(f"t{p}")} for p in percents
    )
    meets_threshold = (F.col("score") >= F.col("threshold")).cast("int")
    return (
        stratified.join(
            F.broadcast(fold_thresholds), "fold", "left"
        )  # Safe to broadcast: one row per fold
        .select("fold", "score", LABEL, threshold_rows)
        .groupBy("fold", "capture_pct", "threshold")
        .agg(
            F.count("*").alias("n_leads"),
            F.sum(LABEL).alias("n_converters"),
            F.try_divide(F.sum(meets_threshold * F.col(LABEL)), F.sum(LABEL)).alias(
                "capture_share"
            ),
            F.avg(meets_threshold).alias("leads_share"),
        )
    )


def thresholds_by_product(
    scored: DataFrame, snapshots: DataFrame, run_date: date
) -> DataFrame:
    """Compute capture thresholds per target product; leads without one form a null group."""
    targets = get_leads_as_of(snapshots, run_date).select("lead_id", "product_target")
    return capture_thresholds(
        scored.join(targets, "lead_id", "left"), ["product_target"]
    )


def metrics_by_segment(
    scored: DataFrame, crm: DataFrame, attributes: Sequence[str] = SEGMENT_ATTRIBUTES
) -> DataFrame:
    """Compute ranking metrics for every value of each CRM attribute, including null."""
    keys = ["attribute_name", "attribute_value"]
    attribute_rows = stack_rows(
        {"attribute_name": name, "attribute_value": F.col(name)} for name in attributes
    )
    enriched = scored.join(crm.dropDuplicates(["lead_id"]), "lead_id", "left")
    metrics = compute_ranking_metrics(
        enriched.select("score", LABEL, attribute_rows), keys
    )
    return metrics.select(*keys, "n_leads", "mean_score", *METRIC_COLUMNS)


def version_backtest(staged: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute ranking metrics and thresholds for each score date and model version."""
    keys = ["score_date", "model_version"]
    scored = with_outcomes(get_highest_scores(staged, keys), leads)
    return compute_ranking_metrics(scored, keys).drop("mean_score")
