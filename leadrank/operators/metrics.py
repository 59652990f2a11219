"""Exact capture thresholds and ranking metrics, overall or per group.

Every function takes scored leads: one row per lead and group, with ``score`` and a 0/1
``converted``. Functions that report list positions also need ``lead_id`` to break ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.domain import CAPTURE_PERCENTS, LABEL
from leadrank.functions.numeric import null_to_zero
from leadrank.functions.scoring import assign_tier
from leadrank.operators.ordering import with_running_totals

METRIC_COLUMNS = ("auroc", "aucpr", "base_rate", "lift_top10")


@dataclass(frozen=True)
class Thresholds:
    """Score thresholds that capture 50%, 90% and 95% of converters, and the share of leads to call."""

    t50: float | None
    t90: float | None
    t95: float | None
    base_rate: float | None
    leads_at_t50: float | None
    leads_at_t90: float | None
    leads_at_t95: float | None

    @classmethod
    def fit(cls, scored: DataFrame) -> Thresholds:
        return cls(**capture_thresholds(scored).drop("n_leads").first().asDict())

    def tier(self, score: Column) -> Column:
        """Assign a tier so that HOT captures 50% of converters, and HOT plus WARM captures 90%."""
        return assign_tier(score, hot=self.t50, warm=self.t90)


def with_cumulative_counts(
    scored: DataFrame, by: Sequence[str] = (), order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Add cumulative and total counts of leads and converters, by descending score by default."""
    order_by = order_by or [F.desc("score"), F.asc("lead_id")]
    return with_running_totals(
        scored, order_by, {"leads": F.lit(1), "converters": F.col(LABEL)}, by
    )


def gains_curve(scored: DataFrame) -> DataFrame:
    """Compute the cumulative share of converters captured and leads called at each list position."""
    return with_cumulative_counts(scored).select(
        "lead_id",
        "score",
        LABEL,
        F.col("cum_leads").alias("list_position"),
        "cum_converters",
        F.try_divide("cum_converters", "total_converters").alias("capture_share"),
        (F.col("cum_leads") / F.col("total_leads")).alias("leads_share"),
    )


def capture_thresholds(
    scored: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = CAPTURE_PERCENTS,
) -> DataFrame:
    """Compute the score ``tN`` and share of leads at which N% of converters are first captured.

    Both are null when there are no converters.
    """
    leads_share = F.col("cum_leads") / F.col("total_leads")
    return (
        with_cumulative_counts(scored.select(*by, "lead_id", "score", LABEL), by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_leads"),
            *_threshold_columns(percents),
            F.avg(LABEL).alias("base_rate"),
            *(
                F.min(F.when(_meets_capture_target(p), leads_share)).alias(
                    f"leads_at_t{p}"
                )
                for p in percents
            ),
        )
    )


def score_histogram(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count leads and converters per distinct score."""
    return scored.groupBy(*by, "score").agg(
        F.count("*").alias("n_leads"), F.sum(LABEL).alias("n_converted")
    )


def compute_ranking_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = CAPTURE_PERCENTS,
) -> DataFrame:
    """Compute size, mean score, AUROC, average precision, base rate, lift and thresholds per group.

    All metrics derive from the score histogram, so tied leads are aggregated before sorting.
    Metrics that require an absent class are null, except lift, which is 0.
    """
    measures = {"leads": F.col("n_leads"), "converters": F.col("n_converted")}
    curve = with_running_totals(
        score_histogram(scored, by), [F.desc("score")], measures, by
    )
    return summarise_curve(curve, by, percents)


def compute_score_thresholds(
    scored: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = CAPTURE_PERCENTS,
) -> DataFrame:
    """Compute the ``tN`` thresholds for groups with converters. Non-converters do not affect them."""
    metrics = compute_ranking_metrics(scored.filter(F.col(LABEL) == 1), by, percents)
    return metrics.select(*by, *(f"t{percent}" for percent in percents))


def summarise_curve(
    curve: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Aggregate a score histogram with running totals into ``compute_ranking_metrics`` output."""
    leads = F.col("n_leads")
    converters = F.col("n_converted")
    cum_leads = F.col("cum_leads")
    cum_converters = F.col("cum_converters")
    total_leads = F.sum(leads)
    total_converters = F.sum(converters)
    base_rate = total_converters / total_leads
    # A pair is concordant when the converter scores above the non-converter; ties count as half.
    concordant_pairs = F.sum((leads - converters) * (cum_converters - converters / 2))
    total_pairs = total_converters.cast("double") * (total_leads - total_converters)
    precision_sum = F.sum(converters * (cum_converters / cum_leads))
    # A score reaches the interpolated 90th percentile if at most (n - 1) / 10 leads are above it.
    in_top_decile = (cum_leads - leads) * 10 < F.col("total_leads")
    top_decile_rate = F.sum(F.when(in_top_decile, converters)) / F.sum(
        F.when(in_top_decile, leads)
    )
    return curve.groupBy(*by).agg(
        null_to_zero(total_leads).alias("n_leads"),
        (F.sum(leads * F.col("score")) / total_leads).alias("mean_score"),
        F.try_divide(concordant_pairs, total_pairs).alias("auroc"),
        F.try_divide(precision_sum, total_converters).alias("aucpr"),
        base_rate.alias("base_rate"),
        null_to_zero(F.try_divide(top_decile_rate, base_rate)).alias("lift_top10"),
        *_threshold_columns(percents),
    )


def _meets_capture_target(percent: int) -> Column:
    """Check whether cumulative capture reaches ``percent``, using exact integer arithmetic."""
    total = F.col("total_converters")
    return (total > 0) & (F.col("cum_converters") * 100 >= total * percent)


def _threshold_columns(percents: Sequence[int]) -> list[Column]:
    return [
        F.max(F.when(_meets_capture_target(p), F.col("score"))).alias(f"t{p}")
        for p in percents
    ]
