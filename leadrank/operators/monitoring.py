"""Daily monitoring of staged scores: tier migration, drift and coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.domain import HOT, WARM, DateRange
from leadrank.functions.dates import explode_date_range, in_date_range
from leadrank.functions.numeric import sum_columns, null_to_zero
from leadrank.functions.scoring import SCORE_BANDS, score_band, assign_tier
from leadrank.operators.grouping import grand_total, stack_rows
from leadrank.operators.snapshots import LEAD_DAY_KEY, is_active, get_leads_as_of
from leadrank.operators.staging import get_highest_scores

UNSCORED = "NONE"


def tier_migration(staged: DataFrame, run_dates: DateRange) -> DataFrame:
    """Compute the lead count and mean absolute score change per day-over-day tier transition."""
    day = F.col("score_date")
    score = F.col("propensity_score")
    before_after_rows = stack_rows(
        [
            {"score_date": day, "before": None, "after": score},
            {"score_date": F.date_add(day, 1), "before": score, "after": None},
        ]
    )
    transitions = (
        staged.select("lead_id", before_after_rows)
        .filter(in_date_range("score_date", run_dates))
        .groupBy(*LEAD_DAY_KEY)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    before, after = F.col("before"), F.col("after")
    return transitions.groupBy(
        "score_date",
        _tier_or_unscored(before).alias("from_tier"),
        _tier_or_unscored(after).alias("to_tier"),
    ).agg(
        F.count("*").alias("n_leads"),
        F.avg(F.abs(after - before)).alias("mean_abs_change"),
    )


def score_drift(staged: DataFrame, baseline_date: date) -> DataFrame:
    """Compute daily mean score, tier shares and population stability index (PSI) against a baseline.

    Add-one smoothing keeps the PSI finite when a score band is empty.
    """
    score = F.col("score")
    daily_stats = (
        get_highest_scores(staged)
        .withColumns({"band": score_band(score), "lead_tier": assign_tier(score)})
        .groupBy("score_date")
        .agg(
            F.count("*").alias("n_leads"),
            F.avg(score).alias("mean_score"),
            F.avg((F.col("lead_tier") == HOT).cast("int")).alias("hot_share"),
            F.avg((F.col("lead_tier") == WARM).cast("int")).alias("warm_share"),
            *(
                F.count_if(F.col("band") == b).alias(f"band_{b}")
                for b in range(SCORE_BANDS)
            ),
        )
    )

    def get_baseline_count(count_col: str) -> Column:
        return null_to_zero(
            grand_total(F.when(F.col("score_date") == baseline_date, F.col(count_col)))
        )

    def compute_psi_term(band_col: str) -> Column:
        actual = (F.col(band_col) + 1) / (F.col("n_leads") + SCORE_BANDS)
        expected = (get_baseline_count(band_col) + 1) / (
            get_baseline_count("n_leads") + SCORE_BANDS
        )
        return (actual - expected) * F.log(actual / expected)

    band_cols = [f"band_{b}" for b in range(SCORE_BANDS)]
    return daily_stats.withColumn(
        "stability_index", sum_columns(map(compute_psi_term, band_cols))
    ).drop(*band_cols)


def scoring_coverage(
    staged: DataFrame, snapshots: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Count leads per run date that were missed, scored while inactive or unknown, or rescored."""
    document_counts = staged.groupBy(*LEAD_DAY_KEY).agg(
        F.count("*").alias("n_documents")
    )
    known_leads = get_leads_as_of(snapshots, run_dates).select(
        *LEAD_DAY_KEY, F.coalesce(is_active(), F.lit(False)).alias("active")
    )
    active = F.col("active")
    scored = F.col("n_documents").isNotNull()
    counts = (
        document_counts.join(known_leads, LEAD_DAY_KEY, "full")
        .groupBy("score_date")
        .agg(
            F.count_if(active).alias("n_active"),
            F.count_if(scored).alias("n_scored"),
            F.count_if(active & ~scored).alias("n_missed"),
            F.count_if(~active & scored).alias("n_inactive"),
            F.count_if(active.isNull()).alias("n_unknown"),
            F.count_if(F.col("n_documents") > 1).alias("n_rescored"),
        )
    )
    date_spine = staged.sparkSession.range(1).select(
        explode_date_range(run_dates).alias("score_date")
    )
    return date_spine.join(counts, "score_date", "left").fillna(0)


def _tier_or_unscored(score: Column) -> Column:
    return F.when(score.isNull(), UNSCORED).otherwise(assign_tier(score))
