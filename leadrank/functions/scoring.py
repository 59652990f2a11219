"""Business rules that map scores and behaviour to tiers, bands and suggested call windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadrank.domain import (
    COLD,
    FIXED_HOT_THRESHOLD,
    FIXED_WARM_THRESHOLD,
    HOT,
    LABEL,
    WARM,
)

Threshold = Column | float | None

SCORE_DECIMALS = 6
SCORE_BANDS = 10

# Call windows, the minimum answer rate for a morning call, and the maximum days since an
# engagement for an afternoon call.
MORNING = "MORNING"
AFTERNOON = "AFTERNOON"
ANY_TIME = "ANY"
RESPONSIVE_ANSWER_RATE = 0.5
RECENT_ENGAGEMENT_DAYS = 3


def is_labelled(label: str = LABEL) -> Column:
    """Return whether the lead's outcome is known."""
    return F.col(label).isin(0, 1)


def assign_tier(
    score: Column,
    hot: Threshold = FIXED_HOT_THRESHOLD,
    warm: Threshold = FIXED_WARM_THRESHOLD,
) -> Column:
    """Assign HOT, WARM or COLD. Thresholds are inclusive minimums; a null one never matches."""
    return F.when(score >= hot, HOT).when(score >= warm, WARM).otherwise(COLD)


def round_score(score: Column) -> Column:
    """Round a score half to even at six decimals for display. Tiers use the unrounded score."""
    return F.bround(score, SCORE_DECIMALS)


def score_band(score: Column) -> Column:
    """Bucket a score into one of ten equal-width bands over [0, 1], numbered 0 to 9."""
    return (
        F.when(score >= 1, SCORE_BANDS - 1)
        .otherwise(F.floor(score * SCORE_BANDS))
        .cast("int")
    )


def suggested_call_window(answer_rate: Column, days_since_engagement: Column) -> Column:
    """Suggest a call window heuristically, defaulting to any time if behaviour is unknown."""
    return (
        F.when(answer_rate >= RESPONSIVE_ANSWER_RATE, MORNING)
        .when(days_since_engagement <= RECENT_ENGAGEMENT_DAYS, AFTERNOON)
        .otherwise(ANY_TIME)
    )
