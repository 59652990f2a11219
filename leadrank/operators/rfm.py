"""Recency, frequency and monetary (RFM) features for each lead."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.domain import LABEL
from leadrank.functions.dates import elapsed_days
from leadrank.functions.numeric import (
    bin_left_closed,
    bin_right_closed,
    clip,
    nan_to_null,
)
from leadrank.functions.scoring import is_labelled
from leadrank.operators.grouping import grand_total

# Bin edges (in days, contacts and BRL) and the points assigned to each bin. Recency and frequency
# are clipped to their last edge.
RECENCY_EDGES = (0, 7, 30, 90, 180, 730)
RECENCY_POINTS = (5, 4, 3, 2, 1)
FREQUENCY_EDGES = (-1, 1, 3, 7, 15, 50)
FREQUENCY_POINTS = (1, 2, 3, 4, 5)
PREMIUM_EDGES = (0, 500, 2000, 5000, 15000, math.inf)
PREMIUM_POINTS = (0, 1, 2, 3, 4)

RFM_FEATURES = (
    "recency_days",
    "frequency_contacts",
    "monetary_premium",
    "monetary_tier",
    "rfm_composite",
)


def with_rfm(leads: DataFrame, as_of: date | datetime) -> DataFrame:
    """Add the RFM features and ``rfm_points``, the sum of the three scores the composite averages.

    A recency of 0 falls outside all bins, so a lead contacted on the run date has a null composite.
    """
    premium = nan_to_null(F.col("total_premium_brl"))
    days_since_contact = elapsed_days(F.col("last_contact_date"), as_of)
    features = {
        "recency_days": clip(days_since_contact, 0, RECENCY_EDGES[-1]),
        "frequency_contacts": clip(F.col("n_contacts_total"), 0, FREQUENCY_EDGES[-1]),
        "monetary_premium": F.log1p(clip(premium, 0.0)),
        "monetary_tier": bin_left_closed(premium, PREMIUM_EDGES, PREMIUM_POINTS).cast(
            "double"
        ),
    }
    points = (
        bin_right_closed(F.col("recency_days"), RECENCY_EDGES, RECENCY_POINTS)
        + bin_right_closed(
            F.col("frequency_contacts"), FREQUENCY_EDGES, FREQUENCY_POINTS
        )
        + F.col("monetary_tier")
    )
    return leads.withColumns(features).withColumns(
        {"rfm_points": points.cast("int"), "rfm_composite": points / 3}
    )


def rfm_features(leads: DataFrame, as_of: date | datetime) -> DataFrame:
    return with_rfm(leads, as_of).select("lead_id", *RFM_FEATURES)


def compute_rfm_segments(leads: DataFrame, as_of: date | datetime) -> DataFrame:
    """Compute conversion rate and lift for each value of ``rfm_points``, including null."""
    segments = (
        with_rfm(leads, as_of)
        .groupBy("rfm_points")
        .agg(
            F.count("*").alias("n_leads"),
            F.count_if(is_labelled()).alias("n_labelled"),
            F.count_if(F.col(LABEL) == 1).alias("n_converted"),
        )
    )
    rate = F.try_divide("n_converted", "n_labelled")
    base_rate = F.try_divide(grand_total("n_converted"), grand_total("n_labelled"))
    return segments.withColumns(
        {"conversion_rate": rate, "lift": F.try_divide(rate, base_rate)}
    )
