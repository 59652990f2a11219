"""Approximate metrics with error bounds, using mergeable sketches over sorts and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadrank.domain import CAPTURE_PERCENTS, LABEL, WINDOW_DAYS, DateRange
from leadrank.functions.dates import explode_date_range, in_date_range
from leadrank.operators.grouping import stack_rows
from leadrank.operators.matrix import feature_names
from leadrank.operators.metrics import compute_ranking_metrics, summarise_curve
from leadrank.sources.scratch import materialize

# Score quantiles have a relative rank error of at most 1 / SCORE_ACCURACY.
SCORE_ACCURACY = 10_000

# Number of evenly spaced score quantiles used to estimate the share of leads meeting a threshold.
QUANTILE_GRID_SIZE = 1_000

# Equal-width bins over [0, 1] in each daily score histogram, and the maximum binning errors.
SCORE_BINS = 16_384
AUROC_TOLERANCE, AUCPR_TOLERANCE = 0.001, 0.01

# A feature's KLL sketch is exact up to this many rows. Above that, its rank error is below 0.0004
# with 99% confidence.
FEATURE_SKETCH_SIZE = 8_192

# A distinct-count sketch is exact up to 2 ** 14 leads and has a 0.8% standard error above that.
REACH_SKETCH_BITS = 14

FEATURE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def approx_capture_thresholds(
    scored: DataFrame, percents: Sequence[int] = CAPTURE_PERCENTS
) -> DataFrame:
    """Estimate daily capture thresholds and lead shares in one aggregation (rank error <= 0.001)."""
    # Negate scores so that quantiles run in descending score order.
    negated_score = -F.col("score")
    negated_converter_score = F.when(F.col(LABEL) == 1, negated_score)
    daily_quantiles = scored.groupBy("score_date").agg(
        F.sum(LABEL).alias("n_converters"),
        F.percentile_approx(
            negated_converter_score, [p / 100 for p in percents], SCORE_ACCURACY
        ).alias("at"),
        F.percentile_approx(
            negated_score, _midpoint_quantile_ranks(QUANTILE_GRID_SIZE), SCORE_ACCURACY
        ).alias("grid"),
    )
    threshold_rows = stack_rows(
        {"capture_pct": p, "cut": F.col("at")[i]} for i, p in enumerate(percents)
    )
    points_within_cutoff = F.filter("grid", lambda point: point <= F.col("cut"))
    return (
        daily_quantiles.filter(F.col("n_converters") > 0)
        .select("*", threshold_rows)
        .select(
            "score_date",
            "capture_pct",
            "n_converters",
            (0.0 - F.col("cut")).alias("threshold"),
            (F.size(points_within_cutoff) / QUANTILE_GRID_SIZE).alias("leads_share"),
        )
    )


def approx_ranking_metrics(scored: DataFrame, n_bins: int = SCORE_BINS) -> DataFrame:
    """Estimate daily AUROC and average precision from a bounded-size, single-pass histogram.

    Binning loses only the order within each bin, and the histogram bounds the resulting error.
    Dates whose error bound exceeds a tolerance fall back to the exact computation.
    """
    score = F.col("score")
    date_window = Window.partitionBy("score_date")
    cumulative_window = date_window.orderBy(F.desc("score"))
    curve = materialize(
        scored.groupBy("score_date", F.floor(score * n_bins).alias("bin"))
        .agg(
            F.count("*").alias("n_leads"),
            F.sum(LABEL).alias("n_converted"),
            (F.min(score) < F.max(score)).alias("unordered"),
        )
        .withColumnRenamed("bin", "score")
        .withColumns(
            {
                "cum_leads": F.sum("n_leads").over(cumulative_window),
                "cum_converters": F.sum("n_converted").over(cumulative_window),
                "total_leads": F.sum("n_leads").over(date_window),
                "n_converters": F.sum("n_converted").over(date_window),
            }
        )
    )
    metrics = summarise_curve(curve, ["score_date"], percents=())
    if fallback_dates := _find_dates_exceeding_tolerance(curve):
        is_fallback_date = F.col("score_date").isin(fallback_dates)
        exact_metrics = compute_ranking_metrics(
            scored.filter(is_fallback_date), ["score_date"], percents=()
        )
        metrics = metrics.filter(~is_fallback_date).unionByName(exact_metrics)
    n_converters = (
        F.round(F.col("base_rate") * F.col("n_leads"))
        .cast("long")
        .alias("n_converters")
    )
    return metrics.select("score_date", "n_leads", n_converters, "auroc", "aucpr")


def approx_channel_reach(
    events: DataFrame, run_dates: DateRange, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct leads per channel, run date and trailing window.

    One scan builds a sketch per channel and day, and these are merged for each window. Theta
    sketches keep the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    daily_sketches = (
        events.filter(
            in_date_range("event_date", run_dates.reaching_back(max(windows)))
        )
        .filter(F.col("lead_id").isNotNull() & F.col("channel").isNotNull())
        .groupBy("channel", "event_date")
        .agg(
            F.count("*").alias("n_events"),
            # Hash the id first because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("lead_id"), REACH_SKETCH_BITS).alias("leads"),
        )
    )
    reach = F.theta_sketch_estimate(F.theta_union_agg("leads", REACH_SKETCH_BITS))
    return (
        daily_sketches.withColumn("score_date", explode_date_range(run_dates))
        .withColumn("window_days", F.explode(F.lit(list(windows))))
        .filter(F.datediff("score_date", "event_date").between(0, F.col("window_days")))
        .groupBy("score_date", "window_days", "channel")
        .agg(F.sum("n_events").alias("n_events"), reach.alias("n_leads"))
    )


def approx_feature_quantiles(
    matrix: DataFrame, percents: Sequence[int] = FEATURE_PERCENTS
) -> DataFrame:
    """Estimate each feature's percentiles, including imputed values, without interpolation."""
    sketch = F.kll_sketch_agg_double("value", FEATURE_SKETCH_SIZE)
    ranks = F.lit([percent / 100 for percent in percents])
    percentile_rows = stack_rows(
        {
            "pct": percent,
            "n_leads": F.col("n_rows"),
            "quantile_value": F.col("quantiles")[i],
        }
        for i, percent in enumerate(percents)
    )
    return (
        matrix.unpivot([], feature_names(matrix), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.kll_sketch_get_quantile_double(sketch, ranks).alias("quantiles"),
        )
        .select("feature", percentile_rows)
    )


def _midpoint_quantile_ranks(count: int) -> Column:
    """Return the midpoints of ``count`` equal intervals of [0, 1] as a constant array."""
    ranks = ",".join(str((index + 0.5) / count) for index in range(count))
    return F.split(F.lit(ranks), ",").cast("array<double>")


def _find_dates_exceeding_tolerance(curve: DataFrame) -> list[date]:
    """Return the dates whose worst-case binning error exceeds the AUROC or AUCPR tolerance."""
    positives = F.col("n_converted")
    negatives = F.col("n_leads") - F.col("n_converted")
    cum_positives = F.col("cum_converters")
    cum_leads = F.col("cum_leads")
    best_precision = cum_positives / (cum_leads - negatives)
    worst_precision = (cum_positives - positives + 1) / (cum_leads - positives + 1)
    positive_share = positives / F.col("n_converters")
    total_negatives = F.col("total_leads") - F.col("n_converters")
    exceeds_tolerance = (
        F.sum(positive_share * F.try_divide(negatives, total_negatives)) / 2
        > AUROC_TOLERANCE
    ) | (F.sum(positive_share * (best_precision - worst_precision)) > AUCPR_TOLERANCE)
    bins_by_date = curve.filter("unordered AND n_converted > 0").groupBy("score_date")
    return [
        row.score_date
        for row in bins_by_date.agg(exceeds_tolerance.alias("redo"))
        .filter("redo")
        .collect()
    ]
