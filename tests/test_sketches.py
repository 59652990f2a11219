"""Check sketch estimates against their error bounds, using enough rows to force compression."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadrank.domain import DateRange
from leadrank.operators import sketches
from leadrank.operators.metrics import compute_ranking_metrics
from leadrank.plans.behavior.queries import approx_channel_reach
from leadrank.plans.evaluation.queries import (
    approx_capture_thresholds,
    approx_ranking_metrics,
)
from leadrank.plans.features.queries import approx_feature_quantiles
from tests.support import TODAY, assert_same_rows, days_ago, make_df, run_sql


@pytest.fixture(scope="module")
def days():
    """Scores and labels by date: uniform, heavily tied, narrow-range, tiny and all-negative samples."""
    rng = np.random.default_rng(5)
    uniform_scores = rng.random(120_000)
    tied_scores = np.where(
        rng.random(30_000) < 1 / 3, 0.25, rng.random(30_000).round(2)
    )
    score_offsets = rng.random(30_000)
    return {
        days_ago(0): (
            uniform_scores,
            rng.random(uniform_scores.size) < uniform_scores**3,
        ),
        days_ago(1): (tied_scores, rng.random(tied_scores.size) < tied_scores / 5),
        days_ago(2): (
            0.5 + score_offsets / 1e9,
            rng.random(score_offsets.size) < score_offsets**40,
        ),
        days_ago(3): (np.array([0.0, 0.4, 0.4]), np.array([True, True, False])),
        days_ago(4): (np.array([0.1, 0.2]), np.array([False, False])),
    }


@pytest.fixture(scope="module")
def scored_days(spark, days):
    return make_df(
        spark,
        score_date=[day for day, (scores, _) in days.items() for _ in scores],
        score=np.concatenate([scores for scores, _ in days.values()]),
        converted=np.concatenate([labels for _, labels in days.values()]).astype(
            "int32"
        ),
    ).repartition(4)


def test_thresholds_meet_target_capture_rates(days, scored_days):
    rows = sketches.approx_capture_thresholds(scored_days).collect()
    assert len(rows) == 4 * 3
    for row in rows:
        scores, labels = days[row.score_date]
        assert row.n_converters == labels.sum()
        assert (scores[labels] >= row.threshold).mean() >= row.capture_pct / 100 - 0.001
        assert (scores[labels] > row.threshold).mean() <= row.capture_pct / 100 + 0.001
        assert row.leads_share == pytest.approx(
            (scores >= row.threshold).mean(), abs=0.001
        )


def test_approx_ranking_metrics_match_exact_within_tolerance(scored_days):
    exact_by_date = {
        row.score_date: row
        for row in compute_ranking_metrics(scored_days, ["score_date"]).collect()
    }
    rows = sketches.approx_ranking_metrics(scored_days).collect()
    assert len(rows) == len(exact_by_date)
    for row in rows:
        assert row.n_leads == exact_by_date[row.score_date].n_leads
        assert row.auroc == pytest.approx(
            exact_by_date[row.score_date].auroc, abs=0.001
        )
        assert row.aucpr == pytest.approx(exact_by_date[row.score_date].aucpr, abs=0.01)


def assert_quantiles(rows, columns):
    assert len(rows) == 7 * len(columns)
    for row in rows:
        values = np.array(columns[row.feature])
        assert row.n_leads == len(values) and row.quantile_value in values
        assert (values <= row.quantile_value).mean() >= row.pct / 100 - 0.001
        assert (values < row.quantile_value).mean() <= row.pct / 100 + 0.001


def test_feature_quantiles_are_within_rank_error_bound(spark):
    rng = np.random.default_rng(6)
    columns = {
        "skewed": rng.lognormal(size=90_000),
        "tied": rng.poisson(1, 90_000) - 1.0,
    }
    features_df = make_df(spark, **columns).repartition(4)
    assert_quantiles(sketches.approx_feature_quantiles(features_df).collect(), columns)


def test_quantiles_cover_every_feature_in_matrix(spark, awkward_dir):
    column_names, rows = run_sql(awkward_dir, "feature_matrix")
    columns = dict(list(zip(column_names, zip(*rows)))[1:-1])
    assert_quantiles(approx_feature_quantiles(spark, awkward_dir).collect(), columns)


def test_low_cardinality_reach_is_exact(spark, awkward_dir):
    expected = run_sql(awkward_dir, "exact_channel_reach")[1]
    assert_same_rows(approx_channel_reach(spark, awkward_dir), expected)


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    events_df = spark.range(150_000).select(
        (F.col("id") % 100_000).cast("string").alias("lead_id"),
        F.date_sub(F.lit(TODAY), (F.col("id") % 3).cast("int")).alias("event_date"),
        F.lit("PHONE").alias("channel"),
    )

    def estimate_reach(df):
        return (
            sketches.approx_channel_reach(df, DateRange.of(TODAY), [7]).first().n_leads
        )

    assert estimate_reach(events_df) == pytest.approx(100_000, rel=0.03)
    assert estimate_reach(
        events_df.union(events_df.limit(70_000)).repartition(3)
    ) == estimate_reach(events_df)


def test_daily_estimates_cover_every_score_date(spark, awkward_dir, empty_dir):
    scored_dates = {row[0] for row in run_sql(awkward_dir, "model_version_backtest")[1]}
    for query in (approx_capture_thresholds, approx_ranking_metrics):
        assert {
            row.score_date for row in query(spark, awkward_dir).collect()
        } == scored_dates
        assert query(spark, empty_dir).count() == 0
