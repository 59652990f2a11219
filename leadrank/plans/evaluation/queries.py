"""Queries that evaluate the prediction service's scores against known outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadrank.functions.scoring import is_labelled
from leadrank.operators import evaluation, metrics, sketches
from leadrank.operators.staging import get_highest_scores, stage_scores, with_outcomes
from leadrank.plans.common import RUN_DATE, get_daily_scores, get_labelled_scores
from leadrank.sources.inputs import Inputs


def capture_thresholds(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute thresholds capturing 50, 90 and 95% of converters, and the share of leads to call."""
    scored = get_labelled_scores(Inputs(spark, data_dir), run_date)
    return metrics.capture_thresholds(scored).drop("n_leads")


def gains_curve(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return scored leads in call order, with the cumulative converters captured at each rank."""
    return metrics.gains_curve(get_labelled_scores(Inputs(spark, data_dir), run_date))


def ranking_metrics(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute AUROC, average precision, base rate and top-decile lift for the run date."""
    scored = get_labelled_scores(Inputs(spark, data_dir), run_date)
    return metrics.compute_ranking_metrics(scored).select(*metrics.METRIC_COLUMNS)


def decile_lift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute conversion rate, lift and cumulative capture per score decile."""
    return evaluation.decile_lift(
        get_labelled_scores(Inputs(spark, data_dir), run_date)
    )


def contact_efficiency(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare calling in score order with queue and random order under limited call capacity."""
    inputs = Inputs(spark, data_dir)
    scored = get_daily_scores(inputs, run_date).join(
        inputs.leads.filter(is_labelled()), "lead_id"
    )
    return evaluation.contact_efficiency(scored)


def thresholds_by_product(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute capture thresholds and call list sizes for each product campaign."""
    inputs = Inputs(spark, data_dir)
    scored = get_labelled_scores(inputs, run_date)
    return evaluation.thresholds_by_product(scored, inputs.snapshots, run_date)


def threshold_cross_validation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check whether each threshold meets its target capture rate on held-out leads."""
    return evaluation.threshold_cross_validation(
        get_labelled_scores(Inputs(spark, data_dir), run_date)
    )


def metrics_by_segment(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute ranking metrics within each broker segment, lead source, state and campaign."""
    inputs = Inputs(spark, data_dir)
    return evaluation.metrics_by_segment(
        get_labelled_scores(inputs, run_date), inputs.crm
    )


def model_version_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics and thresholds per model version and score date."""
    inputs = Inputs(spark, data_dir)
    return evaluation.version_backtest(stage_scores(inputs.predictions), inputs.leads)


def approx_capture_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capture thresholds and call list sizes per score date."""
    return sketches.approx_capture_thresholds(
        _get_labelled_scores_by_day(Inputs(spark, data_dir))
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUROC and average precision per score date."""
    return sketches.approx_ranking_metrics(
        _get_labelled_scores_by_day(Inputs(spark, data_dir))
    )


def _get_labelled_scores_by_day(inputs: Inputs) -> DataFrame:
    return with_outcomes(
        get_highest_scores(stage_scores(inputs.predictions)), inputs.leads
    )
