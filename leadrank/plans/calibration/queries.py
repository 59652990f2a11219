"""Queries that stratify labelled leads and calibrate daily scores into probabilities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadrank.domain import LABEL
from leadrank.operators.sampling import SEED, stratify
from leadrank.plans.common import RUN_DATE, get_daily_scores, get_labelled_scores
from leadrank.sources.inputs import Inputs


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split labelled leads, holding out a seeded 20% sample of each class for validation."""
    leads = Inputs(spark, data_dir).leads.select("lead_id", LABEL)
    return stratify(leads, seed=seed).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign labelled leads to five folds, stratified by class."""
    leads = Inputs(spark, data_dir).leads.select("lead_id", LABEL)
    return stratify(leads, seed=seed).drop("split_name")
