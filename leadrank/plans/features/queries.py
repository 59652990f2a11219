"""Queries that build and profile lead features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.domain import LABEL, DateRange
from leadrank.jobs import features
from leadrank.operators import attributes, profiling, rfm, sketches, vocabulary
from leadrank.plans.common import RUN_DATE
from leadrank.sources.inputs import Inputs
from leadrank.sources.outputs import Outputs
from leadrank.sources.scratch import as_scratch_table, scratch_folder


def rfm_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute contact recency, contact frequency and monetary value (RFM) for each lead."""
    return rfm.rfm_features(Inputs(spark, data_dir).leads, run_date)


def rfm_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare conversion rates across RFM score segments."""
    return rfm.compute_rfm_segments(Inputs(spark, data_dir).leads, run_date)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lead's ownership flags for the main products and its total product count."""
    return attributes.product_features(Inputs(spark, data_dir).products)


def crm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each lead's income, age, broker segment and source as numeric features."""
    return attributes.crm_features(Inputs(spark, data_dir).crm)


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    label: str | None = LABEL,
) -> DataFrame:
    """Build the model's 51 features per lead from CSV extracts of its four input tables."""
    extracts = features.extract_matrix_inputs(
        Inputs(spark, data_dir), scratch_folder(spark, "csv")
    )
    return features.build_matrix(extracts, run_date, label)


def fitted_feature_matrix(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the feature matrix with a sparse flag per training category, at any cardinality."""
    return features.build_sparse_matrix(Inputs(spark, data_dir), run_date)


def feature_store_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish two days, rerun the second, and return key columns of the four feature tables."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs.in_scratch(inputs.spark)
    refresh_dates = DateRange.of(run_date).reaching_back(1)
    features.refresh_feature_store(inputs, outputs, refresh_dates)
    features.refresh_feature_store(inputs, outputs, run_date)
    return features.read_feature_store(outputs, refresh_dates).select(
        "score_date",
        "lead_id",
        "recency_days",
        "rfm_composite",
        "w30d_n_events",
        "engagement_score",
        "n_active_products",
        "income_band",
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products, segments and sources of the training leads, in flag column order."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.category_vocabulary(inputs.leads, inputs.products, inputs.crm)


def frozen_vocabulary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabelled leads with a saved training vocabulary and count unseen categories."""
    inputs = Inputs(spark, data_dir)
    saved_vocabulary = as_scratch_table(
        category_vocabulary(spark, data_dir), "vocabulary"
    )
    batch = inputs.leads.filter(F.col(LABEL).isNull())
    return vocabulary.encode_vocabulary_flags(
        batch, inputs.products, inputs.crm, saved_vocabulary
    )


def feature_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Profile each feature's missing values, range and dispersion by label."""
    return profiling.profile_features(
        features.build_matrix(Inputs(spark, data_dir), run_date)
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each feature's percentiles, for choosing bin edges and clipping limits."""
    matrix = features.build_matrix(Inputs(spark, data_dir), run_date)
    return sketches.approx_feature_quantiles(matrix)


def cross_sell_conversion(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare conversion rates for each target product by existing product ownership."""
    inputs = Inputs(spark, data_dir)
    return profiling.compute_cross_sell_conversion(
        inputs.leads, inputs.products, inputs.snapshots, run_date
    )
