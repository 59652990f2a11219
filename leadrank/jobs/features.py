"""Build the feature matrix and publish the daily feature tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.concurrency import run_concurrently
from leadrank.domain import LABEL, DateRange, RunDates
from leadrank.functions.dates import explode_date_range
from leadrank.operators.attributes import crm_features, product_features
from leadrank.operators.behavior_snapshot import behavior_snapshot
from leadrank.operators.grouping import union_all
from leadrank.operators.matrix import feature_matrix
from leadrank.operators.rfm import rfm_features
from leadrank.operators.snapshots import LEAD_DAY_KEY
from leadrank.operators.vocabulary import (
    DEFAULT_VOCABULARY,
    EMPTY_VOCABULARY,
    Vocabulary,
    category_vocabulary,
    encode_vocabulary_flags,
)
from leadrank.sources.inputs import CSV, SINGLE_LINE_CSV, Inputs
from leadrank.sources.outputs import BEHAVIOR_SNAPSHOT, Outputs
from leadrank.sources.scratch import materialize
from leadrank.sources.text_files import write_csv

MATRIX_INPUTS = ("leads", "lead_events", "lead_products", "lead_crm")
FEATURE_TABLES = ("rfm_features", BEHAVIOR_SNAPSHOT, "product_features", "crm_features")


def build_matrix(
    inputs: Inputs,
    run_date: date,
    label: str | None = LABEL,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build the feature matrix for all leads. Pass ``label=None`` for a scoring run."""
    return feature_matrix(
        *map(inputs.table, MATRIX_INPUTS), run_date, label, vocabulary
    )


def fit_vocabulary(inputs: Inputs, n_columns: int) -> Vocabulary:
    """Fit a vocabulary of the most frequent products, segments and sources among labelled leads."""
    vocabulary_df = category_vocabulary(inputs.leads, inputs.products, inputs.crm)
    return Vocabulary.from_table(vocabulary_df, n_columns)


def build_sparse_matrix(inputs: Inputs, run_date: date) -> DataFrame:
    """Join numeric features to each lead's array of active ``flags``, for any vocabulary size."""
    vocabulary_df = materialize(
        category_vocabulary(inputs.leads, inputs.products, inputs.crm)
    )
    flags_df = encode_vocabulary_flags(
        inputs.leads, inputs.products, inputs.crm, vocabulary_df
    )
    numeric_df = build_matrix(inputs, run_date, vocabulary=EMPTY_VOCABULARY)
    return numeric_df.join(flags_df.drop("n_unseen"), "lead_id")


def extract_matrix_inputs(inputs: Inputs, output_dir: str) -> Inputs:
    """Export the matrix's four input tables as CSV and return an ``Inputs`` that reads them."""

    def export_table(name: str) -> tuple[str, str]:
        multi_line = write_csv(inputs.table(name), f"{output_dir}/{name}.csv")
        return name, CSV if multi_line else SINGLE_LINE_CSV

    return Inputs(
        inputs.spark,
        output_dir,
        CSV,
        dict(run_concurrently(inputs.spark, export_table, MATRIX_INPUTS)),
    )


def publish_behavior(inputs: Inputs, outputs: Outputs, run_dates: RunDates) -> None:
    """Publish the behaviour snapshot for a date, or backfill a date range."""
    snapshot_df = behavior_snapshot(inputs.events, inputs.snapshots, run_dates)
    outputs.dated(BEHAVIOR_SNAPSHOT).replace(snapshot_df, run_dates)


def refresh_feature_store(
    inputs: Inputs, outputs: Outputs, run_dates: RunDates
) -> None:
    """Publish the RFM, behaviour, product and CRM feature tables for a date or date range."""
    date_range = DateRange.of(run_dates)
    feature_dfs = (
        union_all(
            rfm_features(inputs.leads, d).withColumn("score_date", F.lit(d))
            for d in date_range
        ),
        behavior_snapshot(inputs.events, inputs.snapshots, date_range),
        product_features(inputs.products).withColumn(
            "score_date", explode_date_range(date_range)
        ),
        crm_features(inputs.crm).withColumn(
            "score_date", explode_date_range(date_range)
        ),
    )
    tables = dict(zip(FEATURE_TABLES, feature_dfs, strict=True))
    run_concurrently(
        inputs.spark,
        lambda name: outputs.dated(name).replace(tables[name], date_range),
        tables,
    )


def read_feature_store(outputs: Outputs, run_dates: RunDates) -> DataFrame:
    """Merge the four tables into one row per lead and date in any of them, without imputation."""
    tables = (outputs.dated(name).read(run_dates) for name in FEATURE_TABLES)
    # A union and groupBy needs one shuffle, whereas three full outer joins need six.
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    feature_cols = unioned_df.drop(*LEAD_DAY_KEY).columns
    return unioned_df.groupBy(*LEAD_DAY_KEY).agg(
        *(F.max(name).alias(name) for name in feature_cols)
    )
