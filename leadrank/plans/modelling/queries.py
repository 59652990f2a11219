"""Queries that train the conversion model from the raw tables and apply it.

Each query trains its own model. If either class has too few leads, no model is trained and the
query returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, timedelta
from functools import wraps
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.concurrency import run_concurrently
from leadrank.domain import LABEL
from leadrank.jobs.features import build_matrix
from leadrank.operators.metrics import METRIC_COLUMNS, Thresholds
from leadrank.operators.sampling import with_holdout
from leadrank.plans.common import RUN_DATE
from leadrank.sources.inputs import Inputs
from leadrank.sources.outputs import CALL_LIST
from leadrank.sources.scratch import materialize, scratch_folder

Query = Callable[..., DataFrame]
SECOND_VERSION = "v2"
RETRAIN_AFTER_DAYS = 2
SEARCHED_WEIGHTS = (1, 24, 30)
SEARCHED_DEPTHS = (3, 6)

LEARNING_CURVE_SCHEMA = "boosting_round int, validation_aucpr double, validation_base_rate double, is_best boolean"
SEARCH_SCHEMA = (
    "positive_weight int, max_depth int, best_round int, validation_aucpr double, "
    "validation_auroc double, mean_raw_score double, validation_base_rate double, is_best boolean"
)


def _materialize_feature_matrix(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Materialize the feature matrix once for reuse in training and scoring."""
    return materialize(build_matrix(Inputs(spark, data_dir), run_date))
