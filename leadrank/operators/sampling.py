"""Exact stratified splits and folds, independent of input partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.domain import LABEL
from leadrank.functions.scoring import is_labelled
from leadrank.operators.ordering import with_running_totals

SEED = 42
FOLDS = 5
VALIDATION_SHARE = 0.2
TRAIN, VALIDATION = "train", "validation"


def stratify(
    df: DataFrame,
    fraction: float = VALIDATION_SHARE,
    folds: int = FOLDS,
    seed: int | None = SEED,
    draw: str = VALIDATION,
) -> DataFrame:
    """Filter to labelled rows and add ``split_name`` and ``fold``.

    Each class is sorted by a seeded hash of ``lead_id``, or by ``lead_id`` if ``seed`` is None.
    The first ``fraction``, rounded to whole leads, forms the validation split, and folds are
    assigned round-robin. A different ``draw`` name gives an independent ordering for the same seed.
    """
    order_by: list[Column] = [F.asc("lead_id")]
    if seed is not None:
        order_by.insert(0, F.xxhash64(F.lit(seed), F.lit(draw), "lead_id").asc())
    ranked = with_running_totals(
        df.filter(is_labelled()), order_by, {"leads": F.lit(1)}, by=[LABEL]
    )
    row_number = F.col("cum_leads")
    is_validation = row_number <= F.round(F.col("total_leads") * fraction)
    return ranked.select(
        *df.columns,
        F.when(is_validation, VALIDATION).otherwise(TRAIN).alias("split_name"),
        ((row_number - 1) % folds).cast("int").alias("fold"),
    )


def split_systematically(df: DataFrame, interval: int = FOLDS) -> DataFrame:
    """Like ``stratify``, but put every ``interval``-th lead per class, by ``lead_id``, in validation."""
    split_name = F.when(F.col("fold") == interval - 1, VALIDATION).otherwise(TRAIN)
    return stratify(df, folds=interval, seed=None).withColumn("split_name", split_name)


def with_holdout(
    df: DataFrame, fraction: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Filter to labelled rows and flag a fraction of each class as ``in_holdout``."""
    stratified = stratify(df, fraction, seed=seed, draw="holdout")
    return stratified.select(
        *df.columns, (F.col("split_name") == VALIDATION).alias("in_holdout")
    )
