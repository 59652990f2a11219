"""Numeric features derived from a lead's product holdings and CRM attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.functions.numeric import bin_right_closed, recode
from leadrank.operators.vocabulary import (
    DEFAULT_VOCABULARY,
    PRODUCT_PREFIX,
    SEGMENT_PREFIX,
    SOURCE_PREFIX,
    Vocabulary,
    flag_column_name,
    get_active_products,
)

# Ordinal encoding of income bands (lowest to highest) and age bin edges in years.
INCOME_LEVELS = {"E": 0, "D": 1, "C": 2, "B": 3, "A": 4}
UNKNOWN_INCOME = -1
AGE_EDGES = (0, 25, 35, 45, 60, 120)


def product_features(
    products: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build one feature row per lead with an active product.

    Out-of-vocabulary product codes set no flag but still count toward ``n_active_products``.
    """
    flags = _one_hot_encode("product_code", PRODUCT_PREFIX, vocabulary.products)
    return (
        get_active_products(products)
        .distinct()
        .groupBy("lead_id")
        .agg(
            *(F.max(flag).alias(name) for name, flag in flags.items()),
            F.count("*").cast("double").alias("n_active_products"),
        )
    )


def crm_features(
    crm: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build one feature row per lead with a CRM record. Out-of-vocabulary values set no flag."""
    income = recode(F.col("customer_income_band"), INCOME_LEVELS)
    age_group = bin_right_closed(
        F.col("customer_age"), AGE_EDGES, range(len(AGE_EDGES) - 1)
    )
    features = {
        "income_band": F.coalesce(income, F.lit(UNKNOWN_INCOME)).cast("double"),
        "age_group": age_group.cast("double"),
        **_one_hot_encode("broker_segment", SEGMENT_PREFIX, vocabulary.segments),
        **_one_hot_encode("lead_source", SOURCE_PREFIX, vocabulary.sources),
    }
    return (
        crm.withColumns(features)
        .select("lead_id", *features)
        .dropDuplicates(["lead_id"])
    )


def _one_hot_encode(
    column: str, prefix: str, categories: Sequence[str]
) -> dict[str, Column]:
    return {
        flag_column_name(prefix, category): F.col(column)
        .eqNullSafe(category)
        .cast("double")
        for category in categories
    }
