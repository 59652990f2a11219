"""Build the flat, numeric feature matrix used for both training and scoring."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.domain import LABEL
from leadrank.operators.attributes import crm_features, product_features
from leadrank.operators.behavior_history import build_behavior_history
from leadrank.operators.rfm import RFM_FEATURES, with_rfm
from leadrank.operators.vocabulary import DEFAULT_VOCABULARY, PRODUCT_PREFIX, Vocabulary

MISSING_VALUE = -1.0
NON_FEATURE_COLUMNS = ("lead_id", LABEL, "partition_date")


def feature_matrix(
    leads: DataFrame,
    events: DataFrame,
    products: DataFrame,
    crm: DataFrame,
    as_of: date | datetime,
    label: str | None = LABEL,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build one row per lead with RFM, behaviour, product and CRM features, then the label.

    Missing product flags are imputed with 0 and other missing features with -1. The label is never
    imputed; it is omitted when ``label`` is None or ``leads`` has no such column.
    """
    require_unique_leads(leads)
    label_cols = [label] if label in leads.columns else []
    joined = (
        with_rfm(leads, as_of)
        .select("lead_id", *RFM_FEATURES, *label_cols)
        .join(build_behavior_history(events, as_of), "lead_id", "left")
        .join(product_features(products, vocabulary), "lead_id", "left")
        .join(crm_features(crm, vocabulary), "lead_id", "left")
    )
    imputed_cols = (
        F.coalesce(
            name, F.lit(0.0 if name.startswith(PRODUCT_PREFIX) else MISSING_VALUE)
        ).alias(name)
        for name in feature_names(joined, ["lead_id", *label_cols])
    )
    return joined.select("lead_id", *imputed_cols, *label_cols)


def feature_names(
    matrix: DataFrame, excluded: Collection[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    return [name for name in matrix.columns if name not in excluded]


def require_unique_leads(leads: DataFrame) -> None:
    """Raise ``ValueError`` on a null or duplicate ``lead_id`` to prevent silent join fan-out."""
    invalid_row = (
        leads.groupBy("lead_id")
        .count()
        .filter(F.col("lead_id").isNull() | (F.col("count") > 1))
        .first()
    )
    if invalid_row is not None:
        raise ValueError(
            "lead_id must be filled and unique, "
            f"but {invalid_row['lead_id']!r} occurs on {invalid_row['count']} row(s)"
        )
