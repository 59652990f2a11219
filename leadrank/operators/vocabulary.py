"""The vocabulary of products, broker segments and lead sources encoded as flag columns.

A model needs the same columns for scoring as for training, regardless of the categories in a
batch. The vocabulary is therefore fitted once and saved with the model.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.functions.numeric import null_to_zero
from leadrank.functions.scoring import is_labelled
from leadrank.operators.grouping import broadcast_if_small, stack_rows
from leadrank.operators.ordering import with_row_number

PRODUCT_PREFIX = "has_product_"
SEGMENT_PREFIX = "seg_"
SOURCE_PREFIX = "src_"
MAX_BROADCAST_CATEGORIES = 2000


@dataclass(frozen=True)
class Vocabulary:
    """Categories that have a flag column, in column order. Defaults to the CRM's main codes."""

    products: tuple[str, ...] = ("AUTO", "BUSINESS", "HEALTH", "HOME", "LIFE", "TRAVEL")
    segments: tuple[str, ...] = ("CORPORATE", "INDIVIDUAL", "SME")
    sources: tuple[str, ...] = (
        "BROKER_REFERRAL",
        "COLD_OUTBOUND",
        "CROSS_SELL",
        "DIGITAL_CAMPAIGN",
        "RETENTION",
    )

    @classmethod
    def from_table(cls, table: DataFrame, n_columns: int) -> Vocabulary:
        """Build from the ``n_columns`` most frequent values in a ``category_vocabulary`` result."""
        entries = table.orderBy(F.desc("n_leads"), "prefix", "category").take(n_columns)

        def get_categories(prefix: str) -> tuple[str, ...]:
            return tuple(
                sorted(entry.category for entry in entries if entry.prefix == prefix)
            )

        return cls(
            get_categories(PRODUCT_PREFIX),
            get_categories(SEGMENT_PREFIX),
            get_categories(SOURCE_PREFIX),
        )


DEFAULT_VOCABULARY = Vocabulary()
EMPTY_VOCABULARY = Vocabulary((), (), ())


def flag_column_name(prefix: str, category: str) -> str:
    """Return the flag column name for a category.

    Spark column names are case-insensitive, so ``auto`` would collide with ``AUTO``. Anything but
    a plain upper-case code is sanitised and suffixed with a short hash of the original value.
    """
    if re.fullmatch(r"[A-Z0-9_]+", category):
        return prefix + category
    sanitised = re.sub(r"[^A-Za-z0-9]+", "_", category)[:32]
    return f"{prefix}{sanitised}_x{hashlib.sha256(category.encode()).hexdigest()[:8]}"


def get_active_products(products: DataFrame) -> DataFrame:
    """Return the lead id and product code of each active product row, without deduplicating."""
    return (
        products.filter(F.col("is_active") == 1)
        .select("lead_id", "product_code")
        .dropna()
    )


def category_vocabulary(
    leads: DataFrame, products: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return every category seen in labelled leads, with its column index within its prefix."""
    category_counts = (
        _get_lead_categories(leads.filter(is_labelled()), products, crm)
        .groupBy("prefix", "category")
        .agg(F.count("*").alias("n_leads"))
    )
    return with_row_number(
        category_counts, "position", [F.asc("category")], by=["prefix"]
    ).select(
        "prefix",
        "category",
        F.concat("prefix", "category").alias("feature_name"),
        (F.col("position") - 1).alias("column_index"),
        "n_leads",
    )


def encode_vocabulary_flags(
    batch: DataFrame, products: DataFrame, crm: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the active flags and out-of-vocabulary count for each lead in a scoring batch."""
    vocabulary_lookup = broadcast_if_small(vocabulary, MAX_BROADCAST_CATEGORIES)
    lead_flags = (
        _get_lead_categories(batch, products, crm)
        .join(vocabulary_lookup, ["prefix", "category"], "left")
        .groupBy("lead_id")
        .agg(
            F.sort_array(F.collect_list("feature_name")).alias("flags"),
            F.count_if(F.col("feature_name").isNull()).alias("n_unseen"),
        )
    )
    return batch.join(lead_flags, "lead_id", "left").select(
        "lead_id",
        F.coalesce("flags", empty_string_array()).alias("flags"),
        null_to_zero("n_unseen").alias("n_unseen"),
        vocabulary.select(F.count("*")).scalar().alias("n_flag_columns"),
    )


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def _get_lead_categories(
    leads: DataFrame, products: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return one row per distinct non-null category of each lead in ``leads``."""
    product_categories = get_active_products(products).select(
        "lead_id",
        F.lit(PRODUCT_PREFIX).alias("prefix"),
        F.col("product_code").alias("category"),
    )
    crm_categories = stack_rows(
        [
            {"prefix": SEGMENT_PREFIX, "category": F.col("broker_segment")},
            {"prefix": SOURCE_PREFIX, "category": F.col("lead_source")},
        ]
    )
    categories = product_categories.unionByName(
        crm.select("lead_id", crm_categories).dropna()
    ).distinct()
    return categories.join(leads.select("lead_id"), "lead_id")
