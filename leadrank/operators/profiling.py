"""Data quality checks and profiling for input tables and features."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.domain import LABEL, WINDOW_DAYS
from leadrank.functions.scoring import is_labelled
from leadrank.operators.grouping import stack_rows, union_all
from leadrank.operators.matrix import MISSING_VALUE, feature_names
from leadrank.operators.snapshots import get_leads_as_of
from leadrank.operators.vocabulary import get_active_products

_SHARED_FEATURE_NAMES = (
    *(
        f"w{days}d_{name}"
        for name in ("n_events", "channel_diversity")
        for days in WINDOW_DAYS
    ),
    "days_since_last_engagement",
)
# Features shared by both behaviour definitions, as (report name, history column, snapshot column).
COMPARABLE_FEATURES = (
    *((name, name, name) for name in _SHARED_FEATURE_NAMES),
    ("answer_rate", "answer_rate_all_time", "answer_rate_90d"),
)


def audit_join_keys(tables: Mapping[str, DataFrame], leads: DataFrame) -> DataFrame:
    """Report duplicate rows, null and unknown lead ids, and maximum rows per lead for each table."""
    known_leads = leads.select("lead_id", F.lit(True).alias("known"))
    return union_all(
        _audit_table(name, df, known_leads) for name, df in tables.items()
    ).fillna(0)


def profile_features(matrix: DataFrame) -> DataFrame:
    """Compute each feature's imputed value count and summary statistics per label cohort."""
    cohort = (
        F.when(F.col(LABEL) == 1, "converter")
        .when(F.col(LABEL) == 0, "non_converter")
        .otherwise("unlabelled")
    )
    observed_value = F.nullif(F.col("value"), F.lit(MISSING_VALUE))
    return (
        matrix.withColumn("cohort", cohort)
        .unpivot("cohort", feature_names(matrix), "feature", "value")
        .groupBy("feature", "cohort")
        .agg(
            F.count("*").alias("n_leads"),
            F.count_if(F.col("value") == MISSING_VALUE).alias("n_filled"),
            F.min(observed_value).alias("min_value"),
            F.max(observed_value).alias("max_value"),
            F.avg(observed_value).alias("mean_value"),
            F.stddev_pop(observed_value).alias("stddev_value"),
        )
    )


def compute_training_serving_skew(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare the model's behaviour features with the published ones, for leads that have both."""
    summaries = []
    for feature, history_col, snapshot_col in COMPARABLE_FEATURES:
        training_value = F.col(f"history.{history_col}")
        serving_value = F.col(f"snapshot.{snapshot_col}")
        abs_diff = F.abs(training_value - serving_value).cast("double")
        summaries.append(
            {
                "feature": feature,
                "n_leads": F.count("*"),
                "n_one_null": F.count_if(
                    training_value.isNull() != serving_value.isNull()
                ),
                "n_different": F.count_if(training_value != serving_value),
                "mean_abs_difference": F.avg(abs_diff),
                "max_abs_difference": F.max(abs_diff),
            }
        )
    joined = history.alias("history").join(snapshot.alias("snapshot"), "lead_id")
    return joined.select(stack_rows(summaries))


def compute_cross_sell_conversion(
    leads: DataFrame, products: DataFrame, snapshots: DataFrame, run_date: date
) -> DataFrame:
    """Compute conversion rate and lift for each pair of held product and target product."""
    offers = (
        get_leads_as_of(snapshots.filter(F.col("product_target").isNotNull()), run_date)
        .join(leads.filter(is_labelled()), "lead_id")
        .select("lead_id", "product_target", LABEL)
    )
    offer_rates = offers.groupBy("product_target").agg(F.avg(LABEL).alias("offer_rate"))
    pair_stats = (
        get_active_products(products)
        .distinct()
        .join(offers, "lead_id")
        .groupBy(F.col("product_code").alias("held_product"), "product_target")
        .agg(
            F.count("*").alias("n_leads"),
            F.sum(LABEL).alias("n_converted"),
            F.avg(LABEL).alias("conversion_rate"),
        )
    )
    lift = F.try_divide("conversion_rate", "offer_rate")
    return pair_stats.join(offer_rates, "product_target").select(
        *pair_stats.columns, lift.alias("lift")
    )


def _audit_table(table_name: str, df: DataFrame, known_leads: DataFrame) -> DataFrame:
    counts_per_lead = (
        df.groupBy(*df.columns)
        .count()
        .groupBy("lead_id")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
    )
    row_count = F.col("rows")
    has_id = F.col("lead_id").isNotNull()
    return counts_per_lead.join(known_leads, "lead_id", "left").agg(
        F.lit(table_name).alias("table_name"),
        F.sum(row_count).alias("n_rows"),
        F.sum(row_count - F.col("distinct_rows")).alias("n_repeated_rows"),
        F.sum(F.when(~has_id, row_count)).alias("n_null_ids"),
        F.count("lead_id").alias("n_leads"),
        F.sum(F.when(has_id & F.col("known").isNull(), row_count)).alias(
            "n_unknown_rows"
        ),
        F.max(F.when(has_id, row_count)).alias("max_rows_per_lead"),
    )
