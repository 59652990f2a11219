"""Parse the prediction service's JSON documents into validated, clamped and tiered scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.domain import (
    FIXED_HOT_THRESHOLD,
    FIXED_WARM_THRESHOLD,
    LABEL,
    DateRange,
    RunDates,
)
from leadrank.functions.dates import utc_date, in_date_range
from leadrank.functions.numeric import clip
from leadrank.functions.parsing import (
    JSON_NUMBER,
    get_json_scalar,
    parse_timestamp,
    parse_json_object,
    parse_number,
)
from leadrank.functions.scoring import Threshold, is_labelled, assign_tier
from leadrank.operators.grouping import first_per_group, stack_rows

STAGED_COLUMNS = {
    "lead_id": "string",
    "propensity_score": "double",
    "model_version": "string",
    "score_date": "date",
    "lead_tier": "string",
}
STAGED_SCHEMA = ", ".join(map(" ".join, STAGED_COLUMNS.items()))

# Raw scores within these bounds are clamped to [0, 1]; anything outside is rejected as corrupt.
LOWEST_RAW_SCORE, HIGHEST_RAW_SCORE = -0.01, 1.01
VALID = "VALID"

# Fast path: nearly all documents have exactly these four fields, in order and without escapes.
# Splitting them on quotes takes less than half the time of JSON parsing.
_UNESCAPED_JSON_STRING = r'"[^"\\\x00-\x1f]*"'
STANDARD_LAYOUT_PATTERN = (
    rf'^\{{"lead_id": ?{_UNESCAPED_JSON_STRING}, ?"score": ?{JSON_NUMBER}, ?'
    rf'"model_version": ?{_UNESCAPED_JSON_STRING}, ?"score_timestamp": ?{_UNESCAPED_JSON_STRING}\}}\z'
)

# Maps each field to its token index after splitting a standard-layout document on quotes.
DOCUMENT_FIELDS = {"lead_id": 3, "score": 6, "model_version": 9, "score_timestamp": 13}


def parse_predictions(predictions: DataFrame) -> DataFrame:
    """Parse each document into typed fields, a UTC ``score_date`` and a validation ``outcome``.

    The outcome is VALID or the rejection reason from the first failed check.
    """
    raw_json = F.col("prediction")
    tokens = F.col("pieces")
    document = F.col("document")
    is_standard_layout = tokens.isNotNull()

    def extract_field(name: str) -> Column:
        token = tokens[DOCUMENT_FIELDS[name]]
        return F.when(is_standard_layout, token).otherwise(
            get_json_scalar(raw_json, document, name)
        )

    parsed = (
        predictions.withColumn(
            "pieces",
            F.when(raw_json.rlike(STANDARD_LAYOUT_PATTERN), F.split(raw_json, '"')),
        )
        .withColumn(
            "document",
            F.when(
                ~is_standard_layout, parse_json_object(raw_json, list(DOCUMENT_FIELDS))
            ),
        )
        .withColumn("timestamp_text", extract_field("score_timestamp"))
    )
    fast_path_score = F.btrim(tokens[DOCUMENT_FIELDS["score"]], F.lit(":, ")).try_cast(
        "double"
    )
    fields = {
        "is_json": is_standard_layout | document.isNotNull(),
        "lead_id": extract_field("lead_id"),
        "raw_score": F.when(is_standard_layout, fast_path_score).otherwise(
            parse_number(document["score"])
        ),
        "model_version": extract_field("model_version"),
        "scored_at": parse_timestamp(F.col("timestamp_text")),
    }
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return (
        parsed.select(raw_json, stack_rows([fields]))
        .withColumns(
            {
                "score_date": utc_date(F.col("scored_at")),
                "outcome": _validation_outcome(),
            }
        )
        .drop("is_json")
    )


def get_valid_predictions(
    predictions: DataFrame,
    run_dates: RunDates | None = None,
    hot: Threshold = FIXED_HOT_THRESHOLD,
    warm: Threshold = FIXED_WARM_THRESHOLD,
) -> DataFrame:
    """Return the staged columns and ``scored_at`` of valid documents for the given or all dates."""
    if run_dates is None:
        parsed = parse_predictions(predictions)
    else:
        candidates = predictions.filter(_date_prefilter(DateRange.of(run_dates)))
        parsed = parse_predictions(candidates).filter(
            in_date_range("score_date", run_dates)
        )
    score = clip(F.col("raw_score"), 0.0, 1.0)
    return (
        parsed.filter(F.col("outcome") == VALID)
        .withColumns(
            {"propensity_score": score, "lead_tier": assign_tier(score, hot, warm)}
        )
        .select(*STAGED_COLUMNS, "scored_at")
    )


def stage_scores(
    predictions: DataFrame,
    run_dates: RunDates | None = None,
    hot: Threshold = FIXED_HOT_THRESHOLD,
    warm: Threshold = FIXED_WARM_THRESHOLD,
) -> DataFrame:
    """Return one row per valid document, keeping duplicates. Accepts batch or streaming input."""
    return get_valid_predictions(predictions, run_dates, hot, warm).select(
        *STAGED_COLUMNS
    )


def to_predictions(
    scores: DataFrame, model_version: str, scored_at: datetime
) -> DataFrame:
    """Serialise scores as JSON documents for staging. A naive ``scored_at`` is treated as UTC."""
    timestamp = scored_at if scored_at.tzinfo else scored_at.replace(tzinfo=UTC)
    document = F.struct(
        "lead_id",
        F.col("propensity_score").alias("score"),
        F.lit(model_version).alias("model_version"),
        F.lit(timestamp.isoformat()).alias("score_timestamp"),
    )
    return scores.select(F.to_json(document).alias("prediction"))


def get_highest_scores(
    staged: DataFrame, by: Sequence[str] = ("score_date",)
) -> DataFrame:
    """Return each lead's highest ``score`` per group, as a lead may have several predictions."""
    return staged.groupBy(*by, "lead_id").agg(F.max("propensity_score").alias("score"))


def latest_scores(documents: DataFrame) -> DataFrame:
    """Return each lead's latest ``get_valid_predictions`` row, regardless of arrival order."""
    sort_order = [
        F.desc("scored_at"),
        F.desc("propensity_score"),
        F.asc_nulls_last("model_version"),
    ]
    return first_per_group(documents, ["lead_id"], sort_order)


def with_outcomes(scores: DataFrame, leads: DataFrame) -> DataFrame:
    """Join the conversion label onto scores, dropping unlabelled leads."""
    return scores.join(leads.filter(is_labelled()).select("lead_id", LABEL), "lead_id")


def _validation_outcome() -> Column:
    score = F.col("raw_score")
    return (
        F.when(~F.col("is_json"), "NOT_JSON")
        .when(F.col("scored_at").isNull(), "NO_TIMESTAMP")
        .when(F.col("lead_id").isNull(), "NO_LEAD")
        .when(score.isNull(), "NO_SCORE")
        .when(~score.between(LOWEST_RAW_SCORE, HIGHEST_RAW_SCORE), "OUT_OF_RANGE")
        .otherwise(VALID)
    )


def _date_prefilter(date_range: DateRange) -> Column:
    """Build a cheap text prefilter for the given UTC dates, with no false negatives.

    An in-range timestamp contains one of the dates, an adjacent date with a UTC offset, or JSON
    Unicode escapes.
    """
    adjacent_dates = (date_range.shifted(-1).first, date_range.shifted(1).last)
    patterns = [
        *map(str, date_range),
        *(rf"{day}[T ][\d:.]+[+-]" for day in adjacent_dates),
    ]
    # Factor out the common literal prefix to speed up the regex search.
    prefix = commonprefix(patterns)
    suffixes = "|".join(pattern.removeprefix(prefix) for pattern in patterns)
    raw_json = F.col("prediction")
    return raw_json.rlike(f"{prefix}(?:{suffixes})") | raw_json.contains("\\u")
