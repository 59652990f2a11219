"""Behavioral features for model training, computed from each lead's full event history.

These intentionally differ from the published snapshot in ``behavior_snapshot``: answer rate and
last engagement use an unbounded lookback, and events dated after the run date are included.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank import domain
from leadrank.domain import LABEL, WINDOW_DAYS
from leadrank.functions.dates import elapsed_days
from leadrank.functions.numeric import null_to_zero
from leadrank.functions.scoring import is_labelled
from leadrank.operators.grouping import repartition_by_key
from leadrank.operators.tally import EventAggregationSpec, deduplicate_events

# Maps each feature name (without its window prefix) to the event type it counts.
TYPE_COUNTS = {
    "n_calls_answered": domain.CALL_ANSWERED,
    "n_calls_missed": domain.CALL_MISSED,
    "n_quotes_viewed": domain.QUOTE_VIEWED,
    "n_proposals": domain.PROPOSAL_SENT,
    "n_email_open": domain.EMAIL_OPENED,
    "n_email_click": domain.EMAIL_CLICKED,
    "n_portal_login": domain.PORTAL_LOGIN,
}
NEVER_ENGAGED_DAYS = 999


def history_feature_names(windows: Sequence[int] = WINDOW_DAYS) -> list[str]:
    window_features = ("n_events", *TYPE_COUNTS, "channel_diversity")
    return [
        *(f"w{days}d_{name}" for days in windows for name in window_features),
        "answer_rate_all_time",
        "days_since_last_engagement",
    ]


def build_behavior_history(
    events: DataFrame, as_of: date | datetime, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Build one feature row per lead with at least one event."""
    events_with_age = events.filter(F.col("lead_id").isNotNull()).select(
        "lead_id",
        "event_type",
        "channel",
        elapsed_days(F.col("event_date"), as_of).alias("age"),
    )
    return _aggregate_history_features(
        repartition_by_key(events_with_age, "lead_id"), windows
    )


def build_pre_conversion_history(
    leads: DataFrame, snapshots: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Build point-in-time training features for labeled leads, avoiding target leakage.

    A lead's ``anchor_date`` is the day before it first appeared as CONVERTED, capped at ``as_of``.
    Only events that had both occurred and been loaded by that date are used.
    """
    conversions = (
        snapshots.filter(F.col("status") == domain.CONVERTED)
        .groupBy("lead_id")
        .agg(F.date_sub(F.min("partition_date"), 1).alias("eve_of_conversion"))
    )
    anchor_date = F.least("eve_of_conversion", F.lit(as_of))
    candidate_events = events.filter(
        F.col("lead_id").isNotNull() & (F.col("event_date") <= as_of)
    ).select(
        "lead_id",
        "event_date",
        "event_type",
        "channel",
        F.greatest("event_date", F.col("loaded_at").cast("date")).alias("known_on"),
    )
    available_events = (
        deduplicate_events(candidate_events)
        .join(conversions, "lead_id", "left")
        .filter(F.col("known_on") <= anchor_date)
        .withColumn("age", F.datediff(anchor_date, "event_date").cast("long"))
    )
    feature_names = history_feature_names()
    return (
        leads.filter(is_labelled())
        .join(conversions, "lead_id", "left")
        .join(
            _aggregate_history_features(available_events, WINDOW_DAYS),
            "lead_id",
            "left",
        )
        .fillna(
            dict.fromkeys(feature_names, 0)
            | {"days_since_last_engagement": NEVER_ENGAGED_DAYS}
        )
        .select("lead_id", anchor_date.alias("anchor_date"), *feature_names, LABEL)
    )


def _aggregate_history_features(events: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Aggregate history features per lead. ``events`` must have an ``age`` column in days."""
    age = F.col("age")
    event_type = F.col("event_type")
    is_engagement = event_type.isin(*domain.ENGAGEMENT_EVENTS)
    type_conditions = {name: event_type == code for name, code in TYPE_COUNTS.items()}
    count_conditions = {
        "n_calls": event_type.isin(*domain.CALL_EVENTS),
        "n_answered": event_type == domain.CALL_ANSWERED,
        "n_engagements": is_engagement,
    }
    channel_conditions = {}
    for days in windows:
        in_window = age <= days
        count_conditions[f"w{days}d_n_events"] = in_window
        count_conditions |= {
            f"w{days}d_{name}": in_window & matches
            for name, matches in type_conditions.items()
        }
        channel_conditions[f"w{days}d_channel_diversity"] = in_window
    spec = EventAggregationSpec(
        count_conditions,
        {"engagement_age": F.when(is_engagement, age)},
        channel_conditions,
    )
    last_engagement_age = F.when(F.col("n_engagements") > 0, F.col("engagement_age"))
    return (
        spec.of(events, ["lead_id"])
        .withColumns(
            {
                "answer_rate_all_time": null_to_zero(
                    F.try_divide("n_answered", "n_calls")
                ),
                "days_since_last_engagement": last_engagement_age.otherwise(
                    NEVER_ENGAGED_DAYS
                ),
            }
        )
        .select("lead_id", *history_feature_names(windows))
    )
