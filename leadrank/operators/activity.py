"""Daily activity aggregates per lead that support incremental merging of new events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.domain import CALL_ANSWERED, CALL_MISSED, ENGAGEMENT_EVENTS
from leadrank.operators.tally import EventAggregationSpec

ACTIVITY_KEY = ["lead_id", "event_date"]


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop events with a null ``lead_id`` or ``event_date``."""
    return events.dropna(subset=ACTIVITY_KEY)


def activity_tally() -> EventAggregationSpec:
    """Build the aggregation spec that counts events, calls, engagements and distinct channels."""
    event_type = F.col("event_type")
    count_conditions = {
        "n_events": F.lit(True),
        "calls_answered": event_type == CALL_ANSWERED,
        "calls_missed": event_type == CALL_MISSED,
        "n_engagements": event_type.isin(*ENGAGEMENT_EVENTS),
    }
    return EventAggregationSpec(count_conditions, channels={"n_channels": F.lit(True)})
