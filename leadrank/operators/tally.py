"""Conditional event counts and exact distinct channel counts in a single scan.

Every aggregate is a fixed-size number that merges by sum, min or bitwise OR. This allows map-side
aggregation before any shuffle, avoids skew even if one lead has a third of all events, and lets
stored aggregates be updated incrementally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.domain import EVENT_TYPES
from leadrank.functions.numeric import recode

# These channels cover nearly all events and are packed into a bitmask in one row per lead;
# every other channel gets its own row. The list affects performance only, never results.
MAIN_CHANNELS = ("PHONE", "EMAIL", "PORTAL", "WHATSAPP")
OTHER_CHANNEL = "other_channel"

# Optional weight column: the number of identical events that a row represents.
REPEATS = "repeats"


def with_channel_bits(events: DataFrame) -> DataFrame:
    """Encode ``channel`` as a grouping key and a bit in that group's bitmask."""
    if OTHER_CHANNEL in events.columns:
        return events
    channel = F.col("channel")
    main_bit = recode(channel, {name: 1 << i for i, name in enumerate(MAIN_CHANNELS)})
    return events.withColumns(
        {
            OTHER_CHANNEL: F.when(~channel.isin(*MAIN_CHANNELS), channel),
            "channel_bit": F.coalesce(main_bit, channel.isNotNull().cast("int")),
        }
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and count their occurrences, mapping unknown event types to null.

    Rows per lead and channel are then bounded by the date range rather than the event volume.
    """
    event_type = F.col("event_type")
    normalised = events.withColumn(
        "event_type", F.when(event_type.isin(*EVENT_TYPES), event_type)
    )
    return normalised.groupBy(*events.columns).agg(F.count("*").alias(REPEATS))


@dataclass(frozen=True)
class EventAggregationSpec:
    """Aggregations to compute per group of events, keyed by output column name.

    ``counts`` count the events that meet a condition, ``channels`` count their distinct non-null
    channels, and ``minimums`` take the minimum of an expression.
    """

    counts: Mapping[str, Column]
    minimums: Mapping[str, Column] = field(default_factory=dict)
    channels: Mapping[str, Column] = field(default_factory=dict)

    def of(self, events: DataFrame, by: Sequence[str]) -> DataFrame:
        """Aggregate events into one row per group."""
        return self.finish(self.start(events, by), by)

    def start(self, events: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute partial aggregates that can be stored and merged."""
        weight = F.col(REPEATS) if REPEATS in events.columns else F.lit(1)
        bit = F.col("channel_bit")
        encoded = with_channel_bits(events) if self.channels else events
        return encoded.groupBy(*self._partial_keys(by)).agg(
            *(
                F.sum(F.when(cond, weight).otherwise(0)).alias(name)
                for name, cond in self.counts.items()
            ),
            *(F.min(value).alias(name) for name, value in self.minimums.items()),
            *(
                F.bit_or(F.when(cond, bit).otherwise(0)).alias(name)
                for name, cond in self.channels.items()
            ),
        )

    def merge(self, partials: DataFrame, by: Sequence[str]) -> DataFrame:
        """Merge partial aggregates of disjoint sets of events. The result is still partial."""
        return partials.groupBy(*self._partial_keys(by)).agg(
            *self._carried_over(),
            *(F.bit_or(name).alias(name) for name in self.channels),
        )

    def finish(self, partials: DataFrame, by: Sequence[str]) -> DataFrame:
        """Finalise merged partial aggregates into one row per group."""
        if not self.channels:
            return partials
        return partials.groupBy(*by).agg(
            *self._carried_over(),
            *(F.sum(F.bit_count(name)).alias(name) for name in self.channels),
        )

    def _partial_keys(self, by: Sequence[str]) -> list[str]:
        return [*by, OTHER_CHANNEL] if self.channels else list(by)

    def _carried_over(self) -> list[Column]:
        return [
            *(F.sum(name).alias(name) for name in self.counts),
            *(F.min(name).alias(name) for name in self.minimums),
        ]
