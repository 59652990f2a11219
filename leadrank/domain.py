"""CRM codes, thresholds and date range types shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

# Event types, matching the values used by the CRM.
CALL_ANSWERED = "CALL_ANSWERED"
CALL_MISSED = "CALL_MISSED"
QUOTE_VIEWED = "QUOTE_VIEWED"
PROPOSAL_SENT = "PROPOSAL_SENT"
EMAIL_OPENED = "EMAIL_OPENED"
EMAIL_CLICKED = "EMAIL_CLICKED"
PORTAL_LOGIN = "PORTAL_LOGIN"

EVENT_TYPES = (
    CALL_ANSWERED,
    CALL_MISSED,
    QUOTE_VIEWED,
    PROPOSAL_SENT,
    EMAIL_OPENED,
    EMAIL_CLICKED,
    PORTAL_LOGIN,
)
CALL_EVENTS = (CALL_ANSWERED, CALL_MISSED)
ENGAGEMENT_EVENTS = (CALL_ANSWERED, QUOTE_VIEWED, EMAIL_CLICKED, PORTAL_LOGIN)

# Trailing windows for the behaviour features, in days. Start and end dates are inclusive.
WINDOW_DAYS = (7, 30, 90)

# Statuses of leads that are no longer active.
CONVERTED = "CONVERTED"
CLOSED_STATUSES = ("DISQUALIFIED", CONVERTED, "OPTED_OUT")

# Label column: 1 if the lead converted, 0 if not, null while the outcome is unknown.
LABEL = "converted"

# Recall targets: the percentage of converted leads captured by thresholds t50, t90 and t95.
CAPTURE_PERCENTS = (50, 90, 95)

# Tiers, and the minimum HOT and WARM scores used until a model supplies its own thresholds.
HOT, WARM, COLD = "HOT", "WARM", "COLD"
FIXED_HOT_THRESHOLD = 0.42
FIXED_WARM_THRESHOLD = 0.18


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"date range ends on {self.last}, before its start {self.first}"
            )

    @classmethod
    def of(cls, dates: RunDates) -> DateRange:
        """Convert a date to a one-day range, or return an existing range unchanged."""
        return dates if isinstance(dates, DateRange) else cls(dates, dates)

    def shifted(self, days: int) -> DateRange:
        return DateRange(self.first + timedelta(days), self.last + timedelta(days))

    def reaching_back(self, days: int) -> DateRange:
        """Return a range that starts ``days`` earlier and has the same end date."""
        return DateRange(self.first - timedelta(days), self.last)

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))


RunDates = date | DateRange
