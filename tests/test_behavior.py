from datetime import datetime, time

import pytest
from leadrank.operators.behavior_history import (
    build_behavior_history,
    build_pre_conversion_history,
)
from leadrank.operators.snapshots import get_active_leads, build_state_periods
from tests.support import TODAY, assert_same_rows, collect_by_lead, days_ago, table


@pytest.fixture(scope="module")
def events(spark):
    return table(
        spark,
        "lead_events",
        [
            ("a", days_ago(-1), "EMAIL_CLICKED", "EMAIL"),
            ("a", days_ago(7), "CALL_ANSWERED", "PHONE"),
            ("a", days_ago(8), "CALL_MISSED", "PHONE"),
            ("a", days_ago(30), "QUOTE_VIEWED", None),
            ("a", days_ago(90), "PORTAL_LOGIN", "KIOSK"),
            ("a", days_ago(91), "CALL_MISSED", "PHONE"),
            ("undated", None, "CALL_ANSWERED", "PHONE"),
            ("passive", days_ago(200), "EMAIL_OPENED", "EMAIL"),
        ],
    )


def get_window_values(row, metric):
    return [row[f"w{days}d_{metric}"] for days in (7, 30, 90)]


def test_history_includes_future_events_and_has_unbounded_lookback(events):
    history = collect_by_lead(build_behavior_history(events, TODAY))
    assert get_window_values(history["a"], "n_events") == [2, 4, 5]
    assert get_window_values(history["a"], "channel_diversity") == [2, 2, 3]
    assert history["a"].answer_rate_all_time == 1 / 3
    assert history["a"].days_since_last_engagement == -1
    assert history["undated"].days_since_last_engagement is None
    assert history["undated"].answer_rate_all_time == 1
    assert history["passive"].days_since_last_engagement == 999


def test_active_leads_are_open_in_previous_day_snapshot(spark):
    statuses = [
        "NEW",
        "NEW",
        "converted",
        "",
        "CONVERTED",
        "OPTED_OUT",
        "DISQUALIFIED",
        None,
    ]
    rows = [(str(status), 1, status, days_ago(1)) for status in statuses]
    active_df = get_active_leads(
        table(spark, "dim_leads", [*rows, ("today", 1, "NEW", TODAY)]), TODAY
    )
    assert set(collect_by_lead(active_df)) == {"NEW", "converted", ""}


def test_pre_conversion_history_prevents_leakage_by_event_date_and_load_time(spark):
    def make_call_event(event_days_ago, loaded_days_ago):
        loaded_at = datetime.combine(days_ago(loaded_days_ago), time(23, 59))
        return "a", days_ago(event_days_ago), "CALL_ANSWERED", "PHONE", loaded_at

    row = build_pre_conversion_history(
        table(spark, "leads", [("a", None, None, None, 1)]),
        table(
            spark, "dim_leads", [("a", 1, "CONVERTED", days_ago(age)) for age in (3, 4)]
        ),
        table(
            spark,
            "lead_events",
            [make_call_event(7, 5), make_call_event(6, 4), make_call_event(4, 4)],
        ),
        TODAY,
    ).first()
    assert row.anchor_date == days_ago(5)
    assert (row.w7d_n_events, row.days_since_last_engagement) == (1, 2)


def test_snapshot_gap_closes_state_period(spark):
    rows = [("a", 1, "NEW", days_ago(age)) for age in (4, 3, 3, 1, 0)]
    periods_df = build_state_periods(table(spark, "dim_leads", rows))
    assert_same_rows(
        periods_df.select("valid_from", "valid_to", "is_current"),
        [(days_ago(4), days_ago(3), False), (days_ago(1), TODAY, True)],
    )
