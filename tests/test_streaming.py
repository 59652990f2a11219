"""Failure recovery and late data tests. ``test_queries_match_sql`` checks each stream's full result."""

from pathlib import Path

import pytest
from leadrank.operators.snapshots import LEAD_DAY_KEY
from leadrank.operators.staging import latest_scores
from leadrank.sources.keyed_table import KeyedTable, make_latest_row_resolver
from leadrank.sources.tallied_table import EventAggregateTable
from leadrank.streaming import events, scores
from leadrank.streaming.arrivals import read_input_stream
from tests.support import (
    TODAY,
    assert_same_rows,
    collect_by_lead,
    days_ago,
    document,
    table,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a table's landing directory and reads it as a stream."""

    def append_and_read_stream(table_name, rows=()):
        table(spark, table_name, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{table_name}", mode="append"
        )
        return read_input_stream(spark, table_name, f"{tmp_path}/{table_name}")

    return append_and_read_stream


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


class UnreachableTable(EventAggregateTable):
    def upsert(self, df, batch_id):
        if not self.has(batch_id):
            raise OSError("storage is unreachable")


def test_batch_replay_after_lost_commit_is_idempotent(spark, tmp_path, arrive):
    def ingest_events(rows):
        stream = arrive("lead_events", rows)
        run_available_now(
            events.land_events(stream, f"{tmp_path}/landed", f"{tmp_path}/state")
        )

    ingest_events([("a", TODAY), ("a", TODAY), (None, None)])
    for filename in ("0", ".0.crc"):
        Path(tmp_path, "state", "commits", filename).unlink()
    ingest_events([("b", days_ago(400))])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/landed").select("lead_id", "event_date"),
        [("a", TODAY), ("a", TODAY), (None, None), ("b", days_ago(400))],
    )
    assert Path(tmp_path, "landed", f"event_date={TODAY}").is_dir()


def test_out_of_order_prediction_does_not_overwrite_newer_score(
    spark, tmp_path, arrive
):
    latest_table = KeyedTable(spark, f"{tmp_path}/latest", latest_scores)
    for score, time_suffix in [(0.2, "T06:00:00.000001Z"), (0.9, "T08:00:00+02:00")]:
        stream = arrive(
            "raw_predictions", [(document("a", score, f"{TODAY}{time_suffix}"),)]
        )
        run_available_now(
            scores.maintain_latest_scores(stream, latest_table, f"{tmp_path}/state")
        )
        assert latest_table.read().first().propensity_score == 0.2


def test_batch_ids_do_not_collide_across_streams(spark, tmp_path, arrive):
    latest_table = KeyedTable(spark, f"{tmp_path}/latest", latest_scores)
    for lead_id in "ab":
        stream = arrive("raw_predictions", [(document(lead_id, 0.5),)])
        run_available_now(
            scores.maintain_latest_scores(
                stream, latest_table, f"{tmp_path}/state-{lead_id}"
            )
        )
    assert set(collect_by_lead(latest_table.read())) == {"a", "b"}


def test_calls_join_to_hot_leads_regardless_of_arrival_order(spark, tmp_path, arrive):
    matches_table = KeyedTable(
        spark, f"{tmp_path}/matches", make_latest_row_resolver(LEAD_DAY_KEY)
    )
    for scored_lead, called_lead in ("ab", "ba"):
        prediction_stream = arrive(
            "raw_predictions", [(document(scored_lead, 0.9),)] * 2
        )
        call_rows = [
            (called_lead, days_ago(age_days), "CALL_ANSWERED")
            for age_days in (1, -1, -2)
        ]
        call_stream = arrive("lead_events", call_rows)
        run_available_now(
            events.match_hot_lead_calls(
                prediction_stream, call_stream, matches_table, f"{tmp_path}/state"
            )
        )
    assert_same_rows(
        matches_table.read(), [(lead_id, TODAY, 1, 1, days_ago(-1)) for lead_id in "ab"]
    )


@pytest.mark.parametrize(
    ("max_delay_days", "flagged"), [(None, {"new", "old"}), (30, {"new"})]
)
def test_late_engagements_are_counted_unless_max_delay_is_set(
    spark, tmp_path, arrive, max_delay_days, flagged
):
    surges_table = KeyedTable(
        spark, f"{tmp_path}/surges", make_latest_row_resolver(events.SURGE_KEY)
    )
    for lead_id, age_days in [("new", 0), ("old", 200)]:
        stream = arrive(
            "lead_events", [(lead_id, days_ago(age_days), "QUOTE_VIEWED")] * 2
        )
        run_available_now(
            events.flag_engagement_surges(
                stream, surges_table, f"{tmp_path}/state", 2, max_delay_days
            )
        )
    rows = surges_table.read().collect()
    assert {row.lead_id for row in rows} == flagged
    assert len(rows) == 8 * len(flagged)
