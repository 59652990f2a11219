"""Factories that configure each streaming job with its output tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from leadrank.operators import staging
from leadrank.operators.behavior_snapshot import snapshot_tally
from leadrank.operators.dedup import best_per_tax_id
from leadrank.operators.snapshots import LEAD_DAY_KEY
from leadrank.operators.staging import STAGED_COLUMNS, STAGED_SCHEMA
from leadrank.sources.inputs import Inputs
from leadrank.sources.keyed_table import make_latest_row_resolver
from leadrank.sources.outputs import Outputs
from leadrank.sources.tallied_table import EventAggregateTable
from leadrank.streaming import events, scores
from leadrank.streaming.arrivals import StreamJob

EVENTS = "lead_events"
PREDICTIONS = "raw_predictions"


def event_landing(outputs: Outputs) -> StreamJob:
    """Build a job that ingests events so the daily jobs can use its output directory as input."""
    return StreamJob(
        (EVENTS,),
        partial(events.land_events, path=outputs.path(f"{EVENTS}.parquet")),
        lambda: Inputs(outputs.spark, outputs.folder).events,
    )


def behavior_snapshot(inputs: Inputs, outputs: Outputs, run_date: date) -> StreamJob:
    """Build a job that updates one date's behaviour features. Each date needs its own stream."""
    path = outputs.path(f"live_behavior/{run_date}")
    table = EventAggregateTable(outputs.spark, path, snapshot_tally(), LEAD_DAY_KEY)
    writer = partial(
        events.maintain_behavior_snapshot,
        snapshots=inputs.snapshots,
        run_date=run_date,
        features=table,
    )
    return StreamJob((EVENTS,), writer, table.read)


def engagement_surges(
    outputs: Outputs,
    min_engagements: int = events.MIN_SURGE_ENGAGEMENTS,
    max_delay_days: int | None = None,
) -> StreamJob:
    table = outputs.keyed(
        "engagement_surges", make_latest_row_resolver(events.SURGE_KEY)
    )
    writer = partial(
        events.flag_engagement_surges,
        surges=table,
        min_engagements=min_engagements,
        max_delay_days=max_delay_days,
    )
    return StreamJob((EVENTS,), writer, table.read)


def hot_lead_calls(outputs: Outputs, max_delay_days: int | None = None) -> StreamJob:
    table = outputs.keyed("hot_lead_calls", make_latest_row_resolver(LEAD_DAY_KEY))
    writer = partial(
        events.match_hot_lead_calls, matches=table, max_delay_days=max_delay_days
    )
    return StreamJob((PREDICTIONS, EVENTS), writer, table.read)


def staged_scores(outputs: Outputs) -> StreamJob:
    """Build a job that appends staged scores to a dedicated streaming table.

    The batch table cannot be shared because the daily run overwrites whole date partitions.
    """
    path = outputs.path("streamed_scores")
    return StreamJob(
        (PREDICTIONS,),
        partial(scores.append_staged_scores, path=path),
        lambda: outputs.spark.read.schema(STAGED_SCHEMA)
        .parquet(path)
        .select(*STAGED_COLUMNS),
    )


def latest_scores(outputs: Outputs) -> StreamJob:
    table = outputs.keyed("latest_scores", staging.latest_scores)
    writer = partial(scores.maintain_latest_scores, latest=table)
    return StreamJob((PREDICTIONS,), writer, table.read)


def customer_winners(inputs: Inputs, outputs: Outputs) -> StreamJob:
    table = outputs.keyed("customer_winners", best_per_tax_id)
    writer = partial(scores.maintain_customer_winners, inputs=inputs, winners=table)
    return StreamJob((PREDICTIONS,), writer, table.read)
