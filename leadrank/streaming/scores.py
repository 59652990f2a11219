"""Streaming jobs that process incoming prediction documents.

Both upserts keep the top-ranked row per key under a total ordering. This is idempotent and
order-independent, so they need neither a watermark nor a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadrank.domain import DateRange
from leadrank.functions.dates import in_date_range
from leadrank.operators.dedup import TAX_ID_DAY_KEY, customer_winners
from leadrank.operators.grouping import prefilter_by_keys
from leadrank.operators.staging import stage_scores, get_valid_predictions
from leadrank.sources.inputs import Inputs
from leadrank.sources.keyed_table import BatchId, KeyedTable
from leadrank.sources.scratch import materialize
from leadrank.streaming.sinks import append_by_date, build_foreach_batch_writer

BEST_LEAD_COLUMNS = (
    *TAX_ID_DAY_KEY,
    "lead_id",
    "broker_id",
    "propensity_score",
    "lead_tier",
    "model_version",
)


def append_staged_scores(
    predictions: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Append valid predictions, with clamped scores and lead tiers, to a date-partitioned table."""
    return append_by_date(stage_scores(predictions), "score_date", path, checkpoint)


def maintain_latest_scores(
    predictions: DataFrame, latest: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the latest valid prediction for each lead."""
    return build_foreach_batch_writer(
        get_valid_predictions(predictions), latest.upsert, checkpoint
    )


def maintain_customer_winners(
    predictions: DataFrame, inputs: Inputs, winners: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the top-ranked lead for each date and tax ID.

    Snapshots and customers are reloaded for every micro-batch, so a long-running stream picks up
    new daily snapshots. For small batches, both are prefiltered by join key to reduce the shuffle.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        staged_df = materialize(batch_df)
        min_date, max_date = staged_df.agg(
            F.min("score_date"), F.max("score_date")
        ).first()
        partition_filter = (
            in_date_range("partition_date", DateRange(min_date, max_date).shifted(-1))
            if min_date
            else "false"
        )
        snapshots_df = prefilter_by_keys(
            inputs.snapshots.filter(partition_filter),
            staged_df.select("lead_id").distinct(),
        )
        customers_df = prefilter_by_keys(
            inputs.customers, snapshots_df.select("customer_id").distinct()
        )
        best_leads_df = customer_winners(staged_df, snapshots_df, customers_df, None)
        winners.upsert(best_leads_df.select(*BEST_LEAD_COLUMNS), batch_id)

    return build_foreach_batch_writer(
        stage_scores(predictions), upsert_batch, checkpoint
    )
