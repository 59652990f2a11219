"""A table of event aggregates that is updated incrementally as new events arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadrank.operators.tally import EventAggregationSpec
from leadrank.sources.keyed_table import BatchId, KeyedTable, make_latest_row_resolver
from leadrank.sources.scratch import materialize


class EventAggregateTable(KeyedTable):
    """Stores final aggregates per key, plus the partial state needed to update distinct counts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        agg_spec: EventAggregationSpec,
        key: Sequence[str],
    ) -> None:
        super().__init__(spark, path, make_latest_row_resolver(key))
        self._tally, self._key = agg_spec, key
        self._partials = KeyedTable(
            spark, f"{path}/state", lambda df: agg_spec.merge(df, key)
        )

    def absorb(
        self,
        events: DataFrame,
        batch_id: BatchId,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge events into the partial state, then upsert final aggregates for the affected keys.

        ``transform`` is applied to the final aggregates before the upsert. If the job fails between
        the two writes, a retry skips the first and reruns the second.
        """
        if self.has(batch_id):
            return
        is_first_batch = not self._partials.exists()
        new_partials_df = materialize(self._tally.start(events, self._key))
        self._partials.upsert(new_partials_df, batch_id, resolved=True)
        # The first batch, often the full history, has no existing state to merge with.
        merged_df = (
            new_partials_df
            if is_first_batch
            else self._partials.read(new_partials_df.select(*self._key))
        )
        self.upsert(transform(self._tally.finish(merged_df, self._key)), batch_id)
