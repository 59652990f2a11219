"""Diff the CRM's call queue against a new call list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUEUE_VALUE_COLUMNS = ("broker_id", "assigned_to", "lead_tier", "broker_priority_rank")
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def queue_changes(queue: DataFrame, call_list: DataFrame) -> DataFrame:
    """Return one row per lead to insert, update or delete. Deletes contain the old values."""
    old, new = F.col("old"), F.col("new")
    joined = queue.select("lead_id", F.struct(*QUEUE_VALUE_COLUMNS).alias("old")).join(
        call_list.select("lead_id", F.struct(*QUEUE_VALUE_COLUMNS).alias("new")),
        "lead_id",
        "full",
    )
    change_type = (
        F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .withColumns({"change_type": change_type, "shown": F.coalesce(new, old)})
        .select("lead_id", "change_type", "shown.*")
    )
