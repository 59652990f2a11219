"""Find customers called by two brokers in quick succession, which deduplication should prevent."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadrank.functions.numeric import integer_divide
from leadrank.operators.dedup import has_tax_id, join_customers
from leadrank.operators.grouping import salted_lookup_join
from leadrank.operators.ordering import with_previous_row
from leadrank.operators.snapshots import LEAD_DAY_KEY, get_leads_as_of
from leadrank.sources.scratch import materialize

CALL_DETAIL_COLUMNS = ("call_id", "lead_id", "broker_id", "listed")


def cross_broker_contacts(
    calls: DataFrame,
    snapshots: DataFrame,
    customers: DataFrame,
    call_list: DataFrame,
    max_gap: timedelta,
) -> DataFrame:
    """Return calls where another broker made the previous call to that tax id within ``max_gap``.

    ``calls`` must have one row per ``call_id``, with ``lead_id`` and ``called_at``. The current
    and previous calls are each flagged with whether their lead was in ``call_list`` that day.
    """
    # Each call requires a snapshot from an earlier day, so filter out older calls at the scan.
    first_snapshot_date = snapshots.select(F.min("partition_date")).scalar()
    eligible_calls = materialize(
        calls.select("call_id", "lead_id", "called_at")
        .withColumn("score_date", F.col("called_at").cast("date"))
        .filter(F.col("score_date") > first_snapshot_date)
    )
    listed_flags = call_list.select(*LEAD_DAY_KEY, F.lit(True).alias("listed"))
    owners = _get_owners_as_of(
        eligible_calls.select(*LEAD_DAY_KEY).distinct(), snapshots, customers
    )
    lead_lookup = owners.join(listed_flags, LEAD_DAY_KEY, "left").fillna(
        {"listed": False}
    )
    enriched_calls = materialize(
        salted_lookup_join(eligible_calls, lead_lookup, LEAD_DAY_KEY, ["call_id"]).drop(
            "score_date"
        )
    )

    gap = F.col("called_at") - F.col("previous.called_at")
    return (
        with_previous_row(
            enriched_calls, "previous", ["called_at", "call_id"], ["cpf_cnpj"]
        )
        .filter(
            (F.col("broker_id") != F.col("previous.broker_id"))
            & (gap <= F.lit(max_gap))
        )
        .select(
            "call_id",
            "cpf_cnpj",
            *CALL_DETAIL_COLUMNS[1:],
            *(
                F.col("previous")[name].alias(f"previous_{name}")
                for name in CALL_DETAIL_COLUMNS
            ),
            integer_divide(gap, F.lit(timedelta(minutes=1))).alias("gap_minutes"),
        )
    )


def _get_owners_as_of(
    lead_days: DataFrame, snapshots: DataFrame, customers: DataFrame
) -> DataFrame:
    """Look up the broker and tax id for each lead and day using the latest earlier snapshot.

    The lookback is unbounded, but each lead has at most two rows per date, so the number of dates
    bounds the size of its window partition.
    """
    states = get_leads_as_of(snapshots, None).select(
        *LEAD_DAY_KEY, F.struct("broker_id", "customer_id").alias("state")
    )
    is_call = F.col("state").isNull()
    lead_window = Window.partitionBy("lead_id").orderBy("score_date", is_call)
    states_as_of = (
        states.unionByName(lead_days, allowMissingColumns=True)
        .withColumn("latest", F.last("state", ignorenulls=True).over(lead_window))
        .filter(is_call)
        .select(*LEAD_DAY_KEY, "latest.*")
        .dropna()
    )
    customer_tax_ids = customers.filter(has_tax_id()).select("customer_id", "cpf_cnpj")
    return join_customers(states_as_of, customer_tax_ids).drop("customer_id")
