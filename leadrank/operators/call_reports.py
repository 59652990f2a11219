"""Call list dashboards and audits. ``call_list`` is any DataFrame of call list rows."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadrank.domain import CLOSED_STATUSES, HOT, RunDates
from leadrank.functions.dates import in_date_range
from leadrank.functions.numeric import null_to_zero
from leadrank.functions.scoring import MORNING
from leadrank.operators.call_timing import calls
from leadrank.operators.grouping import join_null_safe
from leadrank.operators.snapshots import LEAD_DAY_KEY, is_active, get_leads_as_of

BREAKDOWN_COLUMNS = ("uf", "customer_segment", "product_target", "lead_tier")


def broker_dashboard(
    call_list: DataFrame, snapshots: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate portfolio and daily call list metrics into one row per broker."""
    portfolios = (
        get_leads_as_of(snapshots, run_date)
        .groupBy("broker_id")
        .agg(
            F.count("*").alias("n_portfolio"), F.count_if(is_active()).alias("n_active")
        )
    )
    aggregations = {
        "n_listed": F.count("*"),
        "n_hot": F.count_if(F.col("lead_tier") == HOT),
        "n_morning": F.count_if(F.col("suggested_call_window") == MORNING),
        "n_without_arguments": F.count_if(F.size("top_arguments") == 0),
        "score_sum": F.sum("propensity_score"),
    }
    list_metrics = call_list.groupBy("broker_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items()),
        F.avg("engagement_score").alias("mean_engagement"),
    )
    return join_null_safe(portfolios, list_metrics, ["broker_id"], "left").fillna(
        0, list(aggregations)
    )


def call_list_breakdown(call_list: DataFrame) -> DataFrame:
    """Cube the call list over the drill-down columns; ``grouped_by`` encodes the grouping set."""
    # Pre-aggregate the leads because the cube expands each input row into sixteen.
    pre_aggregated = call_list.groupBy(*BREAKDOWN_COLUMNS, "broker_id").agg(
        F.count("*").alias("leads"), F.sum("propensity_score").alias("score_sum")
    )
    grouping_mask = F.concat(
        *((1 - F.grouping(name)).cast("string") for name in BREAKDOWN_COLUMNS)
    )
    return (
        pre_aggregated.cube(*BREAKDOWN_COLUMNS)
        .agg(
            grouping_mask.alias("grouped_by"),
            F.sum("leads").alias("n_leads"),
            F.count_distinct("broker_id").alias("n_brokers"),
            (F.sum("score_sum") / F.sum("leads")).alias("mean_score"),
        )
        .select("grouped_by", *BREAKDOWN_COLUMNS, "n_leads", "n_brokers", "mean_score")
    )


def follow_through(
    call_list: DataFrame, events: DataFrame, run_dates: RunDates
) -> DataFrame:
    """Count the leads called and the leads reached on the day they were listed."""
    return (
        call_list.join(_count_daily_calls(events, run_dates), LEAD_DAY_KEY, "left")
        .groupBy("score_date", "lead_tier", "suggested_call_window")
        .agg(
            F.count("*").alias("n_listed"),
            F.count("n_calls").alias("n_called"),
            F.count_if("reached").alias("n_reached"),
        )
        .withColumn("reach_rate", F.try_divide("n_reached", "n_called"))
    )


def closed_lead_exposure(
    call_list: DataFrame, events: DataFrame, run_dates: RunDates
) -> DataFrame:
    """Return listed leads whose trimmed, uppercased status is closed, with their call counts."""
    # Uppercase ASCII only: Unicode case mapping would turn lookalike strings into valid statuses.
    status = F.translate(
        F.trim("status"), string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        call_list.withColumn("closed_status", status)
        .filter(F.col("closed_status").isin(*CLOSED_STATUSES))
        .join(_count_daily_calls(events, run_dates), LEAD_DAY_KEY, "left")
        .withColumn("n_calls", null_to_zero("n_calls"))
        .select(*LEAD_DAY_KEY, "closed_status", "broker_id", "lead_tier", "n_calls")
    )


def cooling_hot_leads(
    call_list: DataFrame, events: DataFrame, run_date: date, min_days: int
) -> DataFrame:
    """Return leads that have not been called during their current HOT streak.

    The streak must span at least ``min_days`` consecutive days and end on ``run_date``.
    """
    score_date = F.col("score_date")
    hot_leads = call_list.filter((F.col("lead_tier") == HOT) & (score_date <= run_date))
    # Counting back from the run date, the day offset equals row_number - 1 until the first gap.
    row_number = F.row_number().over(
        Window.partitionBy("lead_id").orderBy(score_date.desc())
    )
    streaks = (
        hot_leads.withColumn("place", row_number)
        .filter(F.datediff(F.lit(run_date), score_date) == F.col("place") - 1)
        .groupBy("lead_id")
        .agg(
            F.max_by("broker_id", score_date).alias("broker_id"),
            F.max_by("propensity_score", score_date).alias("propensity_score"),
            F.min(score_date).alias("hot_since"),
            F.count("*").alias("hot_days"),
        )
        .filter(F.col("hot_days") >= min_days)
    )
    last_calls = (
        calls(events)
        .filter(F.col("event_date") <= run_date)
        .groupBy("lead_id")
        .agg(F.max("event_date").alias("last_call_date"))
    )
    last_call_date = F.col("last_call_date")
    return streaks.join(last_calls, "lead_id", "left").filter(
        last_call_date.isNull() | (last_call_date < F.col("hot_since"))
    )


def _count_daily_calls(events: DataFrame, run_dates: RunDates) -> DataFrame:
    return (
        calls(events)
        .filter(in_date_range("event_date", run_dates))
        .withColumnRenamed("event_date", "score_date")
        .groupBy(*LEAD_DAY_KEY)
        .agg(F.count("*").alias("n_calls"), F.bool_or("answered").alias("reached"))
    )
