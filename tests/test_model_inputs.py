"""Tests that building the model inputs has low per-event and per-value overhead."""

import math
from leadrank.operators.behavior_history import build_behavior_history
from leadrank.sources.inputs import Inputs
from tests.support import TODAY, physical_plan


def test_events_are_rebalanced_before_wide_aggregation(spark, awkward_dir):
    plan = physical_plan(
        build_behavior_history(Inputs(spark, awkward_dir).events, TODAY)
    )
    assert 0 < plan.find("REBALANCE_PARTITIONS_BY_COL") < plan.find("partial_sum")
    # Both aggregations keep their own shuffle, so Spark can split a skewed lead's partition upstream.
    assert plan.count("ENSURE_REQUIREMENTS") == 2
