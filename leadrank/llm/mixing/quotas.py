"""Convert source weights to per-source target sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.operators.ordering import with_running_totals, with_row_number
from leadrank.sources.scratch import as_scratch_table


def cycled_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle`` to sources in code point order, nulls last."""
    numbered = with_row_number(sources, "weight", [F.asc_nulls_last("source")])
    cycle_index = ((F.col("weight") - 1) % len(cycle)).cast("int")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in cycle])[cycle_index]
    )


def source_quotas(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target``: its capped share of the budget, proportional to ``weight``.

    Targets are capped at ``max_repeats`` times ``source_size``, and the excess is redistributed by
    weight (water-filling), so all uncapped sources get the same size per unit of weight. Treating
    any prefix of the sources, in saturation order, as capped gives a lower bound on that water
    level, and the largest bound is exact. Sources with a null or non-positive weight get 0.
    """
    weight = F.when(
        F.col("weight") > 0, F.nanvl(F.col("weight").cast("double"), F.lit(None))
    )
    limit = F.col("source_size") * float(max_repeats)
    weighted_sources = as_scratch_table(sources.withColumn("weight", weight), "sources")
    running_totals = with_running_totals(
        weighted_sources.filter("weight IS NOT NULL"),
        [limit / F.col("weight"), F.asc("source")],
        {"limit": limit, "weight": F.col("weight")},
    )
    remaining_budget = budget - (F.col("cum_limit") - limit)
    remaining_weight = F.col("total_weight") - F.col("cum_weight") + F.col("weight")
    water_level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return weighted_sources.withColumn(
        "target", F.least(limit, F.coalesce("weight", F.lit(0.0)) * water_level)
    )
