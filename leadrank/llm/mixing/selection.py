"""Build the mix: group by membership pattern, solve for flows, and sample whole documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.llm.mixing.flow import solve_min_cost_flow
from leadrank.llm.mixing.quotas import source_quotas
from leadrank.llm.text import filter_valid_doc_ids
from leadrank.operators.grouping import salted_lookup_join
from leadrank.operators.identity import connected_components
from leadrank.operators.ordering import with_running_totals
from leadrank.sources.scratch import as_scratch_table

# A document can fill its pattern's remaining gap if its size is at most this multiple of the gap.
GAP_TOLERANCE = 1.25


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    Attributes:
        budget_share: Size of the mix as a fraction of the total document size.
        max_repeats: Maximum number of copies of a document across all of its sources.
        seed: Random seed for document sampling.
    """

    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a mix of sources.

    Attributes:
        documents: ``doc_id``, ``size``, ``sources``, the number of ``copies`` in the mix, and
            ``counted_for``, the source whose quota each copy counts toward.
        sources: ``source``, ``source_size``, ``weight`` and ``target``.
    """

    documents: DataFrame
    sources: DataFrame

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the selected documents, with one row per copy."""
        selected = self.documents.filter("copies > 0").select("doc_id", "copies")
        rows = documents.select("doc_id", F.struct("*").alias("row"))
        joined = rows.join(selected, "doc_id").dropDuplicates(["doc_id"])
        return joined.select(F.inline(F.array_repeat("row", "copies")))


def mix_sources(
    documents: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Sample documents, with repetition, so that each source approximates its weighted share.

    ``documents`` has ``doc_id``, ``size`` and the array ``sources``; other columns are ignored.
    ``weight_fn`` adds a ``weight`` to rows of ``source`` and ``source_size``. Each copy counts
    toward only one source, so overlapping sources can fall short of their targets when their
    shared documents are exhausted. Documents are never split, and a pattern's sampled size differs
    from its flow by less than the size of its largest document.

    Null is treated as a regular source. Null or negative sizes are treated as 0. Documents with
    size 0 or no sources are never selected. Rows with a null ``doc_id`` are dropped, duplicate rows
    count as one document, and empty input produces empty output. The result is deterministic for
    a given seed, regardless of partitioning.
    """
    doc_patterns = _with_patterns(documents)
    patterns = as_scratch_table(
        doc_patterns.groupBy("pattern", "sources").agg(
            F.sum("size").alias("pattern_size")
        ),
        "patterns",
    )
    arcs = patterns.withColumn("source", F.explode("sources"))
    budget = settings.budget_share * (
        patterns.agg(F.sum("pattern_size")).first()[0] or 0
    )
    source_sizes = arcs.groupBy("source").agg(
        F.sum("pattern_size").alias("source_size")
    )
    sources = source_quotas(weight_fn(source_sizes), budget, settings.max_repeats)
    flows = _compute_pattern_flows(arcs, sources, settings.max_repeats)
    return Mix(_select_documents(doc_patterns, flows, settings), sources)


def _with_patterns(documents: DataFrame) -> DataFrame:
    """Deduplicate documents and add ``pattern``, a hash of their sorted, distinct sources."""
    source_names = F.coalesce(F.col("sources").cast("array<string>"), F.array())
    cleaned = filter_valid_doc_ids(documents).select(
        "doc_id",
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.array_sort(F.array_distinct(source_names)).alias("sources"),
    )
    pattern = F.md5(F.to_json("sources"))
    return as_scratch_table(cleaned.distinct().withColumn("pattern", pattern), "sizes")


def _compute_pattern_flows(
    arcs: DataFrame, sources: DataFrame, max_repeats: int
) -> DataFrame:
    """Return each pattern's total ``flow`` and its per-source ``shares`` as cumulative offsets.

    Sources with no documents in common are independent, so each connected component of sources is
    solved as a separate network. A network has one row per (pattern, source), not per document.
    """
    node = F.xxhash64("source")
    min_node = F.array_min(F.transform("sources", lambda s: F.xxhash64(s)))
    nodes = arcs.select(
        "pattern", "pattern_size", "source", node.alias("high"), min_node.alias("low")
    )
    components = connected_components(nodes.select("high", "low").filter("high > low"))
    quotas = sources.withColumn("high", node).join(components, "high", "left")
    quotas = quotas.select(
        "source",
        F.round("target").cast("long").alias("quota"),
        F.coalesce("low", "high").alias("network"),
    )

    def solve_network(network: pa.Table) -> pa.Table:
        sorted_arcs = network.sort_by(
            [("pattern", "ascending"), ("source", "ascending")]
        )
        arc_patterns, arc_sources, arc_sizes, arc_quotas = (
            sorted_arcs[name].to_pylist()
            for name in ("pattern", "source", "pattern_size", "quota")
        )
        sources_by_pattern = defaultdict(list)
        for pattern, source in zip(arc_patterns, arc_sources):
            sources_by_pattern[pattern].append(source)
        size_by_pattern = dict(zip(arc_patterns, arc_sizes))
        quota_by_source = dict(zip(arc_sources, arc_quotas))
        arc_flows = solve_min_cost_flow(
            size_by_pattern, sources_by_pattern, quota_by_source, max_repeats
        )
        cum_flow = Counter()
        end_offsets = []
        for pattern, source in zip(arc_patterns, arc_sources):
            cum_flow[pattern] += arc_flows[source][pattern]
            end_offsets.append(cum_flow[pattern])
        return sorted_arcs.select(["pattern", "pattern_size", "source"]).append_column(
            "end", [end_offsets]
        )

    allocations = (
        salted_lookup_join(nodes, quotas, ["source"], ["pattern"])
        .groupBy("network")
        .applyInArrow(
            solve_network, "pattern string, pattern_size long, source string, end long"
        )
    )
    share = F.struct("end", F.col("source").isNull().alias("unnamed"), "source")
    flows = allocations.groupBy("pattern", "pattern_size").agg(
        F.max("end").alias("flow"), F.sort_array(F.collect_list(share)).alias("shares")
    )
    return as_scratch_table(flows.filter("flow > 0"), "flows")


def _select_documents(
    doc_patterns: DataFrame, flows: DataFrame, settings: MixSettings
) -> DataFrame:
    """Select each pattern's documents in seeded random order, epoch by epoch, up to its flow.

    The last epoch stops before the first document that would exceed the flow. A second pass fills
    the remaining gap with later documents that are small enough.
    """
    size = F.col("size")
    flow = F.col("flow")
    pattern_size = F.col("pattern_size")
    sort_keys = [F.xxhash64("doc_id", F.lit(settings.seed)), F.col("doc_id")]
    running_totals = as_scratch_table(
        with_running_totals(doc_patterns, sort_keys, {"size": size}, ["pattern"]),
        "layout",
    )
    docs_with_flows = as_scratch_table(
        salted_lookup_join(running_totals, flows, ["pattern"], ["doc_id"], "left"),
        "layout",
    )
    start = F.col("cum_size") - size
    last_epoch_size = flow % pattern_size
    fits_last_epoch = F.col("cum_size") <= last_epoch_size
    gaps = docs_with_flows.filter(~fits_last_epoch & (start <= last_epoch_size))
    gaps = gaps.select("pattern", (last_epoch_size - start).alias("gap"))
    can_fill_gap = ~fits_last_epoch & (size <= GAP_TOLERANCE * F.col("gap"))
    gap_fill_totals = with_running_totals(
        salted_lookup_join(docs_with_flows, gaps, ["pattern"], ["doc_id"], "left"),
        sort_keys,
        {"filling": F.when(can_fill_gap, size).otherwise(0)},
        ["pattern"],
    )

    def compute_midpoint(epoch: Column) -> Column:
        regular_midpoint = epoch * pattern_size + start + size / 2
        gap_fill_midpoint = flow - F.col("gap") + F.col("cum_filling") - size / 2
        is_last_epoch = epoch * pattern_size == flow - last_epoch_size
        return F.when(~is_last_epoch | fits_last_epoch, regular_midpoint).when(
            can_fill_gap, gap_fill_midpoint
        )

    def find_source(midpoint: Column) -> Column:
        return F.filter("shares", lambda share: share["end"] > midpoint)[0]["source"]

    midpoints = F.transform(F.lit(list(range(settings.max_repeats))), compute_midpoint)
    counted_for = F.transform(
        F.filter(midpoints, lambda midpoint: (midpoint < flow) & (size > 0)),
        find_source,
    )
    assignments = gap_fill_totals.select(
        "doc_id", "size", "sources", counted_for.alias("counted_for")
    )
    return assignments.withColumn("copies", F.size("counted_for"))
