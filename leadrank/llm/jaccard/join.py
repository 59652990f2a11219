"""Jaccard similarity self-join that computes each document's link count and connected component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.llm.jaccard.families import build_families, unnest, verify_candidates
from leadrank.llm.jaccard.index import find_candidate_pairs
from leadrank.llm.jaccard.settings import JoinSettings
from leadrank.llm.jaccard.shingles import build_candidate_sets, summarize_shingle_sets
from leadrank.llm.text import filter_valid_doc_ids, encode_utf8
from leadrank.operators.grouping import salted_lookup_join
from leadrank.operators.identity import connected_components
from leadrank.sources.scratch import as_scratch_table


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Link all documents whose word shingle sets meet the Jaccard similarity threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``n_links`` (the number of directly linked documents); other input columns are
    ignored. Only ASCII letters are lowercased, and shingles are compared by 64-bit hash. Links are
    counted inside tasks and never materialized as rows. Identical sets are deduplicated into one
    equivalence class before the join.

    A text with fewer words than the shingle width forms a single shingle. Null texts and texts
    without words have no links. Rows with a null ``doc_id`` are dropped, duplicate rows count as
    one document, and empty input produces empty output.
    """
    texts = filter_valid_doc_ids(documents).select(
        "doc_id", encode_utf8("text").alias("text")
    )
    summaries = summarize_shingle_sets(texts, settings.width)
    doc_digests = summaries.select("doc_id", "size", "digest").distinct()
    classes = as_scratch_table(
        doc_digests.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "set-classes",
    )
    clusters = _cluster_distinct_sets(
        build_candidate_sets(texts, summaries, classes, settings), settings
    )
    class_links = classes.join(clusters, "doc_id", "left").select(
        "digest",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    doc_links = salted_lookup_join(
        doc_digests, class_links.filter("n_links > 0"), ["digest"], ["doc_id"], "left"
    )
    return doc_links.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _cluster_distinct_sets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set's ``component_id`` and its ``n_links`` to documents with different sets."""
    families = build_families(sets, settings)
    candidates = find_candidate_pairs(unnest(families, "prefix", "family"), settings)
    verified = verify_candidates(candidates, families, settings)
    members = (
        unnest(families, "members")
        .unionByName(unnest(verified, "members"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.min("root").alias("high"), F.sum("n_links").alias("n_links"))
    )
    # Each root represents at most one family, so this join has no hot key.
    merged = members.join(
        connected_components(unnest(verified, "edges")), "high", "left"
    )
    return merged.select(
        "doc_id", F.coalesce("low", "high").alias("component_id"), "n_links"
    )
