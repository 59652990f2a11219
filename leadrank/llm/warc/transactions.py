"""Group WARC records into captures by their concurrent-to identifiers.

Link direction varies by crawler: the request may reference the response or vice versa, and
metadata may reference either. A capture's records can also span multiple files. Links are
therefore traversed in both directions using joins, without relying on record order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.llm.bounds import salt_groups
from leadrank.operators.grouping import salted_lookup_join, stack_rows
from leadrank.sources.scratch import as_scratch_table

# Record types that contain or reference the captured content.
MAIN_TYPES = ("response", "revisit", "resource")
MAX_RECORDS_PER_ROW = 1000


def assemble_captures(
    records: DataFrame, max_records: int = MAX_RECORDS_PER_ROW
) -> DataFrame:
    """Build a nested row per capture with ``response``, ``requests``, ``metadata`` and ``others``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. All input columns
    are nested regardless of name, so drop the payload first if it is not needed. Each response,
    revisit or resource defines a capture and supplies its ``capture_id``. Every other record is
    assigned to the capture fewest links away, with ties broken by smallest id, or gets its own row
    if none is reachable. Missing ids are derived from a content hash, and records are deduplicated
    by id. Empty input produces no rows.

    To bound row size, a capture with more than ``max_records`` records is split across ``n_parts``
    rows, indexed by ``part``. The response is in part 0.
    """
    staged = as_scratch_table(records.select(F.struct("*").alias("record")), "records")
    content_id = F.concat(F.lit("urn:md5:"), F.md5(F.to_json("record")))
    record_id = F.coalesce("record.record_id", content_id)
    is_main = F.coalesce(F.col("record.record_type").isin(*MAIN_TYPES), F.lit(False))
    keyed = staged.select("record", record_id.alias("id"), is_main.alias("is_main"))
    assignments = salt_groups(
        _resolve_capture_ids(keyed), "capture_id", F.lit(1), max_records, "id"
    )

    part = F.coalesce(F.when(~F.col("is_main"), F.col("part")), F.lit(0))
    sorted_records = F.col("records")
    deduplicated = F.filter(
        sorted_records,
        lambda x, i: ~x["id"].eqNullSafe(F.get(sorted_records, i - 1)["id"]),
    )
    grouped = (
        keyed.join(assignments, "id", "left")
        .groupBy(
            F.coalesce("capture_id", "id").alias("capture_id"),
            part.alias("part"),
            F.coalesce("n_parts", F.lit(1)).alias("n_parts"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("id", "record"))).alias("records"))
        .withColumn("records", deduplicated["record"])
    )

    def filter_by_type(*types: str) -> Column:
        return F.filter("records", lambda record: record["record_type"].isin(*types))

    response = F.get(filter_by_type(*MAIN_TYPES), 0)
    return grouped.select(
        "capture_id",
        "part",
        "n_parts",
        response.alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
        F.array_except(
            "records",
            F.concat(F.array(response), filter_by_type("request", "metadata")),
        ).alias("others"),
    )


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` from the capture each revisit refers to.

    ``captures`` must have ``capture_id`` and ``refers_to``, and is scanned multiple times.
    ``original`` is null for non-revisits and for revisits whose original is not in the archives.
    """
    originals = captures.filter("refers_to IS NULL").select(
        F.col("capture_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    base = captures.drop("original")
    revisits = base.filter("refers_to IS NOT NULL")
    resolved = salted_lookup_join(
        revisits, originals, ["refers_to"], ["capture_id"], "left"
    )
    return base.filter("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each reachable record ``id`` to a ``capture_id`` using breadth-first search.

    Each iteration prunes edges into visited records, so typical archives need only one or two.
    """
    references = records.select(
        "id", "is_main", F.explode("record.concurrent_to").alias("other")
    )
    bidirectional_edges = stack_rows(
        [
            {"id": F.when(~F.col("is_main"), F.col("id")), "via": F.col("other")},
            {"id": F.col("other"), "via": F.col("id")},
        ]
    )
    edges = references.select(bidirectional_edges).dropna()
    main_ids = records.filter("is_main").select("id").distinct()
    visited = frontier = as_scratch_table(main_ids, "captures").withColumn(
        "capture_id", F.col("id")
    )
    while not frontier.isEmpty():
        edges = as_scratch_table(edges.join(frontier, "id", "left_anti"), "links")
        if edges.isEmpty():
            break
        candidates = salted_lookup_join(
            edges, frontier.withColumnRenamed("id", "via"), ["via"], ["id"]
        )
        nearest = candidates.groupBy("id").agg(F.min("capture_id").alias("capture_id"))
        frontier = as_scratch_table(nearest, "captures")
        visited = visited.unionByName(frontier)
    return visited
