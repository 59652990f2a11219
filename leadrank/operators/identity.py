"""Identity resolution: group leads that share customer records or tax ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadrank.operators.dedup import has_tax_id, join_customers
from leadrank.operators.grouping import salted_lookup_join, stack_rows
from leadrank.sources.scratch import as_scratch_table, materialize


def identity_groups(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per lead with its group's minimum lead id, lead count and customer count.

    Customer records with the same tax id digits form one *party*; a record without a tax id is
    its own party. Parties only need linking when a lead was reassigned between them, so connected
    components runs on those few edges rather than on all leads.
    """
    tax_id_digits = F.regexp_replace("cpf_cnpj", "[^0-9]", "")
    customer_key = F.concat(F.lit("customer "), F.col("customer_id"))
    parties = customers.select(
        "customer_id",
        F.when(has_tax_id(), tax_id_digits).otherwise(customer_key).alias("party"),
    )
    lead_parties = join_customers(
        snapshots.select("lead_id", "customer_id").distinct(), parties, "left"
    )
    # A lead has one snapshot row per day, which bounds the size of its window partition.
    min_party = F.min("party").over(Window.partitionBy("lead_id"))
    links = materialize(lead_parties.select("lead_id", "party", min_party.alias("low")))
    edges = links.filter(F.col("party") > F.col("low")).select(
        F.col("party").alias("high"), "low"
    )

    lead_key = F.concat(F.lit("lead "), F.col("lead_id"))
    leads = links.select(
        "lead_id", F.coalesce("low", lead_key).alias("party")
    ).distinct()
    members = leads.unionByName(parties, allowMissingColumns=True)
    roots = connected_components(edges).withColumnRenamed("high", "party")
    memberships = materialize(
        salted_lookup_join(
            members, roots, ["party"], ["lead_id", "customer_id"], "left"
        ).select("lead_id", "customer_id", F.coalesce("low", "party").alias("group"))
    )
    group_stats = memberships.groupBy("group").agg(
        F.min("lead_id").alias("group_id"),
        F.count("lead_id").alias("n_leads"),
        F.count("customer_id").alias("n_customers"),
    )
    grouped_leads = memberships.select("lead_id", "group").dropna()
    return salted_lookup_join(grouped_leads, group_stats, ["group"], ["lead_id"]).drop(
        "group"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``high > low``) until each node points to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths halve at each step and the edge count never grows.
    """
    edges = as_scratch_table(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = as_scratch_table(step(edges), "edges")
    return edges


def _find_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(
        F.min(edges["low"]).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    joined = salted_lookup_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], ["high"], "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup_join(
        edges, _find_min_neighbours(edges, "high"), ["high"], ["low"]
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as a ``high`` endpoint has degree 1."""
    endpoints = stack_rows(
        {"node": F.col(name), "down": name == "high"} for name in ("high", "low")
    )
    nodes = edges.select(endpoints).groupBy("node")
    not_converged = (F.bool_or("down") & (F.count("*") > 1)).alias("unsettled")
    return nodes.agg(not_converged).filter("unsettled").isEmpty()
