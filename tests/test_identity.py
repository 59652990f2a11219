"""The tax IDs in this file are synthetic test data."""

import random
import re

from leadrank.operators.identity import identity_groups
from leadrank.plans.calling.queries import customer_identity_groups
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, table


def flood_fill(snapshots, customers):
    """Yield each lead's identity group (connected component) using breadth-first search."""
    edges = [(("lead", row[0]), ("customer", row[1])) for row in snapshots]
    customer_nodes = {("customer", row[0]) for row in customers}
    edges = [edge for edge in edges if edge[1] in customer_nodes]
    for customer_id, tax_id, *_ in customers:
        digits = re.sub("[^0-9]", "", tax_id or "")
        if digits.strip("0"):
            edges.append((("customer", customer_id), ("tax id", digits)))
    adjacency = {}
    for src, dst in edges:
        adjacency.setdefault(src, set()).add(dst)
        adjacency.setdefault(dst, set()).add(src)
    for lead_id in {row[0] for row in snapshots}:
        component, frontier = set(), {("lead", lead_id)}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency.get(node, ())
            } - component
        lead_ids = [node_id for node_type, node_id in component if node_type == "lead"]
        yield lead_id, min(lead_ids), len(lead_ids), len(component & customer_nodes)


def test_identity_groups_match_flood_fill(spark, awkward_dir):
    tables = generate_edge_case_tables()
    expected = flood_fill(tables["dim_leads"], tables["dim_customers"])
    assert_same_rows(customer_identity_groups(spark, awkward_dir), expected)


def test_long_chain_and_star_graph_each_form_one_group(spread_out):
    chain = random.Random(1).sample(range(1, 2000), 1500)
    snapshots = [
        (f"chain {n}", customer_id)
        for n in range(1499)
        for customer_id in chain[n : n + 2]
    ]
    snapshots += [
        (f"spoke {n}", customer_id)
        for n in range(2000, 2800)
        for customer_id in (n, 2500)
    ]
    customers = [(customer_id, f"{customer_id:04d}") for customer_id in range(1, 2800)]
    groups = identity_groups(
        table(spread_out, "dim_leads", snapshots),
        table(spread_out, "dim_customers", customers),
    ).collect()
    assert_same_rows(groups, flood_fill(snapshots, customers))
    assert {row.group_id for row in groups} == {"chain 0", "spoke 2000"}


def test_empty_input_returns_no_groups(spark, empty_dir):
    assert customer_identity_groups(spark, empty_dir).count() == 0
