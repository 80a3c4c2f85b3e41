"""Test graph components against brute-force reachability, with components that span multiple tasks."""

import random
from collections import defaultdict
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgertide.plans import components, kernels, staging
from tests.builders import values


def make_edge_table(edges) -> pa.Table:
    rows = [{"src": f"{src:04}", "dst": f"{dst:04}"} for src, dst in edges]
    return pa.Table.from_pylist(
        rows, pa.schema({"src": pa.string(), "dst": pa.string()})
    )


def group_by_root(node_roots) -> set[frozenset]:
    members = defaultdict(list)
    for node, root in node_roots:
        members[root].append(int(node))
    assert len(node_roots) == len({node for node, _ in node_roots})
    return set(map(frozenset, members.values()))


def reference_strong_components(edges) -> set[frozenset]:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        reachable[start], frontier = set(), {start}
        while frontier:
            reachable[start] |= frontier
            frontier = {dst for src in frontier for dst in successors[src]} - reachable[
                start
            ]
    return {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }


def make_cycle_edges(first_node: int, length: int) -> list[tuple]:
    return [
        (first_node + step, first_node + (step + 1) % length) for step in range(length)
    ]


def test_connected_components_of_path_star_random_edges_and_self_loop(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
        }
    )
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (500, leaf) for leaf in range(501, 700)
    ]
    edges += [(rng.randrange(800, 950), rng.randrange(800, 950)) for _ in range(80)]
    edges += [(999, 999)]
    roots_df = components.connected_components(
        spark.createDataFrame(make_edge_table(edges)), task_edges=20
    )
    expected = reference_strong_components(edges + [edge[::-1] for edge in edges])
    actual = values(components.label_components(roots_df), "node", "component", "size")
    assert sorted(actual) == sorted(
        (f"{node:04}", f"{min(component):04}", len(component))
        for component in expected
        for node in component
    )


def test_contraction_levels_are_merged_without_broadcast_joins(
    spark, configure, written_plans
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
        }
    )
    edges_df = spark.createDataFrame(make_edge_table(make_cycle_edges(0, 40)))
    roots_df = components.connected_components(edges_df, task_edges=20)
    assert group_by_root(values(roots_df, "node", "root")) == {frozenset(range(40))}
    assert any("Join" in plan for plan in written_plans)
    assert not any("BroadcastExchange" in plan for plan in written_plans)


def assert_strong_components_match(spark, edges) -> None:
    roots_df = components.strongly_connected_components(
        spark.createDataFrame(make_edge_table(set(edges)))
    )
    actual = {
        component for component in group_by_root(values(roots_df)) if len(component) > 1
    }
    assert actual == {
        component
        for component in reference_strong_components(edges)
        if len(component) > 1
    }


def test_strong_components_of_linked_cycles_and_random_subgraph(spark):
    rng = random.Random(5)
    edges = (
        make_cycle_edges(0, 40)
        + make_cycle_edges(100, 3)
        + make_cycle_edges(200, 2)
        + [(5, 100), (101, 200), (201, 300), (99, 7)]
    )
    edges += [(rng.randrange(300, 330), rng.randrange(300, 330)) for _ in range(45)]
    connecting_path = [(9, 400), *make_cycle_edges(400, 30)[:-1], (429, 102)]
    assert_strong_components_match(spark, edges + connecting_path)


def test_strong_components_of_many_disjoint_random_graphs(spark):
    rng = random.Random(6)
    edges = [
        (first_node + rng.randrange(15), first_node + rng.randrange(15))
        for first_node in range(0, 3000, 15)
        for _ in range(rng.randrange(40))
    ]
    assert_strong_components_match(spark, edges)


def test_long_cycle_converges_in_few_passes(spark):
    edges_df = spark.range(20_000).selectExpr(
        "string(id) AS src", "string((id + 1) % 20000) AS dst"
    )
    with patch.object(
        staging, "scratch_folder", wraps=staging.scratch_folder
    ) as scratch_folder_spy:
        roots_df = components.strongly_connected_components(edges_df)
    assert values(roots_df.groupBy("root").count(), "count") == [20_000]
    assert scratch_folder_spy.call_count <= 12


def test_empty_graph_has_no_components(spark):
    empty_df = spark.createDataFrame(make_edge_table([]))
    assert components.connected_components(empty_df).isEmpty()
    assert components.strongly_connected_components(empty_df).isEmpty()


small_graphs = st.lists(
    st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=1, max_size=40
)


@settings(deadline=None, database=None)
@given(small_graphs, st.permutations(range(15)))
def test_local_roots_contracts_each_component_to_its_lowest_ranked_node(edges, ranks):
    table = make_edge_table(edges)
    for endpoint, column_name in enumerate(["src_draw", "dst_draw"]):
        table = table.append_column(
            column_name, pa.array([ranks[edge[endpoint]] for edge in edges])
        )
    (roots,) = kernels.local_roots(table.to_batches(7), max_edges=100)
    assert {int(row["node"]): int(row["root"]) for row in roots.to_pylist()} == {
        node: min(component, key=ranks.__getitem__)
        for component in reference_strong_components(
            edges + [edge[::-1] for edge in edges]
        )
        for node in component
    }
