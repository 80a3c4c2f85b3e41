"""Connected and strongly connected components for graphs of any size and diameter.

Edges have the string columns `src` and `dst`. Results map each `node` to a `root`, an arbitrary
representative of its component.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.plans import kernels
from ledgertide.plans.joins import skewed_join, union_by_name
from ledgertide.plans.staging import release, shared, stage, stage_with_metric

# Approximate maximum number of edges that one task holds in memory.
MAX_EDGES_PER_TASK = 500_000

_MIN_TRIMMED_FRACTION = 0.1
_ROOTS_SCHEMA = "node string, root string"


def _random_priority(node_col: str, seed: int) -> Column:
    """Return a deterministic pseudorandom priority, so no node ordering triggers the worst case."""
    return F.xxhash64(F.lit(str(seed)), node_col)


def _merge_roots(members: DataFrame, parent_roots: DataFrame) -> DataFrame:
    """Replace each node's root with that root's own root in `parent_roots`, if it has one."""
    return members.join(parent_roots.toDF("root", "final"), "root", "left").select(
        "node", F.coalesce("final", "root").alias("root")
    )


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute connected components, ignoring edge direction. Isolated nodes need a self-loop.

    Each task contracts the components within its partition. A node assigned different roots by
    different tasks links those roots, and these links form the next, smaller graph. Edges are
    partitioned by the endpoint with the larger priority value, so each level removes at least a
    quarter of the nodes on average, and usually nearly all. Later levels use only as many tasks
    as they can fill.
    """
    contract = partial(kernels.local_roots, max_edges=task_edges)
    levels, num_buckets = [], 2**62
    for level in count():
        priorities = {
            "src_draw": _random_priority("src", level),
            "dst_draw": _random_priority("dst", level),
        }
        # Sort on a total order so that a retried task splits its edges into the same chunks.
        partitioned_edges = (
            edges.select("src", "dst")
            .withColumns(priorities)
            .withColumn("share", F.pmod(F.greatest(*priorities), num_buckets))
            .hint("rebalance", "share")
            .sortWithinPartitions(F.greatest(*priorities), *priorities)
        )
        # A node has at most one root per task or chunk of `task_edges` edges, whatever its degree.
        roots, link_count = stage_with_metric(
            partitioned_edges.mapInArrow(contract, _ROOTS_SCHEMA)
            .groupBy("node")
            .agg(F.collect_set("root").alias("roots"))
            .withColumn("root", F.array_min("roots")),
            F.sum(F.size("roots") - 1),
        )
        levels.append(roots)
        if not link_count:
            break
        num_buckets = math.ceil(link_count / task_edges)
        links = roots.select(
            F.col("root").alias("src"), F.explode("roots").alias("dst")
        )
        edges = links.filter(F.col("src") != F.col("dst")).distinct()

    components = levels[-1].select("node", "root")
    if len(levels) > 1:
        for level_roots in reversed(levels[:-1]):
            # Force a sort-merge join: a level that is small on disk can be too large to broadcast.
            components = _merge_roots(
                level_roots.select("node", "root"), components.hint("merge")
            )
        components = stage(components)
        release(*levels)
    return components


def label_components(roots: DataFrame) -> DataFrame:
    """Replace `root` with `component`, the component's smallest node, and add its `size`."""
    component_stats = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skewed_join(roots, component_stats, "root").drop("root")


def filter_intra_group_edges(
    edges: DataFrame, groups: DataFrame, group_col: str
) -> DataFrame:
    """Keep edges whose endpoints have the same `group_col` in `groups`, and add that column."""
    sources = groups.select(F.col("node").alias("src"), group_col)
    targets = groups.select(F.col("node").alias("dst"), group_col)
    return edges.join(sources, "src").join(targets, ["dst", group_col])


def _propagate_min_priority(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its minimum-priority descendant and ancestor, as the `sides` struct.

    Each node counts as its own descendant and ancestor. It reads labels from its neighbours and
    from the node that its current label points to. This pointer jumping propagates a label along
    a long chain in far fewer iterations than the chain has edges.
    """
    adjacency = union_by_name(
        edges.select(F.lit(True).alias("ahead"), "src", "dst").toDF(
            "ahead", "asker", "node"
        ),
        edges.select(F.lit(False).alias("ahead"), "dst", "src").toDF(
            "ahead", "asker", "node"
        ),
    )
    initial_label = F.struct(
        _random_priority("node", seed).alias("draw"), "node"
    ).alias("lowest")
    nodes = adjacency.select(
        "ahead", F.explode(F.array("asker", "node")).alias("node")
    ).distinct()
    labels, change_count = stage_with_metric(
        nodes.select("ahead", "node", initial_label)
    )
    while change_count:
        shortcuts = labels.select("ahead", F.col("node").alias("asker"), "lowest.node")
        messages = union_by_name(adjacency, shortcuts).join(labels, ["ahead", "node"])
        previous_labels = labels
        labels, change_count = stage_with_metric(
            union_by_name(
                labels.withColumn("before", F.col("lowest")),
                messages.select("ahead", F.col("asker").alias("node"), "lowest"),
            )
            .groupBy("ahead", "node")
            .agg(F.min("lowest").alias("lowest"), F.min("before").alias("before")),
            F.count_if(F.col("lowest") != F.col("before")),
        )
        release(previous_labels)
    forward_label = F.max(F.when(F.col("ahead"), F.col("lowest.node"))).alias("ahead")
    backward_label = F.max(F.when(~F.col("ahead"), F.col("lowest.node"))).alias(
        "behind"
    )
    label_pairs = stage(
        labels.groupBy("node").agg(
            F.struct(forward_label, backward_label).alias("sides")
        )
    )
    release(labels)
    return label_pairs


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add each endpoint's out-degree (`exits`) and in-degree (`entries`) as `at_src`, `at_dst`."""
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("is_entry", "node")
    )
    out_degree = F.sum(1 - F.col("is_entry")).alias("exits")
    in_degree = F.sum("is_entry").alias("entries")
    degrees = shared(
        endpoints.groupBy("node").agg(F.struct(out_degree, in_degree).alias("degrees"))
    )
    with_src_degrees = edges.select("src", "dst").join(
        degrees.toDF("src", "at_src"), "src"
    )
    return with_src_degrees.join(degrees.toDF("dst", "at_dst"), "dst")


def _trim_dead_ends(edges: DataFrame) -> tuple[DataFrame, int]:
    """Iteratively remove the edges of source and sink nodes until a pass removes too few."""
    core, edge_count = stage_with_metric(edges.select("src", "dst"))
    while edge_count:
        previous_core, previous_count = core, edge_count
        inner_edges = _with_degrees(core).filter(
            "at_src.entries > 0 AND at_dst.exits > 0"
        )
        core, edge_count = stage_with_metric(inner_edges.select("src", "dst"))
        release(previous_core)
        if edge_count > previous_count * (1 - _MIN_TRIMMED_FRACTION):
            break
    return core, edge_count


def _find_linear_chains(edges: DataFrame) -> DataFrame:
    """Group nodes joined by edges whose `src` has out-degree 1 and whose `dst` has in-degree 1."""
    is_chain_edge = (F.col("at_src.exits") == 1) & (F.col("at_dst.entries") == 1)
    endpoints = _with_degrees(edges).withColumn(
        "node", F.explode(F.array("src", "dst"))
    )
    links = endpoints.select(
        "node", F.when(is_chain_edge, F.col("dst")).otherwise(F.col("node"))
    )
    return connected_components(links.toDF("src", "dst").distinct())


def strongly_connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Compute strongly connected components from distinct edges, omitting nodes on no cycle.

    Sources and sinks are trimmed, and each linear chain is contracted to one node, since a cycle
    includes either all of a chain or none of it. In the remaining graph, nodes whose forward and
    backward labels are the same minimum-priority node form a component. The other nodes are split
    into subgraphs by label pair, and all subgraphs are processed in a single recursive call.
    """
    core, edge_count = _trim_dead_ends(edges)
    if not edge_count:
        return core.toDF("node", "root")
    chains = _find_linear_chains(core)
    contracted_edges = stage(
        core.join(chains.toDF("src", "from_chain"), "src")
        .join(chains.toDF("dst", "to_chain"), "dst")
        .select(F.col("from_chain").alias("src"), F.col("to_chain").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    label_pairs = _propagate_min_priority(contracted_edges, depth)
    is_resolved = F.col("sides.ahead") == F.col("sides.behind")
    subgraph_edges = filter_intra_group_edges(
        contracted_edges, label_pairs.filter(~is_resolved), "sides"
    )
    subgraph_roots = strongly_connected_components(subgraph_edges, depth + 1)
    members = _merge_roots(
        chains,
        label_pairs.filter(is_resolved)
        .select("node", "sides.ahead")
        .union(subgraph_roots),
    )

    # Exclude acyclic chains, which have one fewer edge than nodes.
    cyclic_roots = (
        union_by_name(members, filter_intra_group_edges(core, members, "root"))
        .groupBy("root")
        .agg((F.count("src") >= F.count("node")).alias("is_cyclic"))
        .filter("is_cyclic")
    )
    components = stage(
        skewed_join(members, cyclic_roots, "root", "left_semi").select("node", "root")
    )
    release(core, chains, contracted_edges, label_pairs, subgraph_roots)
    return components
