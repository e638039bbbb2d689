"""Graph algorithms implemented as iterative joins.

Node DataFrames have a ``node`` column; edge DataFrames have ``source`` and ``target``. Each pass is materialized to
the shared scratch directory, which truncates lineage and limits recomputation after an executor loss to one pass.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.storage.scratch import materialize, materialize_with_metrics

_PAGERANK_STEPS_PER_PASS = 5


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Find the shortest path from ``start_nodes`` to every reachable node using breadth-first search.

    ``hops`` is the distance and ``via`` is the smallest predecessor on a shortest path.
    """
    frontier, metrics = materialize_with_metrics(
        start_nodes.selectExpr("node", "0 AS hops", "IF(false, node, NULL) AS via"),
        nodes="count(*)",
    )
    visited = frontier
    for hops in itertools.count(1):
        if not metrics["nodes"]:
            return visited
        new_nodes = (
            edges.join(frontier.selectExpr("node AS source"), "source")
            .groupBy(*aliased_columns(node="target"))
            .agg(*aliased_columns(hops=str(hops), via="min(source)"))
            .join(visited, "node", "left_anti")
        )
        visited, metrics = materialize_with_metrics(
            visited.unionByName(new_nodes), nodes=f"count_if(hops = {hops})"
        )
        frontier = visited.filter(f"hops = {hops}")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute each node's weighted PageRank ``score``. Edges must have a ``weight`` column.

    Scores are proportional to the solution of ``visits = 1 + damping * inflow(visits)``, which needs no global sum
    within a step, so several steps run as one job. Rescaling between passes balances the rank mass entering and
    leaving the graph. Iteration stops once the L1 error of the scores is guaranteed to be within ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(
        *aliased_columns(out_weight="sum(weight)")
    )
    edge_transitions = edges.join(out_weights, "source").selectExpr(
        "source AS node",
        "target",
        f"{damping}D * weight / out_weight AS chance",
        "0D AS entering",
    )
    # Add a self-loop per node to supply the constant teleport term of 1 at each step.
    transitions = materialize(
        edge_transitions.union(nodes.selectExpr("node", "node", "0D", "1D")).hint(
            "rebalance"
        )
    )
    state = transitions.groupBy("node").agg(
        *aliased_columns(visits="1D", leaving="1 - sum(chance)")
    )
    contraction = damping**_PAGERANK_STEPS_PER_PASS
    while True:
        ranks = state
        for _ in range(_PAGERANK_STEPS_PER_PASS):
            contributions = ranks.join(transitions, "node").groupBy(
                *aliased_columns(node="target")
            )
            ranks = contributions.agg(
                *aliased_columns(visits="sum(visits * chance + entering)")
            )
        state, metrics = materialize_with_metrics(
            ranks.join(state.selectExpr("node", "leaving", "visits AS before"), "node"),
            nodes="count(*)",
            visits="coalesce(sum(visits), 1D)",
            leaving="sum(visits * leaving)",
            change="coalesce(sum(abs(visits - before)), 0D)",
        )
        if (
            2 * metrics["change"] * contraction / (1 - contraction)
            <= tolerance * metrics["visits"]
        ):
            return state.selectExpr("node", f"visits / {metrics['visits']}D AS score")
        state = with_sql_columns(
            state, visits=f"visits * {metrics['nodes'] / metrics['leaving']}D"
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, identified by one member node. Edges are treated as undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest hash
    among itself and its neighbours. This takes a logarithmic number of passes even on long chains, and the edges of
    high-degree nodes are partially aggregated before the shuffle.
    """
    mappings = []
    for seed in itertools.count():
        undirected = edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, peer)"
        ).filter("node != peer")
        adjacency, metrics = materialize_with_metrics(
            undirected.distinct(), links="count(*)"
        )
        if not metrics["links"]:
            break
        min_hash = f"least(struct(xxhash64(node, {seed}), node AS id), struct(xxhash64(peer, {seed}), peer AS id))"
        mapping = adjacency.groupBy("node").agg(
            *aliased_columns(merged=f"min({min_hash}).id")
        )
        mappings.append(mapping)
        source_mapped = (
            adjacency.join(mapping, "node")
            .selectExpr("merged AS source", "peer AS node")
            .distinct()
        )
        edges = source_mapped.join(mapping, "node").selectExpr(
            "source", "merged AS target"
        )

    def apply_mapping(labels: DataFrame, mapping: DataFrame) -> DataFrame:
        joined = labels.join(
            mapping.selectExpr("node AS component", "merged"), "component", "left"
        )
        return joined.selectExpr("node", "coalesce(merged, component) AS component")

    return reduce(
        apply_mapping, mappings, nodes.selectExpr("node", "node AS component")
    )
