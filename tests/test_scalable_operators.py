"""Tests comparing operators that split skewed keys with plain Python reference implementations."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from signalyard.operators import graphs, ordered
from signalyard.operators.intervals import join_overlapping_intervals
from signalyard.operators.percentiles import histogram, summarise_histogram
from signalyard.plans import tracing
from signalyard.storage.scratch import materialize
from tests.builders import make_df
from tests.comparing import assert_same_rows, nearest_rank, run_named_query


def test_blockwise_prefix_scans_match_sequential_scan_per_key(spark):
    rng = random.Random(1)
    positions = rng.sample(range(-300, 900), 400)
    rows = sorted(
        (rng.choice("aaab"), position, rng.choice([None, *range(-9, 9)]))
        for position in positions
    )
    rows.append(("lone", 0, None))
    df = make_df(
        spark, "key STRING, place LONG, value LONG", rng.sample(rows, len(rows))
    )
    scan_args = (["key"], ["place"], "place DIV 7")
    df = ordered.with_prefix_sum(df, *scan_args, "value", "total")
    df = ordered.with_prefix_max(materialize(df), *scan_args, "value", "peak")
    df = ordered.with_previous(materialize(df), *scan_args, ["value"])

    expected = []
    for key, position, value in rows:
        preceding_values = [v for k, p, v in rows if k == key and p < position]
        non_null_values = [v for v in preceding_values if v is not None]
        previous = {"value": preceding_values[-1]} if preceding_values else None
        aggregates = {
            "total": sum(non_null_values),
            "peak": max(non_null_values, default=None),
            "previous": previous,
        }
        expected.append({"key": key, "place": position, "value": value} | aggregates)
    assert_same_rows(df, expected)


@pytest.mark.parametrize("interpolate", [False, True])
@pytest.mark.parametrize("gather_limit", [0, 25, 10_000])
def test_percentiles_are_exact_for_collected_and_bucketed_groups(
    spark, interpolate, gather_limit
):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1, 1]) * rng.lognormvariate(0, 4) for _ in range(900)],
        "narrow": [1000 + rng.random() / 100 for _ in range(200)],
        "mostly zero": [0.0] * 95 + [None] * 9 + [1.0, 2.0, 3.0, 4.0, 5.0],
        "twenty": [float(n) for n in range(20)],
        "single": [7.0],
        "no samples": [None],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    split_dfs = (
        make_df(spark, "key STRING, sample DOUBLE", rows[start::2]) for start in (0, 1)
    )
    first_histogram_df, second_histogram_df = (
        histogram(df, ["key"], "sample", seen="count(*)") for df in split_dfs
    )
    percentiles = {"p50": 50, "p95": 95, "p99": 99, "p100": 100}

    expected = []
    for key, values in groups.items():
        samples = sorted(value for value in values if value is not None)
        percentile_fn = np.percentile if interpolate else nearest_rank
        percentile_values = {
            name: float(percentile_fn(samples, percent)) if samples else None
            for name, percent in percentiles.items()
        }
        mean = float(np.mean(samples)) if samples else None
        expected.append(
            {
                "key": key,
                "sample_count": len(samples),
                "mean": mean,
                **percentile_values,
                "seen": len(values),
            }
        )
    histogram_df = materialize(first_histogram_df.union(second_histogram_df))
    assert_same_rows(
        summarise_histogram(
            histogram_df, ["key"], percentiles, interpolate, gather_limit
        ),
        expected,
    )


def test_overlapping_intervals_of_any_length_join_exactly_once(spark):
    rng = random.Random(3)

    def generate_intervals():
        for interval_id in range(120):
            start = rng.randrange(-40, 40) * 450_000
            yield rng.choice("ab"), interval_id, start, start + rng.choice(
                [0, 450_000, -900_000, 10**8, 10**14]
            )

    left_rows = list(generate_intervals())
    right_rows = list(generate_intervals())
    joined_df = join_overlapping_intervals(
        make_df(spark, "key STRING, left_no INT, a LONG, b LONG", left_rows),
        ("a", "b"),
        make_df(spark, "key STRING, right_no INT, c LONG, d LONG", right_rows),
        ("c", "d"),
        "key",
    )
    assert sorted(joined_df.select("left_no", "right_no").collect()) == [
        (left_id, right_id)
        for (left_key, left_id, *left_bounds), (
            right_key,
            right_id,
            *right_bounds,
        ) in itertools.product(left_rows, right_rows)
        if left_key == right_key
        and min(left_bounds) <= max(right_bounds)
        and min(right_bounds) <= max(left_bounds)
    ]


def test_shortest_paths_handles_cycles(spark):
    edges_df = make_df(
        spark,
        "source STRING, target STRING",
        map(tuple, ["ab", "ac", "cd", "bd", "da", "de", "xe"]),
    )
    paths_df = graphs.shortest_paths(edges_df, make_df(spark, "node STRING", [("a",)]))
    assert sorted(paths_df.collect()) == [
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 1, "a"),
        ("d", 2, "b"),
        ("e", 3, "d"),
    ]


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    edges = (
        [(n, n + 1) for n in range(199)]
        + [(300, n) for n in range(300, 350)]
        + [(400, 400)]
    )
    nodes = [(n,) for n in (*range(200), *range(300, 350), 400, 401)]
    edges_df = make_df(spark, "source INT, target INT", edges)
    components_df = graphs.connected_components(
        make_df(spark, "node INT", nodes), edges_df
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(components_df.collect()):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(200)),
        list(range(300, 350)),
        [400],
        [401],
    ]


def solve_stationary_distribution(nodes, edges):
    """Compute the PageRank stationary distribution by solving the linear system directly."""
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, probabilities))


def test_pagerank_converges_with_dangling_nodes_cycles_and_isolated_nodes(spark):
    nodes = list("abcdef")
    edges = [("a", "b", 1), ("b", "a", 1), ("b", "d", 2), ("c", "a", 3), ("e", "d", 1)]
    ranks_df = graphs.pagerank(
        make_df(spark, "node STRING", map(tuple, nodes)),
        make_df(spark, "source STRING, target STRING, weight LONG", edges),
        damping=0.85,
        tolerance=1e-9,
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        solve_stationary_distribution(nodes, edges), abs=1e-9
    )


def test_root_cause_rank_matches_reference_on_sample_tables(spark, tables):
    origin_rows = run_named_query("error_origins", tables)
    edges = [
        (row["affected_service"], row["origin_service"], row["trace_count"])
        for row in origin_rows
    ]
    nodes = sorted({affected for affected, _, _ in edges})
    ranked_rows = tracing.root_cause_rank(spark, tables).collect()
    expected = solve_stationary_distribution(
        nodes, [edge for edge in edges if edge[0] != edge[1]]
    )
    assert {row.service_name: row.score for row in ranked_rows} == pytest.approx(
        expected, abs=1e-9
    )
    trace_counts_by_origin = {
        origin: count for affected, origin, count in edges if affected == origin
    }
    assert all(
        row.traces_originated == trace_counts_by_origin.get(row.service_name, 0)
        for row in ranked_rows
    )
