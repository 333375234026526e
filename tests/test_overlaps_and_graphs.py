"""Test interval and graph operators against brute-force reference implementations."""

import random

import pytest

from fleetmetrics.operators.graphs import connected_components, shortest_paths
from fleetmetrics.operators.intervals import count_overlaps, with_overlap_group
from tests.support import assert_rows_equal, ts_at, make_df, collect_records

INTERVAL_SCHEMA = "key int, id bigint, opened timestamp, closed timestamp"


def generate_random_intervals():
    rng = random.Random(0)
    for interval_id in range(300):
        start = rng.randrange(0, 20_000, 50)
        end = start + rng.choices([0, 50, 200, 9000], weights=[10, 10, 10, 1])[0]
        key = rng.choice([0, 0, 1, interval_id % 40])
        yield {
            "key": key,
            "id": interval_id,
            "opened": ts_at(start),
            "closed": ts_at(end),
        }


INTERVALS = list(generate_random_intervals())
EXPECTED_OVERLAPS = [
    (left["id"], right["id"])
    for left in INTERVALS
    for right in INTERVALS
    if left is not right
    and left["key"] == right["key"]
    and max(left["opened"], right["opened"]) <= min(left["closed"], right["closed"])
]


def compute_shortest_distances(source, edges):
    distances, frontier = {}, {source}
    while frontier:
        distances.update(
            dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        )
        frontier = {
            target for start, target in edges if start in frontier
        } - distances.keys()
    return distances


def find_connected_components(nodes, edges):
    components = set()
    undirected_edges = edges + [edge[::-1] for edge in edges]
    for node in nodes:
        if not any(node in component for component in components):
            components.add(
                frozenset(compute_shortest_distances(node, undirected_edges))
            )
    return components


def collect_groups(df, member_col, group_col):
    groups = {}
    for row in collect_records(df):
        groups.setdefault(row[group_col], set()).add(row[member_col])
    return set(map(frozenset, groups.values()))


def create_edges_df(spark, edges):
    rows = [{"source": source, "target": target} for source, target in edges]
    return make_df(spark, "source bigint, target bigint", rows)


@pytest.fixture(scope="module")
def edges():
    """Return an edge list with a long chain, a star, a cycle, a self-loop and random edges."""
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(40)]
    star = [(100, node) for node in range(101, 130)]
    random_edges = [
        (rng.randrange(200, 240), rng.randrange(200, 240)) for _ in range(40)
    ]
    return [
        *chain,
        *star,
        *random_edges,
        (300, 301),
        (301, 300),
        (300, 301),
        (400, 400),
    ]


def test_count_overlaps(spark):
    overlaps_by_id = {}
    for left_id, right_id in EXPECTED_OVERLAPS:
        overlaps_by_id.setdefault(left_id, []).append(right_id)
    expected = [
        (left_id, len(right_ids), min(right_ids))
        for left_id, right_ids in overlaps_by_id.items()
    ]
    result_df = count_overlaps(
        make_df(spark, INTERVAL_SCHEMA, INTERVALS), ["key"], "id", "opened", "closed"
    )
    assert_rows_equal(result_df, "id overlaps least_overlapping", expected)


def test_overlap_groups_match_connected_components(spark):
    result_df = with_overlap_group(
        make_df(spark, INTERVAL_SCHEMA, INTERVALS), ["key"], "id", "opened", "closed"
    )
    assert collect_groups(result_df, "id", "leader") == find_connected_components(
        range(len(INTERVALS)), EXPECTED_OVERLAPS
    )


def test_connected_components(spark, edges):
    connected_nodes = [source for source, target in edges if source != target]
    result_df = connected_components(create_edges_df(spark, edges))
    assert collect_groups(result_df, "node", "component") == find_connected_components(
        connected_nodes, edges
    )


def test_shortest_paths(spark, edges):
    expected = [
        (source, target, hops)
        for source in {source for source, _ in edges}
        for target, hops in compute_shortest_distances(source, edges).items()
        if hops
    ]
    assert_rows_equal(
        shortest_paths(create_edges_df(spark, edges)), "source target hops", expected
    )


def test_graphs_without_edges(spark):
    assert connected_components(create_edges_df(spark, [])).isEmpty()
    assert shortest_paths(create_edges_df(spark, [])).isEmpty()
