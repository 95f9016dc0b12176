"""Test the graph algorithms against single-machine reference implementations."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.plans.graphs import connected_components, pagerank, shortest_hops
from fleetpulse.queries import sql_parts, troubleshooting, users
from tests.comparison import assert_same_rows, rows, run_sql


def create_edges_df(spark, edges, columns=("src", "dst")):
    return spark.createDataFrame(pa.table(list(zip(*edges)), names=list(columns)))


def reference_components(edges):
    """Return the connected components as sets of nodes."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(members) for members in component_by_node.values()}


def reference_pagerank(weights):
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for edge in weights for node in edge})
    if not nodes:
        return {}
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks.tolist()))


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(600)] + [
        (1000, node) for node in range(1001, 1300)
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    components = defaultdict(set)
    for node, label in rows(
        connected_components(create_edges_df(spark, [*edges, *edges, (-1, -1)]))
    ):
        components[label].add(node)
    assert set(map(frozenset, components.values())) == reference_components(edges)


def test_shortest_hops_returns_min_distance_and_excludes_source_in_cycle(spark):
    edges_df = create_edges_df(spark, ["ab", "bc", "cd", "ac", "da", "xa"])
    reachable_df = shortest_hops(
        edges_df, create_edges_df(spark, ["a", "z"], ["source"])
    )
    assert sorted(rows(reachable_df)) == [("a", "b", 1), ("a", "c", 1), ("a", "d", 2)]


def test_shortest_hops_finds_all_pairs_through_hub_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    hub = 0
    sources = range(1, 41)
    targets = range(41, 81)
    edges_df = create_edges_df(
        session,
        [
            *((node, hub) for node in [*sources, *targets]),
            *((hub, target) for target in targets),
        ],
    )
    reachable_df = shortest_hops(
        edges_df, create_edges_df(session, zip(sources), ["source"])
    )
    expected_hops = {hub: 1} | dict.fromkeys(targets, 2)
    assert sorted(rows(reachable_df)) == [
        (source, *node_hops)
        for source in sources
        for node_hops in expected_hops.items()
    ]


def test_pagerank_meets_tolerance_with_dangling_nodes_and_closed_cycle(spark):
    rng = random.Random(5)
    weights = {
        tuple(rng.sample(range(25), 2)): rng.randint(1, 9) for _ in range(50)
    } | {(30, 31): 1, (31, 30): 2}
    edges_df = create_edges_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        ["src", "dst", "weight"],
    )
    ranks = dict(rows(pagerank(edges_df, tolerance=1e-3)))
    assert sum(ranks.values()) == pytest.approx(1)
    assert (
        sum(
            abs(ranks[node] - rank)
            for node, rank in reference_pagerank(weights).items()
        )
        < 2e-3
    )


def test_root_causes_are_ranked_by_converged_pagerank(spark, data_dir):
    errors = rows(
        run_sql(
            data_dir,
            "SELECT component, message FROM log_entries WHERE log_level = 'ERROR'",
        )
    )
    upstream_matches = (
        (caller, re.search("upstream=([^ ]+)", message)) for caller, message in errors
    )
    calls = Counter(
        (caller, match[1])
        for caller, match in upstream_matches
        if match and match[1] != caller
    )
    outgoing, incoming = (
        Counter(call[index] for call in calls.elements()) for index in (0, 1)
    )
    expected = [
        (name, outgoing[name], incoming[name], rank)
        for name, rank in reference_pagerank(calls).items()
    ]
    assert_same_rows(
        rows(troubleshooting.root_cause_ranking(spark, data_dir)), expected
    )


def test_attack_clusters_group_accounts_connected_by_shared_ips(spark, data_dir):
    sql = f"SELECT user_id, message FROM log_entries WHERE user_id IS NOT NULL AND {sql_parts.IS_AUTH_FAILURE}"
    ip_matches = (
        (user, re.search("ip=([0-9.]+)", message))
        for user, message in rows(run_sql(data_dir, sql))
    )
    failures = [(user, match[1]) for user, match in ip_matches if match]
    expected = []
    for cluster in reference_components(failures):
        accounts = [node for node in cluster if isinstance(node, int)]
        counts = (
            len(accounts),
            len(cluster) - len(accounts),
            sum(user in cluster for user, _ in failures),
        )
        expected += [(user, min(accounts), *counts) for user in accounts]
    assert_same_rows(rows(users.auth_attack_clusters(spark, data_dir)), expected)
