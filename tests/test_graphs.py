import random
from collections import defaultdict

import numpy as np
import pytest

from clickrank.operators import graphs
from clickrank.plans import sql_parts as sql
from clickrank.plans.journeys import page_importance
from tests.support import connect_duckdb, collect_sorted


def exact_page_rank(nodes, edges):
    """Compute exact PageRank scores by solving the linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_page_importance_matches_exact_page_rank_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    ordered_requests_sql = f"SELECT ip, epoch_us(ts), url FROM {sql.REQUESTS} WHERE ip IS NOT NULL ORDER BY ALL"
    requests = connect_duckdb(data_dir).sql(ordered_requests_sql).fetchall()
    transitions = [
        (url, next_url, 1)
        for (ip, ts_us, url), (next_ip, next_ts_us, next_url) in zip(
            requests, requests[1:]
        )
        if ip == next_ip and url != next_url and next_ts_us - ts_us <= 1800e6
    ]
    scores = dict(collect_sorted(page_importance(spark, data_dir)))
    assert scores == pytest.approx(
        exact_page_rank(sorted({url for _, _, url in requests}), transitions), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_page_rank_handles_sharded_hub_cycles_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 7)
    cycles = [(1, 2, 1), (2, 1, 1), (3, 4, 1), (4, 5, 1), (5, 3, 1)]
    edges = (
        cycles
        + [(0, page, page) for page in range(1, 40)]
        + [(page, 0, 1) for page in range(20, 50)]
    )
    nodes = spark.range(55).toDF("node")
    scores = graphs.page_rank(
        nodes, spark.createDataFrame(edges, ["source", "target", "weight"])
    )
    assert dict(collect_sorted(scores)) == pytest.approx(
        exact_page_rank(range(55), edges), rel=1e-3
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(2).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    pairs = [(2000, 2001), (2001, 2000), (2002, 2003), (5000, 5000)]
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, *pairs], ["source", "target"]
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(graphs.connected_components(edges)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
        [2002, 2003],
    ]
