"""Test that connected components match a Python reference and skip unnecessary iterations."""

import random

from starsift.operators import components
from tests.support import make_df, values


def compute_roots(spark, num_nodes: int, edges) -> list[int]:
    edges_df = make_df(spark, "a long, b long", [{"a": a, "b": b} for a, b in edges])
    components_df = components.with_component(
        spark.range(num_nodes), "id", edges_df, "root"
    )
    return values(components_df.orderBy("id"), "root")


def test_random_graph_with_self_loops_and_duplicate_edges(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] * 2 + [(7, 7)]
    expected = list(range(120))
    for a, b in edges:
        min_root, max_root = sorted((expected[a], expected[b]))
        expected = [min_root if root == max_root else root for root in expected]
    assert compute_roots(spark, 120, edges) == expected


def test_star_graph_is_rerooted_at_smallest_node(spark):
    assert compute_roots(spark, 4, [(3, 1), (3, 2)]) == [0, 1, 1, 1]


def test_skips_iteration_when_edges_already_point_to_smallest_node(spark, monkeypatch):
    monkeypatch.delattr(components, "_large_star")
    assert compute_roots(spark, 6, [(0, 1), (2, 0), (5, 3)]) == [0, 0, 0, 3, 4, 3]
