"""Chain root and connected component tests against Python reference implementations."""

import random

import pytest

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_sorted_tuples
from ticketmill.operators.graphs import find_chain_roots, connected_components
from ticketmill.schemas import TEXT, schema

# Block sizes range from one edge per task, where joins do all the work, to all edges in one task.
pytestmark = pytest.mark.parametrize("edges_per_block", [1, 40, 10_000])


def make_graph_edges() -> dict[str, str]:
    """Build a long path, a star, cycles of several lengths (one with a tail) and a random subgraph."""
    rng = random.Random(5)
    return {
        **{f"path{n}": f"path{n + 1}" for n in range(300)},
        **{f"ray{n}": "hub" for n in range(400)},
        **{
            f"loop{k}-{n}": f"loop{k}-{(n + 1) % k}"
            for k in (1, 2, 3, 8)
            for n in range(k)
        },
        "tail": "loop3-0",
        **{f"any{n}": f"any{rng.randrange(220)}" for n in range(200)},
    }


def test_find_chain_roots_returns_root_or_null_for_cycles(spark, edges_per_block):
    parents = make_graph_edges()
    expected = []
    for node, parent in parents.items():
        root, hops = parent, 1
        while root in parents and hops <= len(parents):
            root, hops = parents[root], hops + 1
        expected.append(
            (node, parent, *((None, None) if root in parents else (root, hops)))
        )

    rows = [{"node": node, "parent": parent} for node, parent in parents.items()]
    edges_df = make_dataframe(spark, rows, schema(node=TEXT, parent=TEXT))
    assert_same_rows(
        collect_sorted_tuples(find_chain_roots(edges_df, edges_per_block)), expected
    )


def test_connected_components_match_python_reference(spark, edges_per_block):
    edges = list(make_graph_edges().items())
    edges += [(b, a) for a, b in edges[::3]]
    expected: dict[str, frozenset] = {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected |= dict.fromkeys(merged, merged)

    edges_df = make_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], schema(a=TEXT, b=TEXT)
    )
    actual: dict[str, list] = {}
    for node, component in collect_sorted_tuples(
        connected_components(edges_df, edges_per_block), "node", "component"
    ):
        actual.setdefault(component, []).append(node)
    assert sorted(actual.values()) == sorted(map(sorted, set(expected.values())))
