"""Graph algorithms implemented as iterative joins. Node IDs are strings, bytes or numbers.

Each task first solves its local subgraph, then joins combine the results across partitions. The
worst-case iteration count is logarithmic in the longest path, and each iteration processes only
the unresolved part of the graph. Its output is checkpointed to shared storage until the next has
read it, which truncates lineage and tolerates executor loss. Nodes may have any degree: edges are
partitioned by both endpoints, adjacency lists are never collected and skewed joins are salted.
"""

import functools
import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from ticketmill.operators import subgraphs
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import join_salted
from ticketmill.session import (
    ScratchDirectory,
    estimate_size_in_bytes,
    materialize,
    scratch_space,
)

cloudpickle.register_pickle_by_value(subgraphs)

# Number of edges a task holds in memory at once.
EDGES_PER_BLOCK = 1_000_000
_STORED_BYTES_PER_TASK = 16 * 2**20


def find_chain_roots(
    links: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Follow ``node`` to ``parent`` links to find each node's ``root`` and distance in ``hops``.

    Each node has at most one parent. ``root`` and ``hops`` are null if the chain enters a cycle.

    Each iteration doubles the distance covered (pointer jumping). In an acyclic chain, the pending
    node nearest the root always resolves, so if an iteration resolves no nodes, all remaining
    chains lead to cycles.
    """
    spark = links.sparkSession
    node_type = links.schema["node"].dataType.simpleString()
    with scratch_space(spark) as scratch:
        links = scratch.save(links.select("node", "parent"))
        local_roots = _range_partition_edges(
            links, spark.sparkContext.defaultParallelism
        ).mapInArrow(
            functools.partial(subgraphs.follow_links, limit=edges_per_block),
            f"node {node_type}, parent {node_type}, root {node_type}, hops long",
        )
        pending = scratch.save(local_roots.withColumn("settled", lit(False)))
        resolved: list[DataFrame] = []
        while True:
            state = scratch.save(_jump_pointers(pending, union_all(pending, *resolved)))
            any_resolved, all_resolved = state.agg(
                F.max("settled"), F.min("settled")
            ).first()
            if all_resolved or not any_resolved:
                break
            scratch.release(pending)
            resolved.append(scratch.save(state.filter("settled")))
            pending = scratch.save(state.filter("NOT settled"))
            scratch.release(state)
        result_cols = [
            when(col("settled"), col(name)).alias(name) for name in ("root", "hops")
        ]
        return materialize(
            union_all(state, *resolved).select("node", "parent", *result_cols)
        )


def connected_components(
    edges: DataFrame,
    edges_per_block: int = EDGES_PER_BLOCK,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    A component is identified by one of its nodes. Each task runs union-find on its own edges, and
    randomised contraction (Bögeholz, Brand and Todor, 2020) merges the sets across tasks: each
    node merges into the lowest-hashing node it is known to be connected to, and this repeats on
    the contracted graph until no edges remain. The mappings are then composed in reverse order,
    starting with the last and smallest.

    Intermediate data is released. Only the result is retained, in ``scratch`` if provided.
    """
    scratch = scratch or ScratchDirectory(edges.sparkSession)
    iterations: list[DataFrame] = []
    edges = scratch.save(_normalise_edges(edges))
    while not iterations or not edges.isEmpty():
        star_edges = scratch.save(
            _build_star_edges(edges, len(iterations), edges_per_block)
        )
        iterations.append(star_edges)
        scratch.release(edges)
        leader_edges = star_edges.selectExpr("leader AS a", "component AS b").distinct()
        edges = scratch.save(_normalise_edges(_relabel(leader_edges, "a", star_edges)))
    scratch.release(edges)
    components = iterations.pop()
    for star_edges in reversed(iterations):
        mapping = star_edges.filter("is_lowest").select("node", "component")
        composed = _relabel(mapping, "component", components).withColumn(
            "is_lowest", lit(True)
        )
        composed = scratch.save(composed)
        scratch.release(star_edges, components)
        components = composed
    return components.filter("is_lowest").select("node", "component")


def _range_partition_edges(edges: DataFrame, at_least: int) -> DataFrame:
    """Range-partition and sort materialized edges, scaling the partition count to their size."""
    num_partitions = max(
        at_least, math.ceil(estimate_size_in_bytes(edges) / _STORED_BYTES_PER_TASK)
    )
    return edges.repartitionByRange(
        num_partitions, *edges.columns
    ).sortWithinPartitions(*edges.columns)


def _jump_pointers(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each ``root`` to that node's own current root. A root with no parent is final."""
    next_pointers = pointers.selectExpr(
        "node AS root",
        "root AS next_root",
        "hops AS next_hops",
        "settled AS next_settled",
    )
    return join_salted(
        pending, next_pointers, ["root"], spread_by="node", how="left"
    ).selectExpr(
        "node",
        "parent",
        "coalesce(next_root, root) AS root",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_settled, true) AS settled",
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _build_star_edges(
    edges: DataFrame, iteration: int, edges_per_block: int
) -> DataFrame:
    """Build ``node`` to ``leader`` edges that preserve the connectivity of ``edges``.

    A node has one leader per block it appears in, regardless of its degree. The lowest-ranked
    leader is the ``component`` it merges into.
    """
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(iteration), endpoint) for endpoint in "ab"
    }
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    node_type = edges.schema["a"].dataType.simpleString()
    leader_window = Window.partitionBy("node").orderBy("rank", "leader")
    return (
        _range_partition_edges(edges, parallelism if iteration == 0 else 1)
        .withColumns(ranks)
        .mapInArrow(
            functools.partial(subgraphs.elect_leaders, limit=edges_per_block),
            f"node {node_type}, leader {node_type}, rank long",
        )
        .select(
            "node",
            "leader",
            first("leader").over(leader_window).alias("component"),
            (row_number().over(leader_window) == 1).alias("is_lowest"),
        )
    )


def _relabel(pairs: DataFrame, column: str, star_edges: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their components, leaving unmatched nodes unchanged."""
    (other_column,) = set(pairs.columns) - {column}
    mapping = star_edges.filter("is_lowest").selectExpr(
        f"node AS {column}", "component AS merged"
    )
    joined = join_salted(pairs, mapping, [column], spread_by=other_column, how="left")
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")
