"""Graph algorithms that run locally on one partition's edges.

Tickets mostly link to tickets with nearby codes, so range partitioning by code keeps most paths
within a partition. This only reduces the number of iterations: :mod:`ticketmill.operators.graphs`
returns the same result for any partitioning.

This module is shipped to the executors with the job, so it imports nothing from the package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def follow_links(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Follow ``parent`` links within each block, adding each node's local ``root`` and ``hops``."""
    for links in _blocks(batches, limit):
        parent_idx = (
            pc.index_in(links["parent"], links["node"]).fill_null(-1).to_numpy()
        )
        ancestor_idx = np.where(parent_idx >= 0, parent_idx, np.arange(len(links)))
        hops = (parent_idx >= 0).astype(np.int64)
        for _ in range(len(links).bit_length()):
            hops = hops + hops[ancestor_idx]
            ancestor_idx = ancestor_idx[ancestor_idx]
        resolved = links.append_column("root", links["parent"].take(ancestor_idx))
        yield from resolved.append_column("hops", pa.array(hops + 1)).to_batches()


def elect_leaders(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Assign each ``node`` a ``leader``: the lowest-``rank`` node in its block-local component.

    Each edge holds its two endpoints and their ranks: ``a``, ``a_rank``, ``b``, ``b_rank``.
    """
    for edges in _blocks(batches, limit):
        endpoints = [
            pa.table({"node": edges[side], "rank": edges[f"{side}_rank"]})
            for side in "ab"
        ]
        nodes = (
            pa.concat_tables(endpoints)
            .group_by(["node", "rank"], use_threads=False)
            .aggregate([])
        )
        nodes = nodes.sort_by([("rank", "ascending"), ("node", "ascending")])
        a, b = (pc.index_in(edges[side], nodes["node"]).to_numpy() for side in "ab")
        leaders = nodes.take(min_component_labels(a, b, len(nodes)))
        assignments = {
            "node": nodes["node"],
            "leader": leaders["node"],
            "rank": leaders["rank"],
        }
        yield from pa.table(assignments).to_batches()


def min_component_labels(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Label ``count`` nodes with their connected component's lowest index, given edges ``(a, b)``."""
    labels = np.arange(count)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of at most ``limit`` rows to bound task memory."""
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), limit):
            chunk = batch.slice(start, limit)
            if row_count + len(chunk) > limit:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
            buffer.append(chunk)
            row_count += len(chunk)
    if buffer:
        yield pa.Table.from_batches(buffer)
