"""Set similarity join by dual-tree traversal of signature trees.

A leaf represents one set as a bitmap with one bit per token, plus its size. An internal node holds
the OR of its children's bitmaps and the range of their sizes. The number of bits two nodes share is
an upper bound on the overlap of any two sets below them, so a node pair that cannot contain a
similar pair is pruned with all its descendants. Every token that can be shared has its own bit,
which makes the bound exact at the leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ticketmill.llm.tiles import Matches, TokenSets, is_similar

FANOUT = 4
_WORDS_AT_ONCE = 2**16


class Level(NamedTuple):
    """The nodes of one tree level. Node ``i``'s children start at ``i * FANOUT`` one level down."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    # Maximum number of set bits in any descendant leaf.
    max_bits: np.ndarray

    def parents(self) -> "Level":
        child_offsets = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Level(
            *(
                reducer.reduceat(values, child_offsets)
                for reducer, values in zip(reducers, self)
            )
        )


def join(
    sets: TokenSets, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> Matches:
    """Find similar pairs between two arrays of row indices by traversing their trees together.

    In a self-join (``left is right``), each pair is returned once and a set may match itself.
    """
    is_self_join = left is right
    leaves = _build_leaf_level(sets)
    sort_keys = _leaf_sort_key(sets)
    left, right = (
        rows[np.argsort(sort_keys[rows], kind="stable")] for rows in (left, right)
    )
    trees = [[Level(*(values[rows] for values in leaves))] for rows in (left, right)]
    while any(len(tree[-1].bitmaps) > FANOUT for tree in trees):
        for tree in trees:
            tree.append(tree[-1].parents())

    i = j = np.zeros(1, np.int64)
    child_i, child_j = np.divmod(np.arange(FANOUT**2), FANOUT)
    for a, b in zip(*map(reversed, trees)):
        i = (i[:, None] * FANOUT + child_i).ravel()
        j = (j[:, None] * FANOUT + child_j).ravel()
        is_valid = (
            (i < len(a.bitmaps))
            & (j < len(b.bitmaps))
            & ((i <= j) | (not is_self_join))
        )
        i, j, overlap = surviving_pairs(a, b, i[is_valid], j[is_valid], threshold)
    return Matches(left[i], right[j], overlap)


def surviving_pairs(
    a: Level, b: Level, i: np.ndarray, j: np.ndarray, threshold: Fraction
) -> Matches:
    """Return the node pairs ``(i, j)`` that may contain similar sets, with overlap upper bounds.

    Size filters run first because they are much cheaper than bitmap comparisons.
    """

    def prune_pairs(i: np.ndarray, j: np.ndarray, overlap: np.ndarray) -> Matches:
        min_size_sum = np.maximum(a.min_size[i], overlap) + np.maximum(
            b.min_size[j], overlap
        )
        is_candidate = is_similar(overlap, min_size_sum, threshold) & (overlap > 0)
        return Matches(i[is_candidate], j[is_candidate], overlap[is_candidate])

    i, j, _ = prune_pairs(i, j, np.minimum(a.max_size[i], b.max_size[j]))
    i, j, upper_bound = prune_pairs(i, j, np.minimum(a.max_bits[i], b.max_bits[j]))
    batch_size = max(1, _WORDS_AT_ONCE // a.bitmaps.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits = np.bitwise_count(a.bitmaps[i[batch]] & b.bitmaps[j[batch]])
        np.minimum(
            upper_bound[batch],
            shared_bits.sum(axis=1, dtype=np.int32),
            out=upper_bound[batch],
        )
    return prune_pairs(i, j, upper_bound)


def _build_leaf_level(sets: TokenSets) -> Level:
    num_sets = len(sets.sizes)
    words_per_bitmap = sets.width // 64 + 1
    bitmaps = np.zeros(num_sets * words_per_bitmap, np.uint64)
    bit_masks = np.uint64(1) << (sets.columns & 63).astype(np.uint64)
    np.add.at(bitmaps, sets.rows * words_per_bitmap + (sets.columns >> 6), bit_masks)
    bit_counts = np.bincount(sets.rows, minlength=num_sets)
    return Level(
        bitmaps.reshape(num_sets, words_per_bitmap), sets.sizes, sets.sizes, bit_counts
    )


def _leaf_sort_key(sets: TokenSets) -> np.ndarray:
    """Return a sort key that clusters sets by content and size, to keep node bitmaps sparse.

    Columns are in hash order, so a set's first column is its MinHash.
    """
    first_column = np.full(len(sets.sizes), sets.width)
    np.minimum.at(first_column, sets.rows, sets.columns)
    return first_column * (sets.sizes.max() + 1) + sets.sizes
