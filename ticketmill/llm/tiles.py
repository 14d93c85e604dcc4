"""Text comparison within a tile: a block of a similarity join small enough for one task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.llm import hashing
from ticketmill.operators.subgraphs import min_component_labels


class TokenSets(NamedTuple):
    """A tile's set sizes and its sparse incidence matrix of sets (rows) by shared tokens (columns).

    A token in only one set cannot add to an overlap and gets no column. ``columns`` is sorted.
    """

    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, counts: np.ndarray) -> "TokenSets":
        """Build sets from the 64-bit token hashes of consecutive texts, deduplicating per text.

        The row index displaces a few bits of each hash, so a single sort orders by both.
        """
        row_bits = len(counts).bit_length()
        entries = np.sort(
            tokens.view(np.int64) << row_bits | hashing.segment_ids(counts)
        )
        entries = entries[hashing.differs_from_previous(entries)]
        rows = entries & (1 << row_bits) - 1
        is_new_token = hashing.differs_from_previous(entries >> row_bits)
        is_shared = ~is_new_token
        is_shared[:-1] |= ~is_new_token[1:]
        sizes = np.bincount(rows, minlength=len(counts))
        return cls(sizes, rows[is_shared], np.cumsum(is_new_token[is_shared]) - 1)

    @property
    def width(self) -> int:
        return int(self.columns[-1]) + 1 if len(self.columns) else 0


class Matches(NamedTuple):
    """Pairs of similar sets as row indices, with the intersection size of each pair."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


@dataclass(frozen=True)
class ComparisonStrategy:
    """The tokenizer, matcher and threshold used to find similar pairs between two lists of rows."""

    tokens_of: Callable[[pa.Array], hashing.Ragged]
    match: Callable[[TokenSets, np.ndarray, np.ndarray, Fraction], Matches]
    threshold: Fraction


def exact_threshold(threshold: float) -> Fraction:
    """Convert a threshold to an exact fraction so float rounding cannot drop borderline pairs."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(10**6)


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def spanning_links(
    batches: Iterator[pa.RecordBatch], comparison: ComparisonStrategy
) -> Iterator[pa.RecordBatch]:
    """Link each text ``a`` to the first text ``b`` of its connected component within the tile.

    A tile yields fewer edges than it has texts, however many pairs are similar. Each edge carries
    the ``fingerprint`` of ``a``, and ``attached`` is true if ``b`` is the pivot of its cluster.
    """
    for batch in batches:
        entries = batch["seats"].flatten()
        roots = np.arange(len(entries))
        for start, sets, matches in _compare_tiles(batch["seats"], comparison):
            count = len(sets.sizes)
            roots[start : start + count] = start + min_component_labels(
                *matches[:2], count
            )
        non_roots = np.flatnonzero(roots != np.arange(len(entries)))
        yield pa.record_batch(
            {
                "a": entries.field("item").take(non_roots),
                "b": entries.field("item").take(roots[non_roots]),
                "fingerprint": entries.field("fingerprint").take(non_roots),
                "attached": pc.invert(entries.field("follows").take(roots[non_roots])),
            }
        )


def all_links(
    batches: Iterator[pa.RecordBatch], comparison: ComparisonStrategy
) -> Iterator[pa.RecordBatch]:
    """Yield every similar pair ``a``, ``b`` in each tile, with its intersection and union sizes."""
    for batch in batches:
        items = batch["seats"].flatten().field("item")
        for start, sets, (left, right, overlap) in _compare_tiles(
            batch["seats"], comparison
        ):
            endpoints = {"a": items.take(start + left), "b": items.take(start + right)}
            union = sets.sizes[left] + sets.sizes[right] - overlap
            yield pa.record_batch(
                {**endpoints, "intersection": overlap, "union": union}
            )


def _compare_tiles(
    tiles: pa.ListArray, comparison: ComparisonStrategy
) -> Iterator[tuple[int, TokenSets, Matches]]:
    """Yield each tile's start offset, token sets, and matches between probe rows and members.

    Probe rows have ``visiting`` set. If a tile has none, its members are self-joined.
    """
    entries = tiles.flatten()
    tile_sizes = tiles.value_lengths().to_numpy()
    texts = entries.field("text")
    probe_mask = entries.field("visiting").to_numpy(zero_copy_only=False)
    tile_offsets = np.append(0, np.cumsum(tile_sizes))
    for chunk in hashing.slices(
        np.add.reduceat(pc.binary_length(texts).to_numpy(), tile_offsets[:-1])
    ):
        chunk_offset = tile_offsets[chunk.start]
        tokens, lengths = comparison.tokens_of(
            texts[chunk_offset : tile_offsets[chunk.stop]]
        )
        token_offsets = np.append(0, np.cumsum(lengths))
        for start, count in zip(
            (tile_offsets[chunk] - chunk_offset).tolist(), tile_sizes[chunk].tolist()
        ):
            stop = start + count
            sets = TokenSets.of(
                tokens[token_offsets[start] : token_offsets[stop]], lengths[start:stop]
            )
            is_probe = probe_mask[chunk_offset + start : chunk_offset + stop]
            probes = is_probe.nonzero()[0]
            members = (~is_probe).nonzero()[0]
            left = probes if len(probes) else members
            yield chunk_offset + start, sets, comparison.match(
                sets, left, members, comparison.threshold
            )
