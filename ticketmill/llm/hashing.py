"""Vectorised n-gram hashing utilities that run on executors.

A batch of texts is represented as a ragged array: a flat array of values and an array with the
number of values per text.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Ragged = tuple[np.ndarray, np.ndarray]

# Process texts in sub-batches of this size so that temporary arrays fit in the CPU cache.
SUB_BATCH_BYTES = 2**18
_BYTES_PER_ROW = 64
# Keyed by item size in bytes: the bit mixer's shift and multipliers, and the polynomial hash base.
_MIX_CONSTANTS = {
    4: (16, 0x85EBCA6B, 0xC2B2AE35),
    8: (33, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53),
}
_HASH_BASES = {4: 0x9E3779B1, 8: 0x9E3779B97F4A7C15}


def slices(sizes: np.ndarray, limit: int = SUB_BATCH_BYTES) -> Iterator[slice]:
    """Group rows of the given sizes into slices of about ``limit`` bytes, never splitting a row."""
    sizes = sizes.astype(np.int64) + _BYTES_PER_ROW
    boundaries = np.flatnonzero(np.diff(segment_starts(sizes) // limit, prepend=-1))
    return itertools.starmap(
        slice, itertools.pairwise([*boundaries.tolist(), len(sizes)])
    )


def pieces(texts: pa.Array, limit: int = SUB_BATCH_BYTES) -> Iterator[pa.Array]:
    """Split texts into sub-batches of about ``limit`` bytes, preserving order."""
    return (
        texts[row_slice]
        for row_slice in slices(pc.binary_length(texts).to_numpy(), limit)
    )


def segment_starts(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each text in the flat array."""
    return np.cumsum(counts) - counts


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return the position of each value within its text."""
    return np.arange(counts.sum()) - np.repeat(segment_starts(counts), counts)


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finaliser, a bijective avalanche mixer, to unsigned integers."""
    shift, *multipliers = map(values.dtype.type, _MIX_CONSTANTS[values.itemsize])
    values = values ^ (values >> shift)
    for multiplier in multipliers:
        values *= multiplier
        values ^= values >> shift
    return values


def window_hashes(values: np.ndarray, counts: np.ndarray, width: int) -> Ragged:
    """Hash every sliding window of ``width`` values within each text, preserving the dtype."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows].copy()
    is_valid_start = np.ones(len(values), bool)
    ends = np.cumsum(counts)
    for offset in range(1, width):
        hashes *= values.dtype.type(_HASH_BASES[values.itemsize])
        hashes += values[offset : offset + n_windows]
        is_valid_start[ends[counts >= offset] - offset] = False
    return mix_bits(hashes[is_valid_start[:n_windows]]), np.maximum(
        counts - width + 1, 0
    )


def code_points(texts: pa.Array) -> Ragged:
    """Decode each text to 32-bit code points, replacing invalid bytes with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    decoded = [text.decode(errors="replace") for text in encoded]
    counts = np.fromiter(map(len, decoded), np.int64)
    return np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32), counts


def word_hashes(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and return a 64-bit hash per word."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    counts = np.bincount(
        token_lists.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    encoded = tokens.filter(is_word).dictionary_encode()
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()], counts


def distinct_per_text(values: np.ndarray, counts: np.ndarray) -> Ragged:
    """Sort and deduplicate the values within each text."""
    values = values.copy()
    starts = segment_starts(counts)
    for start, stop in zip(starts.tolist(), (starts + counts).tolist()):
        values[start:stop].sort()
    is_first = differs_from_previous(values)
    is_first[starts[counts > 0]] = True
    return values[is_first], np.bincount(
        segment_ids(counts)[is_first], minlength=len(counts)
    )
