"""Corpus-wide removal of exact and near-duplicate lines.

Each distinct line gets a MinHash signature of its character shingles. Lines that match in an LSH
band become candidate pairs, which are verified by exact Jaccard similarity. A distributed
union-find groups the verified pairs into connected components, and one line per component is kept.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from ticketmill.llm import hashing
from ticketmill.llm.neighbours import (
    CHUNK_TEXTS,
    CandidateClusters,
    text_identity_columns,
)
from ticketmill.llm.text import document_key, has_word
from ticketmill.llm.tiles import (
    ComparisonStrategy,
    Matches,
    TokenSets,
    exact_threshold,
    is_similar,
)
from ticketmill.llm.workspace import keep, workspace

_EMPTY_BIN = np.uint32(2**32 - 1)
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of ``bands * rows`` values over shingles of ``shingle_chars`` characters.

    The defaults give a candidate recall of 99.8% at a similarity of 0.8, and 99.99% at 0.85.
    """

    shingle_chars: int = 5
    bands: int = 20
    rows: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines of this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingles(self, lines: pa.Array, dtype: type = np.uint64) -> hashing.Ragged:
        """Return the shingle hashes of each line. Lines shorter than a shingle have none."""
        code_points, lengths = hashing.code_points(lines)
        code_points = code_points.astype(dtype, copy=False)
        return hashing.window_hashes(code_points, lengths, self.shingle_chars)

    def band_keys(self, lines: pa.Array) -> hashing.Ragged:
        """Return one 64-bit key per LSH band for each line that has shingles."""
        shingles, counts = self.shingles(lines, np.uint32)
        signatures = self._signatures(shingles, counts[counts > 0])
        keys = hashing.mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in np.split(signatures, self.rows, axis=1):
            keys = hashing.mix_bits(keys + row)
        return keys.ravel(), (counts > 0) * self.bands

    def _signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute signatures by one-permutation hashing with optimal densification.

        Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum. An empty
        bin copies the first non-empty bin in a random probe sequence that is the same for all
        lines. See Shrivastava (2017).
        """
        n_bins = self.bands * self.rows
        bins = (shingles & np.uint32(0xFFFF)) * np.uint32(n_bins) >> np.uint32(16)
        minima = np.full(len(counts) * n_bins, _EMPTY_BIN)
        flat_idx = np.repeat(np.arange(0, len(minima), n_bins), counts) + bins
        np.minimum.at(minima, flat_idx, shingles >> np.uint32(1))
        signatures = minima.copy()
        empty_idx = np.flatnonzero(minima == _EMPTY_BIN)
        empty_bins = empty_idx % n_bins
        for probe_offsets in self._lender_steps:
            if not len(empty_idx):
                break
            signatures[empty_idx] = probed_values = minima[
                empty_idx + probe_offsets[empty_bins]
            ]
            still_empty = np.flatnonzero(probed_values == _EMPTY_BIN)
            empty_idx = empty_idx[still_empty]
            empty_bins = empty_bins[still_empty]
        return signatures.reshape(-1, n_bins)

    @property
    def _lender_steps(self) -> np.ndarray:
        """Relative probe offsets for densification, indexed by attempt and bin."""
        n_bins = self.bands * self.rows
        sort_keys = hashing.mix_bits(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint32)
        ).astype(np.uint16)
        return sort_keys.reshape(n_bins, n_bins).argsort(kind="stable").T - np.arange(
            n_bins
        )


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    chunk_texts: int = CHUNK_TEXTS,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Lines are split on line feeds and compared without normalisation. Lines that are equal or have
    a similarity of at least ``threshold`` form connected components, and only the first line of
    each is kept, ordered by ``doc_id`` (nulls first) and position. Blank lines are always kept, and
    lines shorter than a shingle match only exact duplicates.

    Every row is returned. A null text stays null and has no lines, and a text with all its lines
    removed becomes empty. Rows with the same ``doc_id`` and text are treated as one document and
    get the same result. Existing ``n_lines`` and ``n_removed`` columns are overwritten.
    """
    comparison = ComparisonStrategy(
        minhash.shingles, verify, exact_threshold(threshold)
    )
    lines = (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")).alias("line_no", "text"))
        .filter(has_word(col("text")))
        .select(struct("document.*", "line_no").alias("place"), "text")
    )
    with workspace(docs) as ws:
        members = ws.save_large(
            lines.select("place", *text_identity_columns(col("text")))
        )
        estimated_keys = members.count() * minhash.bands
        clusters = CandidateClusters(
            ws,
            lines,
            members,
            minhash.band_keys,
            estimated_keys,
            comparison,
            chunk_texts,
        )
        removals = keep(
            clusters.duplicates()
            .filter("place != first")
            .groupBy(col("place").dropFields("line_no").alias("document"))
            .agg(collect_set("place.line_no").alias("removed"))
        )
    return _remove_lines(docs, removals)


def verify(
    sets: TokenSets, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> Matches:
    """Return the pairs whose exact Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed by blockwise multiplication of the sets' incidence matrix.
    """
    overlaps = np.zeros((len(left), len(right)), np.int64)
    block_width = max(1, min(sets.width, _MAX_MATRIX_CELLS // len(sets.sizes)))
    for block_start in range(0, sets.width, block_width):
        block_slice = slice(
            *sets.columns.searchsorted([block_start, block_start + block_width])
        )
        matrix = np.zeros((len(sets.sizes), block_width), np.float32)
        matrix[sets.rows[block_slice], sets.columns[block_slice] - block_start] = 1
        left_rows = matrix[left]
        overlaps += (
            left_rows @ (left_rows if left is right else matrix[right]).T
        ).astype(np.int64)
    i, j = is_similar(
        overlaps, sets.sizes[left, None] + sets.sizes[right], threshold
    ).nonzero()
    return Matches(left[i], right[j], overlaps[i, j])


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    text = col("row.text")
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    n_lines, n_removed = (
        zeroifnull(count).cast("long")
        for count in (n_newlines + 1, array_size("removed"))
    )
    retained_idx = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_idx, lambda line_no: get("lines", line_no)), "\n"
    )
    result = (
        col("row")
        .withField("text", when(n_removed > 0, deduped_text).otherwise(text))
        .withField("n_lines", n_lines)
        .withField("n_removed", n_removed)
    )
    return (
        docs.select(struct("*").alias("row"), document_key().alias("document"))
        .join(removals, "document", "left")
        .withColumn("lines", when(n_removed > 0, split(text, "\n")))
        .select(inline(array(result)))
    )
