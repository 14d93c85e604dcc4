"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Follows Cao and Wang (2004). Dimensions are split round-robin into ``slices``, so a score is a sum
of partial scores. A sum can only reach a threshold if at least one partial score reaches the
threshold divided by the number of slices.

1. Each slice selects its top candidates by partial score. Their exact scores give each query a
   threshold, which is a lower bound on the score of its k-th best neighbour.
2. Each slice selects all partial scores that reach the per-slice cutoff.
3. Vectors whose upper bound still reaches the threshold are scored exactly and ranked.

A task processes all slices of one tile (a query block paired with a vector block), so partial
scores are never shuffled. Each vector is replicated once per query block, so blocks are large. A
task processes queries in batches and never holds all of its scores or output in memory.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from ticketmill.llm.copies import repartition_by_key
from ticketmill.llm.workspace import keep, workspace

# Below this squared norm, no sum or difference of two scores overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**61
_NO_THRESHOLD = -(2**62)
_SCORES_PER_BATCH = 2**21


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``, or null if not finite."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    slices: int = 2,
    queries_per_block: int = 8192,
    vectors_per_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` needs an integer ``query_id`` and an integer array ``vector``; ``vectors`` needs a
    ``vec_id`` and a ``vector``. Ties go to the smaller ``vec_id``. With ``exclude_self``, a query
    never matches the vector with the same id. With fewer than ``k`` vectors, all are returned.

    A row is dropped if its id, its vector or any component is null, or if its norm is so large that
    scores could overflow 64 bits. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector that sorts first.
    """
    with workspace(vectors) as scratch:
        # Only the first k duplicates of a vector can match, or k + 1 if the query is one of them.
        duplicate_rank = row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        vectors = _prepare_vectors(vectors, "vec_id").withColumn(
            "copy_no", duplicate_rank
        )
        vectors = scratch.save(vectors.filter(col("copy_no") <= k + 1).drop("copy_no"))
        queries = scratch.save(_prepare_vectors(queries, "query_id"))
        grid = _BlockGrid(queries, vectors, queries_per_block, vectors_per_block)

        local_top_k = grid.scan(
            queries, _make_local_top_k_scorer(k, slices, exclude_self)
        )
        kth_best = _rank_top_k(local_top_k, k).filter(col("rank") == k)
        thresholds = kth_best.selectExpr("query_id", "score AS bar", "vec_id AS bar_id")
        queries_with_thresholds = queries.join(thresholds, "query_id", "left")
        queries_with_thresholds = scratch.save(
            queries_with_thresholds.fillna({"bar": _NO_THRESHOLD, "bar_id": 0})
        )

        candidates = grid.scan(
            queries_with_thresholds, _make_threshold_scorer(slices, exclude_self)
        )
        return keep(
            _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")
        )


class _BlockGrid:
    """A blocked cross join of queries and vectors. A task processes one block pair at a time."""

    def __init__(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        queries_per_block: int,
        vectors_per_block: int,
    ):
        self._blocks = {
            "query": max(1, math.ceil(queries.count() / queries_per_block)),
            "vec": max(1, math.ceil(vectors.count() / vectors_per_block)),
        }
        self._vectors = self._to_every("query", self._to_own("vec", vectors))

    def scan(self, queries: DataFrame, scorer: "_Task") -> DataFrame:
        """Run ``scorer`` on every pair of query block and vector block."""
        return self._run(
            self._to_every("vec", self._to_own("query", queries)), self._vectors, scorer
        )

    def _to_own(self, side: str, df: DataFrame) -> DataFrame:
        block_id = pmod(xxhash64(f"{side}_id"), lit(self._blocks[side])).cast("int")
        return df.withColumn(f"{side}_block", block_id)

    def _to_every(self, side: str, df: DataFrame) -> DataFrame:
        block_ids = sequence(lit(0), lit(self._blocks[side] - 1))
        return df.withColumn(f"{side}_block", explode(block_ids))

    @staticmethod
    def _run(queries: DataFrame, vectors: DataFrame, scorer: "_Task") -> DataFrame:
        def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            query_block = tile.filter(tile["query_id"].is_valid())
            vector_block = tile.filter(tile["vec_id"].is_valid()).sort_by("vec_id")
            if len(vector_block):
                batch_size = math.ceil(_SCORES_PER_BATCH / len(vector_block))
                for start in range(0, len(query_block), batch_size):
                    yield from scorer(
                        query_block.slice(start, batch_size), vector_block
                    ).to_batches()

        group_keys = ("query_block", "vec_block")
        schema = "query_id long, vec_id long, score long"
        combined_df = queries.unionByName(vectors, allowMissingColumns=True)
        return (
            repartition_by_key(combined_df, *group_keys)
            .groupBy(*group_keys)
            .applyInArrow(score_tile, schema)
        )


# Takes a query batch and a vector block sorted by id, and returns exact scores for selected pairs.
_Task = Callable[[pa.Table, pa.Table], pa.Table]


def _prepare_vectors(df: DataFrame, id_column: str) -> DataFrame:
    df = df.select(col(id_column).cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    duplicate_rank = row_number().over(Window.partitionBy(id_column).orderBy("vector"))
    df = df.filter(col(id_column).isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return (
        df.withColumn("repeat_no", duplicate_rank)
        .filter("repeat_no = 1")
        .drop("repeat_no")
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scores.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _make_local_top_k_scorer(k: int, slices: int, exclude_self: bool) -> _Task:
    """Build a scorer for each slice's top ``k`` vectors, plus one if self-matches are excluded."""

    def score_batch(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        batch = _ScoringBatch(queries, vectors, exclude_self)
        is_candidate = np.zeros((len(queries), len(vectors)), bool)
        for scores in batch.partial_scores(slices):
            for _ in range(min(k + exclude_self, len(vectors))):
                best_indices = np.arange(len(queries)), scores.argmax(axis=1)
                is_candidate[best_indices], scores[best_indices] = True, _NO_THRESHOLD
        return batch.exact_scores(*_nonzero_indices(is_candidate))

    return score_batch


def _make_threshold_scorer(slices: int, exclude_self: bool) -> _Task:
    """Build a scorer that prunes pairs by upper bound and returns those that meet the threshold.

    A partial score that reaches the cutoff raises the bound by its excess over the highest possible
    score below the cutoff. A vector that would lose the tie-break must exceed the threshold.
    """

    def score_batch(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        batch = _ScoringBatch(queries, vectors, exclude_self)
        thresholds = queries["bar"].to_numpy()
        threshold_ids = queries["bar_id"].to_numpy()
        max_below_cutoff = (thresholds - 1) // slices
        excess = np.zeros((len(queries), len(vectors)), np.int64)
        for scores in batch.partial_scores(slices):
            i, j = _nonzero_indices(scores > max_below_cutoff[:, None])
            excess[i, j] += scores[i, j].astype(np.int64) - max_below_cutoff[i]
        i, j = _nonzero_indices(excess > 0)
        min_scores = thresholds[i] + (batch.vec_ids[j] > threshold_ids[i])
        is_candidate = slices * max_below_cutoff[i] + excess[i, j] >= min_scores
        return batch.exact_scores(
            i[is_candidate], j[is_candidate], at_least=min_scores[is_candidate]
        )

    return score_batch


class _ScoringBatch:
    """Scores a query batch against a vector block. ``i`` indexes queries and ``j`` vectors."""

    def __init__(self, queries: pa.Table, vectors: pa.Table, exclude_self: bool):
        self.query_ids = queries["query_id"].to_numpy()
        self.vec_ids = vectors["vec_id"].to_numpy()
        self._left, self._right = _to_padded_matrices(queries, vectors)
        self._exclude_self = exclude_self

    def partial_scores(self, slices: int) -> Iterator[np.ndarray]:
        """Yield each slice's all-pairs score matrix, overwriting the same buffer each time."""
        max_l1_norm = np.abs(self._left).sum(axis=1).max(initial=0)
        score_bound = int(max_l1_norm) * int(np.abs(self._right).max(initial=0))
        # Floating-point products are many times faster, and exact while all sums stay below 2**53.
        dtype = np.float64 if score_bound < 2**53 else np.int64
        scores = np.empty((len(self._left), len(self._right)), dtype)
        for offset in range(slices):
            left, right = (
                m[:, offset::slices].astype(dtype) for m in (self._left, self._right)
            )
            yield np.matmul(left, right.T, out=scores)

    def exact_scores(
        self, i: np.ndarray, j: np.ndarray, at_least: np.ndarray | int = _NO_THRESHOLD
    ) -> pa.Table:
        """Return the eligible pairs with exact score >= ``at_least``. ``i`` must be ascending."""
        indices_per_query = np.split(
            j, np.searchsorted(i, np.arange(1, len(self._left)))
        )
        products = [
            self._right[indices] @ query
            for query, indices in zip(self._left, indices_per_query)
        ]
        query_ids = self.query_ids[i]
        vec_ids = self.vec_ids[j]
        scores = np.concatenate(products)
        is_eligible = (query_ids != vec_ids) | (not self._exclude_self)
        scored_pairs = pa.table(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
        )
        return scored_pairs.filter(is_eligible & (scores >= at_least))


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true cells. ``nonzero`` is much slower on 2D arrays."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _to_padded_matrices(*blocks: pa.Table) -> list[np.ndarray]:
    """Convert each block to a matrix with one vector per row, all zero-padded to the same width."""
    list_arrays = [block["vector"].combine_chunks() for block in blocks]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(counts.max(initial=0) for counts in lengths)
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in list_arrays]
    for matrix, vectors, counts in zip(matrices, list_arrays, lengths):
        matrix[np.arange(width) < counts[:, None]] = vectors.flatten().to_numpy()
    return matrices
