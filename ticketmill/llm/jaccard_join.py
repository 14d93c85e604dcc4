"""Exact Jaccard similarity self-join of documents over their word shingles.

Similar pairs are found by traversing signature trees (:mod:`ticketmill.llm.signature_tree`). A
single tree over the whole corpus would prune nothing near its root, where all bits are set, so the
corpus is indexed in many trees. Documents are routed to trees by blocking keys that similar
documents are guaranteed to share, and only trees with a key in common are traversed together.
"""

import functools
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from ticketmill.llm import hashing, signature_tree
from ticketmill.llm.neighbours import (
    CHUNK_TEXTS,
    CandidateClusters,
    text_identity_columns,
)
from ticketmill.llm.text import document_key, has_word, text_or_empty
from ticketmill.llm.tiles import ComparisonStrategy, exact_threshold
from ticketmill.llm.workspace import Workspace, keep, workspace
from ticketmill.operators.joins import join_summary

# The common-shingle bitmap has 2**24 bits, of which at most one eighth are set.
_COMMON_HASH_BITS = 24
_MAX_COMMON_SHINGLES = 2**21
# Weight of a rare shingle relative to a common one when selecting blocking keys.
_RARE_WEIGHT = 64


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_texts: int = CHUNK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Each document is represented by its set of shingles of ``shingle_words`` words, after ASCII
    lowercasing. A document with fewer words forms a single shingle. Documents with a similarity of
    at least ``threshold`` share an edge, and each connected component is identified by its smallest
    ``doc_id`` (nulls first). Shingles are compared by hashes of more than 50 bits.

    Null or blank texts have no shingles and match nothing. Every row is returned and is evaluated
    on its own text, even if its ``doc_id`` is duplicated.
    """
    components = _assign_components(docs, shingle_words, threshold, chunk_texts)
    return components.selectExpr(
        "place.doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document of each component from :func:`find_similarity_components`.

    All columns are preserved. Rows with the same ``doc_id`` and text are deduplicated.
    """
    components = _assign_components(docs, shingle_words, threshold, CHUNK_TEXTS)
    duplicates = components.filter("place != first").select("place").distinct()
    row_number = F.row_number().over(Window.partitionBy("place").orderBy("place"))
    return (
        docs.select(struct("*").alias("row"), document_key().alias("place"))
        .withColumn("repeat_no", row_number)
        .filter("repeat_no = 1")
        .join(duplicates, "place", "left_anti")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_texts: int = CHUNK_TEXTS,
) -> DataFrame:
    """Return similar document pairs as ``doc_id``, ``other_id`` and ``similarity``.

    These are the edges used by :func:`find_similarity_components`. Each distinct text is
    represented by its first document. Each edge between two distinct texts appears once, and each
    exact duplicate appears once as the ``other_id`` of its representative.
    """
    with workspace(docs) as ws:
        members, clusters = _build_candidate_clusters(
            ws, docs, shingle_words, threshold, chunk_texts
        )
        members = members.filter("n_shingles > 0")
        agg_exprs = count("*").alias("copies"), F.min("place").alias("first")
        items, edges = (
            ws.save(members.groupBy("item").agg(*agg_exprs)),
            clusters.pairs(),
        )
        for side in "ab":
            edges = edges.join(
                items.selectExpr(f"item AS {side}", f"first AS first_{side}"), side
            )
        edges = edges.select(
            least("first_a", "first_b")["doc_id"].alias("doc_id"),
            greatest("first_a", "first_b")["doc_id"].alias("other_id"),
            (col("intersection") / col("union")).alias("similarity"),
        )
        duplicates = join_summary(
            members, items, ["item"], count="copies", spread_by="place"
        )
        duplicates = duplicates.filter("place != first").select(
            "first.doc_id", "place.doc_id", lit(1.0)
        )
        return keep(edges.union(duplicates.toDF(*edges.columns).distinct()))


def word_shingles(texts: pa.Array, width: int) -> hashing.Ragged:
    """Return the word shingle hashes of each text in order, including duplicates."""
    hashes, counts = hashing.word_hashes(pc.ascii_lower(texts))
    pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(hashes, np.repeat(np.cumsum(counts), pad_counts), 0)
    return hashing.window_hashes(padded, counts + pad_counts, width)


@dataclass(frozen=True)
class Router:
    """Generates blocking keys such that any two similar documents share at least one.

    Shingles are hash-partitioned into buckets, and a key is the hash of one bucket's contents. Two
    sets that differ in ``d`` shingles differ in at most ``d`` buckets, so their top ``d + 1``
    buckets must overlap, provided the ranking depends only on bucket contents. Buckets with the
    most rare shingles rank highest, because unrelated documents seldom share them even when they
    contain the same boilerplate.

    ``common`` is a bitmap of common shingles. It affects the cost of the join but not its result.
    """

    width: int
    threshold: Fraction
    common: Broadcast

    def keys(self, texts: pa.Array) -> hashing.Ragged:
        """Return each text's blocking keys for every bucket count that a similar text may use."""
        shingles, sizes = hashing.distinct_per_text(*word_shingles(texts, self.width))
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        n_buckets = self._parts(min_match_sizes)
        max_buckets = self._parts(sizes) * (sizes > 0)
        keys = [np.empty(0, np.uint64)]
        text_ids = [np.empty(0, np.int64)]
        while (active := n_buckets <= max_buckets).any():
            active_shingles = shingles[np.repeat(active, sizes)]
            top_keys, counts = self._best_parts(
                active_shingles, sizes[active], n_buckets[active]
            )
            keys.append(top_keys)
            text_ids.append(np.repeat(np.flatnonzero(active), counts))
            n_buckets = n_buckets * 2
        keys = np.concatenate(keys)
        text_ids = np.concatenate(text_ids)
        return keys[np.argsort(text_ids, kind="stable")], np.bincount(
            text_ids, minlength=len(sizes)
        )

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum symmetric difference with a similar set."""
        return sizes * self.threshold.denominator // self.threshold.numerator - sizes

    def _parts(self, sizes: np.ndarray) -> np.ndarray:
        """Return the power-of-two bucket count for pairs whose smaller set has the given size."""
        return 2 ** np.ceil(np.log2(1.5 * (self._differences(sizes) + 1))).astype(
            np.int64
        )

    def _best_parts(
        self, shingles: np.ndarray, sizes: np.ndarray, n_buckets: np.ndarray
    ) -> hashing.Ragged:
        positions = hashing.segment_positions(n_buckets)
        bucket_ids = shingles.view(np.int64) & np.repeat(n_buckets - 1, sizes)
        bucket_ids += np.repeat(hashing.segment_starts(n_buckets), sizes)
        bucket_hashes = hashing.mix_bits(
            (np.repeat(n_buckets, n_buckets) + positions).astype(np.uint64)
        )
        np.add.at(bucket_hashes, bucket_ids, shingles)

        bit_idx = (shingles >> np.uint64(64 - _COMMON_HASH_BITS)).view(np.int64)
        is_common = self.common.value[bit_idx >> 6] >> (bit_idx & 63) & 1
        scores = np.bincount(
            bucket_ids, np.where(is_common, 1, _RARE_WEIGHT), len(bucket_hashes)
        )
        order = np.argsort(
            hashing.segment_ids(n_buckets) * (scores.max() + 1) - scores, kind="stable"
        )
        n_keys = np.minimum(self._differences(sizes) + 1, n_buckets)
        return bucket_hashes[order[positions < np.repeat(n_keys, n_buckets)]], n_keys


def _assign_components(
    docs: DataFrame, width: int, threshold: float, chunk_texts: int
) -> DataFrame:
    """Return each row's key (``place``), ``n_shingles`` and its component's ``first`` key."""
    with workspace(docs) as ws:
        members, clusters = _build_candidate_clusters(
            ws, docs, width, threshold, chunk_texts
        )
        components = members.join(clusters.duplicates().distinct(), "place", "left")
        return keep(
            components.selectExpr(
                "place", "n_shingles", "coalesce(first, place) AS first"
            )
        )


def _build_candidate_clusters(
    ws: Workspace, docs: DataFrame, width: int, threshold: float, chunk_texts: int
) -> tuple[DataFrame, CandidateClusters]:
    """Return all rows with their shingle counts, and the clusters to build signature trees on."""
    min_similarity = exact_threshold(threshold)
    shingle_fn = functools.partial(word_shingles, width=width)

    @arrow_udf("n_shingles long, recurring map<long, long>")
    def count_shingles_udf(texts: pa.Array) -> pa.Array:
        return _count_shingles(texts, width)

    texts = docs.select(document_key().alias("place"), text_or_empty().alias("text"))
    stats = texts.select(
        "place",
        *text_identity_columns(col("text")),
        count_shingles_udf("text").alias("census"),
    )
    stats = ws.save_large(stats.select("*", "census.*").drop("census"))
    members = stats.drop("recurring")
    frequent_shingles = stats.select(explode("recurring"))
    n_docs, total_shingles = members.agg(
        count("*"), zeroifnull(F.sum("n_shingles"))
    ).first()
    bitmap = _build_common_shingle_bitmap(
        ws, frequent_shingles.toDF("shingle", "count"), total_shingles
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)
    router = Router(width, min_similarity, bitmap)
    estimated_keys = n_docs + 1.5 * total_shingles * (1 / threshold - 1)
    texts, nonempty_members = texts.filter(has_word(col("text"))), members.filter(
        "n_shingles > 0"
    )
    comparison = ComparisonStrategy(shingle_fn, signature_tree.join, min_similarity)
    clusters = CandidateClusters(
        ws,
        texts,
        nonempty_members,
        router.keys,
        estimated_keys,
        comparison,
        chunk_texts,
    )
    return members, clusters


def _count_shingles(texts: pa.Array, width: int) -> pa.StructArray:
    """Count distinct shingles per text (``n_shingles``) and frequent ones per batch (``recurring``).

    Shingling is the most expensive step of the join, so both are computed in a single pass. The
    ``recurring`` counts cover the whole batch and are stored on its first row.
    """
    shingle_arrays, sizes = [], []
    for sub_batch in hashing.pieces(texts):
        shingles, lengths = word_shingles(sub_batch, width)
        shingle_arrays.append(shingles)
        sizes.append(hashing.distinct_per_text(shingles, lengths)[1])
    shingles, counts = np.unique(
        np.concatenate(shingle_arrays).view(np.int64), return_counts=True
    )
    shingles = shingles[counts > 2]
    counts = counts[counts > 2]
    frequent_shingles = pa.MapArray.from_arrays(
        [0] + [len(counts)] * len(texts), shingles, counts
    )
    columns = pa.array(np.concatenate(sizes)), frequent_shingles
    return pa.StructArray.from_arrays(columns, names=["n_shingles", "recurring"])


def _build_common_shingle_bitmap(
    ws: Workspace, frequent_shingles: DataFrame, total_shingles: int
) -> np.ndarray:
    """Build a bitmap of common shingles from the per-batch counts of frequent shingles."""
    bitmap_words = ws.save(
        frequent_shingles.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > total_shingles // _MAX_COMMON_SHINGLES)
        .select(
            shiftrightunsigned("shingle", 64 - _COMMON_HASH_BITS)
            .cast("int")
            .alias("bit")
        )
        .groupBy(shiftright("bit", 6).alias("word_no"))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))").alias("word"))
    ).toArrow()
    bitmap = np.zeros(2**_COMMON_HASH_BITS // 64, np.int64)
    bitmap[bitmap_words["word_no"].to_numpy()] = bitmap_words["word"].to_numpy()
    return bitmap
