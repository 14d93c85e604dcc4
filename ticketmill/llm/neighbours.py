"""Compare all texts that share a bucket, at any bucket size, without materializing the pairs.

Each distinct text is assigned to the *cluster* of the highest-degree text it shares a bucket with,
and a cluster's highest-degree member is its *pivot*. Clusters are split into *chunks* of bounded
weight and compared in two rounds of tiles:

1. Texts are compared within each chunk, with the pivot included. This fully resolves a single-chunk
   cluster. In a larger one it links the true near-duplicates to the pivot, at a cost linear in
   their number.
2. *Probe* texts (flagged ``visiting``) are compared with every chunk of a cluster. These are the
   members not linked to the pivot, plus texts of smaller clusters that share a bucket with a member.

Any two texts that share a bucket are therefore either compared or already known to be connected.
Texts are routed by a cheap 64-bit ``fingerprint`` and linked by a longer digest, the ``item``.
Clustering does not use the text itself, which is only joined in once its destination is known.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ticketmill.llm import tiles
from ticketmill.llm.buckets import KeyFunction, find_shared_buckets
from ticketmill.llm.copies import repartition_by_key
from ticketmill.llm.text import text_digest
from ticketmill.llm.workspace import Workspace
from ticketmill.operators.graphs import connected_components
from ticketmill.operators.joins import join_salted, join_summary

# Approximate chunk size limits, in bytes and in texts. Whichever is reached first applies.
CHUNK_BYTES = 2**21
CHUNK_TEXTS = 1024
# Most clusters are a single pair, so batch this many into one tile to amortize the setup cost.
_PAIRS_PER_TILE = 16


def text_identity_columns(text: Column) -> list[Column]:
    """Return a text's ``fingerprint``, its ``item`` digest and its length in ``bytes``."""
    length = octet_length(text).alias("bytes")
    return [
        xxhash64(text).alias("fingerprint"),
        text_digest(text).alias("item"),
        length,
    ]


class CandidateClusters:
    """Clusters of near-duplicate candidates in a corpus, persisted in ``workspace``.

    ``texts`` has one row per occurrence of a ``text``, located by ``place``. ``occurrences`` is a
    persisted table of the same rows, with :func:`text_identity_columns` instead of the text.
    """

    def __init__(
        self,
        workspace: Workspace,
        texts: DataFrame,
        occurrences: DataFrame,
        keys_of: KeyFunction,
        expected_keys: float,
        comparison: tiles.ComparisonStrategy,
        chunk_texts: int = CHUNK_TEXTS,
    ):
        self._space = workspace
        self._occurrences = occurrences
        self._comparison = comparison
        self._chunk_texts = chunk_texts
        occurrence_counts = occurrences.groupBy("fingerprint", "item").count()
        self._repeated = workspace.save(occurrence_counts.filter("count > 1"))

        fingerprint, *_ = text_identity_columns(col("text"))
        hashed = texts.select("text", fingerprint)
        self._postings = workspace.save_large(
            find_shared_buckets(hashed, keys_of, expected_keys).distinct()
        )
        rank = shiftleft(F.count("*"), 40) + shiftrightunsigned("fingerprint", 24)
        ranks = workspace.save(
            self._postings.groupBy("fingerprint").agg(rank.alias("rank"))
        )
        self._form_clusters(ranks)
        # Saving makes the fields of `place` nullable. Cast up front, as a cast in the join adds a shuffle.
        place = col("place").cast(self._members.schema["place"].dataType).alias("place")
        texts = _prefilter_by_bitmap(
            texts.select(place, "text"), self._members, "place"
        )
        member_texts = self._members.join(texts.dropDuplicates(["place"]), "place")
        self._texts = workspace.save_large(member_texts.drop("place", "rank", "weight"))

    def duplicates(self) -> DataFrame:
        """Return each ``place`` with an exact or near duplicate, and the ``first`` place of its class.

        A class is a connected component of the graph of identical and similar pairs.
        """
        save = self._space.save
        intra_chunk_edges = save(self._links(self._first_round()))
        attached = intra_chunk_edges.filter("attached").select("fingerprint")
        unattached = self._members.filter("chunks > 1").join(
            attached, "fingerprint", "left_anti"
        )
        edges = intra_chunk_edges.unionByName(
            self._links(self._second_round(unattached.filter(_is_non_pivot())))
        )
        components = connected_components(edges, scratch=self._space)
        classes = components.join(
            self._repeated, expr("node = item"), "full"
        ).selectExpr(
            "coalesce(item, node) AS item",
            "coalesce(component, item) AS class",
            "coalesce(count, 1) AS count",
        )
        members = _with_summary(
            self._occurrences, save(classes), "item", spread_by="place"
        )
        members = save(members.select("class", "place"))
        representatives = save(
            members.groupBy("class").agg(F.min("place").alias("first"), _count_as())
        )
        return _with_summary(
            members, representatives, "class", spread_by="place"
        ).select("place", "first")

    def pairs(self) -> DataFrame:
        """Return distinct pairs of similar items ``a`` < ``b`` with ``intersection`` and ``union``."""
        schema = "a binary, b binary, intersection long, union long"
        matches = self._run(self._second_round(self._members), tiles.all_links, schema)
        ordered_pair = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        return (
            matches.filter("a != b")
            .select(*ordered_pair, "intersection", "union")
            .distinct()
        )

    def _form_clusters(self, ranks: DataFrame) -> None:
        """Assign each text to a cluster, using the highest rank in its buckets as the cluster ID.

        Each member records the first ``place`` at which its text occurs.
        """
        save = self._space.save
        ranked = self._postings.join(ranks, "fingerprint")
        self._buckets = save(
            ranked.groupBy("bucket").agg(F.max("rank").alias("best"), _count_as())
        )
        chunk_fraction = least(F.max("bytes") / CHUNK_BYTES, lit(1))
        weights = (
            _prefilter_by_bitmap(self._occurrences, ranks, "fingerprint")
            .groupBy("fingerprint", "item")
            .agg(
                F.min("place").alias("place"),
                ceil(chunk_fraction * self._chunk_texts).alias("weight"),
            )
            .drop("item")
        )
        memberships = _with_summary(self._postings, self._buckets, "bucket").groupBy(
            "fingerprint"
        )
        memberships = memberships.agg(F.max("best").alias("cluster")).join(
            ranks, "fingerprint"
        )
        memberships = save(memberships.join(weights, "fingerprint"))
        pivot = max_by("fingerprint", "rank").alias("pivot")
        self._clusters = save(
            memberships.groupBy("cluster").agg(
                pivot, self._parts("chunks"), _count_as()
            )
        )
        self._members = save(_with_summary(memberships, self._clusters, "cluster"))

    def _parts(self, name: str) -> Column:
        return ceil(F.sum("weight") / self._chunk_texts).alias(name)

    def _first_round(self) -> DataFrame:
        all_chunk_ids = sequence(lit(0), col("chunks") - 1)
        chunk_ids = when(
            _is_non_pivot(), array(_hash_partition_id("chunks"))
        ).otherwise(all_chunk_ids)
        is_batched = (col("count") == 2) & (col("chunks") == 1)
        batch_id = col("cluster") % (self._clusters.count() // _PAIRS_PER_TILE + 1)
        cluster_key = when(is_batched, -1 - batch_id).otherwise(col("cluster"))
        keyed_texts = self._texts.filter("count > 1").withColumn("cluster", cluster_key)
        return _assign_tiles(keyed_texts, chunk_ids, "text")

    def _second_round(self, member_probes: DataFrame) -> DataFrame:
        """Split the probes into batches (``parties``) and build one tile per chunk and batch."""
        save = self._space.save
        external_probes = self._outsiders()
        probes = save(
            external_probes.union(member_probes.select(*external_probes.columns))
        )
        probe_stats = probes.groupBy("cluster").agg(
            self._parts("parties"), _count_as("visitors")
        )
        probe_stats = save(probe_stats.join(self._clusters, "cluster"))
        members = _with_summary(
            self._members.select("cluster", "fingerprint"), probe_stats, "cluster"
        )
        probes = _with_summary(probes, probe_stats, "cluster", count="visitors")
        n_chunks = col("chunks")
        n_batches = col("parties")
        tile_row = sequence(
            _hash_partition_id("chunks") * n_batches,
            (_hash_partition_id("chunks") + 1) * n_batches - 1,
        )
        tile_column = sequence(
            _hash_partition_id("parties"), n_chunks * n_batches - 1, n_batches
        )
        assignments = save(
            _assign_tiles(members, tile_row).unionByName(
                _assign_tiles(probes, tile_column, visiting=True)
            )
        )
        texts = _prefilter_by_bitmap(
            self._texts.select("fingerprint", "text"), assignments, "fingerprint"
        )
        return assignments.join(texts, "fingerprint")

    def _outsiders(self) -> DataFrame:
        memberships = self._members.select("fingerprint", "weight", "count", "cluster")
        postings = self._space.save_large(
            self._postings.join(memberships, "fingerprint")
        )
        bucket_cluster_counts = postings.groupBy("bucket", "count", "cluster").agg(
            _count_as("holders")
        )
        overlapping_clusters = self._space.save(
            bucket_cluster_counts.join(
                self._buckets.selectExpr("bucket", "count AS all_holders"), "bucket"
            )
            .filter("holders < all_holders")
            .select("bucket", struct("count", "cluster").alias("other"))
        )
        return (
            join_salted(
                postings,
                overlapping_clusters,
                ["bucket"],
                counts=self._buckets,
                spread_by="fingerprint",
            )
            .filter(col("other") > struct("count", "cluster"))
            .select("other.cluster", "fingerprint", "weight")
            .distinct()
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        schema = "a binary, b binary, fingerprint long, attached boolean"
        return self._run(assignments, tiles.spanning_links, schema)

    def _run(self, assignments: DataFrame, tile_fn: Callable, schema: str) -> DataFrame:
        """Collect each tile's texts into one row, pivot first, and apply ``tile_fn``."""
        item = text_digest(col("text")).alias("item")
        entry = struct("follows", "fingerprint", "visiting", item, "text")
        tile_entries = assignments.select(
            "cluster", explode("tiles").alias("tile"), entry.alias("seat")
        )
        return (
            repartition_by_key(tile_entries, "cluster", "tile")
            .groupBy("cluster", "tile")
            .agg(sort_array(collect_list("seat")).alias("seats"))
            .select("seats")
            .mapInArrow(functools.partial(tile_fn, comparison=self._comparison), schema)
        )


def _prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is definitely not in ``keys_df``, to avoid shuffling them.

    Uses a broadcast bitmap of at most 2**20 words. The fuller the bitmap, the more false positives
    pass through to the exact join that follows.
    """
    word_index = shiftrightunsigned(xxhash64(key), 64 - 20)
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("word_no")).agg(
        bit_or(bit_mask).alias("word")
    )
    is_set = (word_index == col("word_no")) & (col("word").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "semi")


def _with_summary(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    count: str = "count",
    spread_by: str = "fingerprint",
) -> DataFrame:
    return join_summary(df, summary, [key], count=count, spread_by=spread_by)


def _assign_tiles(
    df: DataFrame, tile_ids: Column, *extra_cols: str, visiting: bool = False
) -> DataFrame:
    role_flags = _is_non_pivot().alias("follows"), lit(visiting).alias("visiting")
    return df.select(
        "cluster", "fingerprint", tile_ids.alias("tiles"), *role_flags, *extra_cols
    )


def _is_non_pivot() -> Column:
    return col("fingerprint") != col("pivot")


def _hash_partition_id(partition_count_col: str) -> Column:
    return pmod("fingerprint", col(partition_count_col))


def _count_as(name: str = "count") -> Column:
    return F.count("*").alias(name)
