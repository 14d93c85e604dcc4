"""Pack documents into training sequences of several allowed lengths."""

import bisect
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ticketmill.llm.copies import COPIES_PER_CHUNK, repartition_by_key, replicate_rows
from ticketmill.llm.text import document_key, has_word, text_or_empty, word_count
from ticketmill.session import materialize

# Best-fit packing wastes less than one sequence per shard, so larger shards have negligible benefit.
PIECES_PER_SHARD = 10_000


def sequence_costs(
    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 64,
    attention_break_even: float = 65_536,
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each capacity.

    The cost is the sum of a fixed ``overhead``, a linear per-token term and a quadratic attention
    term. The linear and quadratic terms are equal at a length of ``attention_break_even``.
    """
    return {
        size: overhead + size + size**2 / attention_break_even for size in capacities
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    length: Column | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every document to a sequence whose capacity is one of the keys of ``costs``.

    ``length`` is a document's token count and defaults to its word count. A document is split only
    if it exceeds the largest capacity, into pieces of that capacity plus a remainder. Returns one
    row per piece: ``sequence_id``, the sequence's ``capacity``, the piece's ``offset`` in it,
    ``doc_id``, ``copy_no``, the piece's ``start`` in the document, and its ``length``.

    Duplicate rows are all packed, as copies 0, 1 and so on. Documents with a null or non-positive
    length produce no pieces. The result is independent of row order and partitioning.
    """
    placements = _compute_placements(
        docs, costs or sequence_costs(), length, pieces_per_shard
    )
    columns = (
        "sequence_id",
        "capacity",
        "offset",
        "document.doc_id",
        "copy_no",
        "start",
        "length",
    )
    return placements.select(*columns)


def build_packed_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack ``docs`` by word count, as :func:`pack_documents` does, and include the texts.

    Returns one row per sequence: ``sequence_id``, ``capacity``, ``n_words``, and the arrays
    ``doc_ids``, ``starts``, ``lengths`` and ``texts`` in piece order. Whitespace is preserved, so
    concatenating a document's pieces reproduces its text.
    """
    costs = costs or sequence_costs()
    max_capacity = max(costs)
    split_text = regexp_extract_all(
        "text", lit(rf"\s*+(?:\S++\s*+){{1,{max_capacity}}}+"), 0
    )
    parts = when(octet_length("text") <= 2 * max_capacity, array("text")).otherwise(
        split_text
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    texts = (
        docs.filter(has_word(col("text")))
        .select(document_key().alias("document"), "text")
        .withColumn("repeat_no", row_number)
        .filter("repeat_no = 1")
        .select("document", parts.alias("parts"))
    )
    text = get("parts", (col("start") / max_capacity).cast("int")).alias("text")
    piece = struct("offset", "document.doc_id", "start", "length", text).alias("piece")
    fields = "doc_id", "start", "length", "text"
    array_cols = [col("pieces")[name].alias(f"{name}s") for name in fields]
    return (
        _with_texts(
            materialize(_compute_placements(docs, costs, None, pieces_per_shard)), texts
        )
        .select("sequence_id", "capacity", piece)
        .repartition("sequence_id")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sum("piece.length").alias("n_words"),
            sort_array(collect_list("piece")).alias("pieces"),
        )
        .select("sequence_id", "capacity", "n_words", *array_cols)
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Bin-pack ``lengths`` in order. Return their bin IDs and offsets, and the bin capacities.

    Each piece goes into the fullest bin it fits in. If there is none, a new bin is opened with the
    capacity that has the lowest cost per usable token, given the tokens left to pack. Finally,
    each bin is downsized to the cheapest capacity that holds its contents.
    """
    bin_ids, offsets, loads = [], [], []
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    remaining_tokens = sum(lengths)
    for length in lengths:
        index = bisect.bisect_left(free_sizes, length)
        if index < len(free_sizes):
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        else:
            feasible_sizes = (size for size in costs if size >= length)
            free_size = min(
                feasible_sizes,
                key=lambda size: (costs[size] / min(size, remaining_tokens), size),
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if free_size := free_size - length:
            if not bins_by_free_size[free_size]:
                bisect.insort(free_sizes, free_size)
            bins_by_free_size[free_size].append(bin_id)
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    return (
        bin_ids,
        offsets,
        [next(size for size in sizes_by_cost if size >= load) for load in loads],
    )


def _compute_placements(
    docs: DataFrame,
    costs: Mapping[int, float],
    length: Column | None,
    pieces_per_shard: int,
) -> DataFrame:
    """Hash-partition the pieces into shards and pack each shard independently."""
    max_capacity = max(costs)
    length = word_count(text_or_empty()) if length is None else length.cast("long")
    sizes = materialize(
        docs.select(document_key().alias("document"), length.alias("size"))
    )
    sizes = sizes.filter("size > 0")
    n_pieces = sizes.agg(F.sum(ceil(col("size") / max_capacity))).first()[0] or 1
    shards = math.ceil(n_pieces / pieces_per_shard)
    pieces = (
        replicate_rows(
            sizes.groupBy("document", "size").count(), "document", col("count")
        )
        .withColumn(
            "start", explode(sequence(lit(0), col("size") - 1, lit(max_capacity)))
        )
        .withColumn("length", least(col("size") - col("start"), lit(max_capacity)))
        .withColumn("draw", xxhash64("document", "copy_no", "start"))
        .withColumn("shard", pmod("draw", lit(shards)))
        .drop("size", "count")
    )
    schema = StructType([*pieces.schema])
    for name in ("sequence_id", "capacity", "offset"):
        schema.add(name, "long")
    return pieces.groupBy("shard").applyInArrow(
        _make_shard_packer(dict(costs), shards), schema
    )


def _with_texts(placements: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts on ``document``, salting the key for each chunk of copies after the first."""
    salt = floor(col("copy_no") / COPIES_PER_CHUNK)
    unsalted = placements.filter(salt == 0)
    salted = placements.filter(salt > 0).withColumn("share", salt)
    join_keys = ["document", "share"]
    replicated_texts = repartition_by_key(
        salted.select(*join_keys).distinct().join(texts, "document"), *join_keys
    )
    return unsalted.join(texts, "document").unionByName(
        salted.join(replicated_texts, join_keys).drop("share")
    )


def _make_shard_packer(
    costs: dict[int, float], shards: int
) -> Callable[[pa.Table], pa.Table]:
    def pack_shard(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("draw", "ascending")])
        bin_ids, offsets, capacities = map(
            np.array, pack_best_fit(pieces["length"].to_pylist(), costs)
        )
        sequence_ids = bin_ids * shards + pieces["shard"].to_numpy()
        return (
            pieces.append_column("sequence_id", pa.array(sequence_ids))
            .append_column("capacity", pa.array(capacities[bin_ids]))
            .append_column("offset", pa.array(offsets))
        )

    return pack_shard
