"""Find the keys shared by two or more texts.

Each text has dozens of keys, nearly all unique to it. Exploding them to one row per key would
dominate the cost of a similarity join, so keys are shuffled as packed arrays and only the shared
ones are expanded into rows.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketmill.llm import hashing

KeyFunction = Callable[[pa.Array], hashing.Ragged]

# Target number of keys a task sorts at once, both before and after the shuffle.
KEYS_PER_SHARD = 2**19


def find_shared_buckets(
    texts: DataFrame, keys_of: KeyFunction, expected_keys: float
) -> DataFrame:
    """Return a ``(bucket, fingerprint)`` row for each key that a text shares with another text.

    ``texts`` has a ``text`` and its 64-bit ``fingerprint``. Keys shared by exactly the same two
    texts are merged into one bucket. The result may contain duplicate rows.
    ``expected_keys`` is an estimate of the total key count, used only to choose the shard count.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    shards = max(parallelism, math.ceil(expected_keys / KEYS_PER_SHARD))
    packed = texts.select("fingerprint", "text").mapInArrow(
        functools.partial(_pack_keys, keys_of=keys_of, shards=shards),
        "shard long, keys binary, fingerprints binary",
    )
    return packed.groupBy("shard").applyInArrow(
        _unpack_shared_buckets, "bucket long, fingerprint long"
    )


def _pack_keys(
    batches: Iterator[pa.RecordBatch], keys_of: KeyFunction, shards: int
) -> Iterator[pa.RecordBatch]:
    """Buffer keys and flush them as packed batches, deduplicating texts within each buffer."""
    seen, buffer = set(), []
    for batch in batches:
        is_new = [
            not (fp in seen or seen.add(fp)) for fp in batch["fingerprint"].to_numpy()
        ]
        batch = batch.filter(np.array(is_new, bool))
        if len(batch):
            keys, counts = map(
                np.concatenate, zip(*map(keys_of, hashing.pieces(batch["text"])))
            )
            buffer.append((keys, np.repeat(batch["fingerprint"].to_numpy(), counts)))
        if (
            sum(len(keys) for keys, _ in buffer) >= KEYS_PER_SHARD
            or len(seen) >= KEYS_PER_SHARD
        ):
            yield pack_by_shard(*map(np.concatenate, zip(*buffer)), shards)
            seen, buffer = set(), []
    if buffer:
        yield pack_by_shard(*map(np.concatenate, zip(*buffer)), shards)


def pack_by_shard(
    keys: np.ndarray, fingerprints: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack keys and fingerprints into one row per shard.

    Three postings are enough for a shard to detect that more than two texts share a key. The rest
    go to an arbitrary overflow shard with a negative ID, so that hot keys do not cause task skew.
    """
    order = np.argsort(keys)
    keys, fingerprints = keys[order], fingerprints[order]
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int64
    )
    shard_ids[3:][keys[3:] == keys[:-3]] = -1 - fingerprints.sum() % shards
    order = np.concatenate(
        [np.flatnonzero(shard_ids < 0), np.flatnonzero(shard_ids >= 0)]
    )
    starts = np.flatnonzero(hashing.differs_from_previous(shard_ids[order]))
    offsets = pa.py_buffer(np.append(starts, len(keys)).astype(np.int32) * 8)
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )
        for name, values in (
            ("keys", keys[order]),
            ("fingerprints", fingerprints[order]),
        )
    }
    return pa.record_batch({"shard": shard_ids[order[starts]], **packed})


def _unpack_shared_buckets(shard: pa.Table) -> pa.Table:
    keys, fingerprints = (
        np.frombuffer(b"".join(shard[name].to_numpy()), np.int64)
        for name in ("keys", "fingerprints")
    )
    if shard["shard"][0].as_py() >= 0:
        order = np.argsort(keys)
        keys = keys[order]
        fingerprints = fingerprints[order]
        is_new_key = hashing.differs_from_previous(keys)
        is_distinct = hashing.differs_from_previous(fingerprints) | is_new_key
        is_shared = is_distinct & (_count_distinct_per_key(is_new_key, is_distinct) > 1)
        keys, fingerprints = _deduplicate_pair_buckets(
            keys[is_shared], fingerprints[is_shared]
        )
    return pa.table({"bucket": keys, "fingerprint": fingerprints})


def _count_distinct_per_key(
    is_new_key: np.ndarray, is_distinct: np.ndarray
) -> np.ndarray:
    """For each posting, count its key's postings flagged as distinct. Input is sorted by key."""
    key_index = np.cumsum(is_new_key) - 1
    return np.bincount(key_index[is_distinct])[key_index]


def _deduplicate_pair_buckets(
    keys: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Re-key two-text buckets by their fingerprints, since near-duplicates share most keys."""
    order = np.lexsort((fingerprints, keys))
    keys = keys[order]
    fingerprints = fingerprints[order]
    is_new_key = hashing.differs_from_previous(keys)
    is_distinct = is_new_key | hashing.differs_from_previous(fingerprints)
    is_pair = is_distinct & (_count_distinct_per_key(is_new_key, is_distinct) == 2)
    keys[is_pair] = np.repeat(fingerprints[is_pair].reshape(-1, 2).sum(axis=1), 2)
    return keys[is_distinct], fingerprints[is_distinct]
