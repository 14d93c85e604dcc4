"""Column expressions for document text, shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lpad,
    ltrim,
    size,
    split,
    struct,
    try_add,
    unhex,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace (space, tab through carriage return)."""
    return array_remove(split(text, r"\s"), "")


def word_count(text: Column) -> Column:
    """Count the :func:`words` in the text."""
    return size(words(text)).cast("long")


def has_word(text: Column) -> Column:
    """Check whether the text contains any :func:`words`."""
    return ltrim(text, lit(string.whitespace)) != ""


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key."""
    hex_hashes = (lpad(F.hex(xxhash64(lit(seed), text)), 16, "0") for seed in (1, 2))
    return unhex(concat(*hex_hashes))


def document_key() -> Column:
    """Return a key that identifies a document even if ``doc_id`` is null or shared by several texts.

    Keys sort by ``doc_id``, nulls first.
    """
    # try_add makes the field nullable to match the saved schema. A join with saved keys would
    # otherwise cast this key and reshuffle texts that are already partitioned by it.
    text_hash = try_add(xxhash64(text_or_empty()), lit(0))
    return struct("doc_id", text_hash.alias("text_hash"))


def assign_fold(num_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold in ``[0, num_folds)`` for holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds
