"""Tokenise free text into clauses and words."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all, split, upper

from ticketmill.functions import ColumnOrName

# Letters that are not part of a ticket code, an asset name, a path or a key=value pair.
_WORD_PATTERN = r"(?<![\p{L}\p{M}\d_=\\/-])[\p{L}\p{M}]++(?![\d_=\\/]|-\w|:\\)"
_CLAUSE_END_PATTERN = r"[.,;:!?](?=\s|\z)|[¡¿\n\t]|\s-\s"


def fold_case(text: ColumnOrName) -> Column:
    """Case-fold text for case-insensitive comparison. Null becomes an empty string."""
    # Uppercase first so "ß" matches "SS". Spark would optimise away upper directly inside lower.
    return lower(coalesce(upper(text), lit("")))


def words(text: ColumnOrName) -> Column:
    """Extract case-folded words in order, excluding identifiers and numbers."""
    return regexp_extract_all(fold_case(text), lit(_WORD_PATTERN), 0)


def clauses(text: ColumnOrName) -> Column:
    """Split text into clauses on punctuation and line breaks."""
    return split(coalesce(text, lit("")), _CLAUSE_END_PATTERN)
