"""Synthetic documents and brute-force reference implementations shared across tests."""

import itertools
import random
import re
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES_BY_LANGUAGE = {
    "aa": ("ta", "ken", "or", "sil", "um", "bra", "ne", "ish", "wo", "ly"),
    "bb": ("zu", "pfä", "ger", "ücht", "ei", "schö", "ung", "ach", "be", "tz"),
    "cc": ("до", "ра", "ни", "ст", "ов", "ле", "ку", "мя", "же", "чи"),
}
FUNCTION_WORDS = {
    "aa": ("the", "of", "a"),
    "bb": ("der", "und", "im"),
    "cc": ("и", "не", "на"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "😀 é x\x00y",
    "\n\nA b\r\n",
    "long " * 30_000,
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "place",
    "item",
    "size",
    "count",
    "score",
    "words",
    "a.b",
    "copies",
)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` words of random text in a synthetic language."""

    def generate_word(index: int) -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS[lang])
        word = "".join(rng.choices(SYLLABLES_BY_LANGUAGE[lang], k=rng.randint(2, 4)))
        return word + "." if index % 9 == 8 else word

    return " ".join(map(generate_word, range(n_words)))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly delete, misspell or insert words in ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [words[i] + "x"], [words[i], generate_text(rng, 1)]]
        )
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    records = [dict(zip(empty_table.column_names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, empty_table.schema)
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names.

    Each row contains ``doc_id``, ``text`` and optionally ``lang`` and ``source``.
    """
    docs = table(spark, "doc_id long, text string, lang string, source string", rows)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_similar_pairs(
    sets: dict[Hashable, set], threshold: str
) -> dict[tuple, Fraction]:
    """Return the Jaccard similarity of each pair of non-empty sets at or above ``threshold``."""
    pairs = itertools.combinations([key for key in sets if sets[key]], 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    similarities = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for a, b, n in overlaps
        if n
    }
    return {
        pair: value
        for pair, value in similarities.items()
        if value >= Fraction(threshold)
    }


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow operator."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
