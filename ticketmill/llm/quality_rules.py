"""Rule-based quality filtering by distribution divergence, using only DataFrame functions.

Prose has a stable distribution of common words and character classes per language; menus, spam
and other noise do not. A document's word and character histograms are compared by Jensen-Shannon
distance with those of its own language and of the largest languages. The minimum distance is used,
which limits the impact of a wrong language label. All document metrics are computed row by row.

The *references* table holds the reference distributions, one row per language, so it supports any
number of languages without increasing the cost per document.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ticketmill.llm.text import has_word, text_or_empty, words
from ticketmill.operators.joins import join_salted
from ticketmill.session import ScratchDirectory, materialize, scratch_space

SYMBOL_PATTERN = "[#*$%&|<>]"
# Non-uppercase letters and whitespace make up nearly all of a text.
_COMMON_CHARS_PATTERN = r"[\p{Ll}\s\p{Lo}\p{M}]+"
# The remaining characters are bucketed into these classes, symbols, and everything else.
_RARE_CHAR_CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:'\-]", "[!?]")
_NUM_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 4
_COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds. Distance limits range from 0 to 1 and are relaxed for sampling noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_word_distance: float = 0.2
    max_char_distance: float = 0.2
    # Minimum sample sizes. Smaller histograms are unreliable, so their distance check is skipped.
    guard_words: int = 50
    guard_chars: int = 200
    # A language's common words are its most frequent short alphabetic words.
    common_words: int = 24
    max_word_chars: int = 4
    # Number of largest languages used as fallbacks for a wrong label. Their common words must reach
    # this share of all words, or any text without common words would match them and pass.
    stand_ins: int = 8
    min_stand_in_share: float = 0.15


def fit_reference_distributions(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit reusable reference distributions on the ``text`` and ``lang`` columns of a corpus.

    Returns one row per ``lang`` that has words: its word count (``size``), its ``common_words``,
    their ``word_shares`` followed by the combined share of all other words, and the ``char_shares``
    per character class. ``char_shares`` is null if none of its documents passes the word rules.
    """
    with scratch_space(docs.sparkSession) as scratch:
        references = _build_word_references(docs, rules, scratch)
        profiles = _build_document_profiles(docs, references, rules, scratch)
        return materialize(_with_char_shares(references, profiles))


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate the quality rules on each row, by default with references fitted on ``docs``.

    Returns ``doc_id`` with ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a trigram that occurs more than once). ``base_failed`` is true if a text is too short or too
    repetitive. ``kept`` is true if it passes those base rules and neither its ``word_distance`` nor
    its ``char_distance`` exceeds the limit.

    Null text is treated as empty and has null distances. A null ``lang`` is its own language. If
    ``references`` lacks a document's ``lang``, its distances are null and only base rules apply.
    """
    scratch = ScratchDirectory(docs.sparkSession)
    should_fit = references is None
    references = (
        _build_word_references(docs, rules, scratch)
        if should_fit
        else scratch.save(references)
    )
    profiles = _build_document_profiles(docs, references, rules, scratch)
    if should_fit:
        references = scratch.save(_with_char_shares(references, profiles))
    exceeds_limit = _exceeds_distance_limit(
        "char", lit(_NUM_CHAR_CLASSES), rules.max_char_distance, rules.guard_chars
    )
    is_kept = (col("plausible") & ~exceeds_limit).alias("kept")
    return _with_char_distance(profiles, references, rules).select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        is_kept,
        "word_distance",
        "char_distance",
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / (prob + other_prob))).otherwise(
            0.0
        )

    terms = zip_with(p, q, lambda a, b: kl_term(a, b) + kl_term(b, a))
    return sqrt(greatest(_array_sum(terms) / 2, lit(0.0)))


def _build_word_references(
    docs: DataFrame, rules: QualityRules, scratch: ScratchDirectory
) -> DataFrame:
    """Build the references without ``char_shares``. Long words are counted in a single bucket."""
    word = when(length("word") <= rules.max_word_chars, col("word")).alias("word")
    occurrences = docs.select("lang", explode(words(col("text"))).alias("word"))
    counts = scratch.save(occurrences.groupBy(col("lang"), word).count())
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words_df = (
        counts.filter(col("word").rlike(r"^[\p{L}\p{M}]+\z"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= rules.common_words)
        .groupBy(_language_join_key())
        .agg(
            sort_array(collect_list(struct("rank", "word", "count"))).alias("commonest")
        )
    )
    top_words = coalesce("commonest", array())
    total_words = col("size")
    bins = array_append(
        top_words["count"], (total_words - _array_sum(top_words["count"])).cast("long")
    )
    shares = transform(bins, lambda count: count / total_words).alias("word_shares")
    references = scratch.save(
        counts.groupBy(_language_join_key())
        .agg(F.sum("count").alias("size"))
        .join(top_words_df, "language", "left")
        .select(
            "language.lang",
            total_words,
            top_words["word"].alias("common_words"),
            shares,
        )
    )
    scratch.release(counts)
    return references


def _build_document_profiles(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute all metrics that need the text. ``plausible`` means a document passes the word rules.

    The result is materialized because Spark would otherwise push a later filter down into these
    steps and recompute each array for every element of the next one.
    """
    df = docs.select("doc_id", "lang", text_or_empty().alias("text"))
    df = _with_repeated_word_count(
        _with_counts(_with_word_distance(df, references, rules))
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    exceeds_limit = _exceeds_distance_limit(
        "word", size("word_shares"), rules.max_word_distance, rules.guard_words
    )
    flag_columns = base_failed.alias("base_failed"), (
        ~base_failed & ~exceeds_limit
    ).alias("plausible")
    metric_columns = *_COUNT_COLUMNS, "n_chars", "classes", "word_distance"
    return scratch.save(df.select("doc_id", "lang", *metric_columns, *flag_columns))


def _with_counts(df: DataFrame) -> DataFrame:
    lines = F.filter(split("text", "\n"), has_word)
    df = df.withColumns(
        {"rare": regexp_replace("text", _COMMON_CHARS_PATTERN, ""), "lines": lines}
    )
    counts = {
        "n_chars": length("text"),
        "n_rare": length("rare"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("rare", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    df = df.withColumns({name: count.cast("long") for name, count in counts.items()})
    rare_class_counts = [
        regexp_count("rare", lit(pattern)) for pattern in _RARE_CHAR_CLASSES
    ]
    df = df.withColumn("named", array(*rare_class_counts, "n_symbols"))
    other_class_counts = array(
        col("n_rare") - _array_sum(col("named")).cast("long"),
        col("word_chars") - col("n_rare"),
        col("n_chars") - col("word_chars"),
    )
    return df.withColumn("classes", concat("named", other_class_counts))


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by sorting position-tagged trigrams so that duplicates are adjacent.

    A cheap first pass compares hashes; a second compares the words of the few remaining candidates.
    """

    def trigram_at(index: Column) -> list[Column]:
        return [get("words", index + offset) for offset in range(3)]

    def hash_trigram(word: Column, index: Column) -> Column:
        return shiftleft(xxhash64(word, *trigram_at(index)[1:]), 32) + index

    def format_trigram(entry: Column) -> Column:
        index = entry.bitwiseAND(2**31 - 1).cast("int")
        return concat_ws(" ", *trigram_at(index), index.cast("string"))

    def find_duplicates(column: str, key_fn: Callable[[Column], Column]) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(column, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

        return F.filter(column, is_duplicate)

    def get_word_positions(entry: Column) -> Column:
        index = substring_index(entry, " ", -1).cast("int")
        return array(index, index + 1, index + 2)

    start_words = F.slice("words", 1, greatest(size("words") - 2, lit(0)))
    candidates = find_duplicates("hashed", lambda entry: shiftright(entry, 32))
    duplicates = find_duplicates(
        "spelled", lambda entry: substring_index(entry, " ", 3)
    )
    repeated_positions = array_distinct(
        flatten(transform(duplicates, get_word_positions))
    )
    return (
        df.withColumn("hashed", sort_array(transform(start_words, hash_trigram)))
        .withColumn("spelled", sort_array(transform(candidates, format_trigram)))
        .withColumn("n_repeat_words", size(repeated_positions).cast("long"))
    )


def _with_word_distance(
    df: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add ``words`` and ``word_distance``, using one bin per common word and one for the rest."""

    def count_occurrences(word: Column) -> Column:
        position = array_position("present", word).cast("int")
        return when(
            position > 0, get("firsts", position) - get("firsts", position - 1)
        ).otherwise(0)

    def compute_distance(common_words: Column, expected_shares: Column) -> Column:
        counts = transform(common_words, count_occurrences)
        counts = array_append(
            counts, (col("n_words") - _array_sum(counts)).cast("long")
        )
        return jensen_shannon_distance(
            transform(counts, lambda n: n / col("n_words")), expected_shares
        )

    fallbacks = _get_fallback_references(references, rules)
    fallback_words = lit([row.common_words for row in fallbacks]).cast(
        "array<array<string>>"
    )
    fallback_shares = lit([row.word_shares for row in fallbacks]).cast(
        "array<array<double>>"
    )
    vocabulary = sorted({word for row in fallbacks for word in row.common_words})
    # Use a hash set lookup first, and scan an array only for words outside the fallback vocabulary.
    extra_words = F.filter("common_words", lambda word: ~word.isin(vocabulary))
    references = references.withColumn("further_words", extra_words)

    def is_common(word: Column) -> Column:
        return word.isin(vocabulary) | array_contains("further_words", word)

    first_positions = transform("present", lambda word: array_position("common", word))
    own_lang_distance = compute_distance(col("common_words"), col("word_shares"))
    min_distance = least(
        own_lang_distance,
        array_min(zip_with(fallback_words, fallback_shares, compute_distance)),
    )
    is_measurable = col("word_shares").isNotNull() & (col("n_words") > 0)
    return (
        _join_language_reference(
            df, references, "common_words", "word_shares", "further_words"
        )
        .withColumn("words", words(col("text")))
        .withColumn("n_words", size("words").cast("long"))
        .withColumn("common", sort_array(F.filter("words", is_common)))
        .withColumn("present", array_distinct("common"))
        .withColumn(
            "firsts", array_append(first_positions, (size("common") + 1).cast("long"))
        )
        .withColumn("word_distance", when(is_measurable, min_distance))
    )


def _with_char_distance(
    profiles: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    fallback_shares = [
        row.char_shares
        for row in _get_fallback_references(references, rules)
        if row.char_shares
    ]
    reference_shares = array_append(
        lit(fallback_shares).cast("array<array<double>>"), col("char_shares")
    )
    shares = transform("classes", lambda count: count / col("n_chars"))
    min_distance = array_min(
        transform(
            reference_shares, lambda expected: jensen_shannon_distance(shares, expected)
        )
    )
    is_measurable = col("char_shares").isNotNull() & (col("n_chars") > 0)
    df = _join_language_reference(profiles, references, "char_shares")
    return df.withColumn("char_distance", when(is_measurable, min_distance))


def _with_char_shares(references: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``char_shares`` from ``plausible`` documents only, so noise cannot skew the reference."""
    class_shares = (
        F.sum(col("classes")[i]) / F.sum("n_chars") for i in range(_NUM_CHAR_CLASSES)
    )
    valid_profiles = profiles.filter(
        col("plausible") & col("word_distance").isNotNull()
    )
    shares_df = valid_profiles.groupBy(_language_join_key()).agg(
        array(*class_shares).alias("char_shares")
    )
    return (
        references.select("*", _language_join_key())
        .join(shares_df, "language", "left")
        .drop("language")
    )


def _join_language_reference(
    df: DataFrame, references: DataFrame, *columns: str
) -> DataFrame:
    df = df.select("*", _language_join_key())
    lookup_df = references.select(_language_join_key(), *columns)
    return join_salted(
        df, lookup_df, ["language"], spread_by="doc_id", how="left"
    ).drop("language")


def _get_fallback_references(references: DataFrame, rules: QualityRules) -> list[Row]:
    eligible_df = references.filter(
        1 - element_at("word_shares", -1) >= rules.min_stand_in_share
    )
    return eligible_df.orderBy(desc("size"), "lang").limit(rules.stand_ins).collect()


def _language_join_key() -> Column:
    """Wrap ``lang`` in a struct to get a null-safe join key."""
    return struct("lang").alias("language")


def _exceeds_distance_limit(
    unit: str, num_bins: Column, limit: float, min_samples: int
) -> Column:
    """Check if a distance exceeds ``limit``, allowing for sampling noise.

    With ``n`` observations, noise alone gives a squared distance of ``0.18 (num_bins - 1) / n``.
    """
    sample_size = col(f"n_{unit}s")
    distance = col(f"{unit}_distance")
    exceeds_limit = distance**2 > limit**2 + try_divide(
        0.18 * (num_bins - 1), sample_size
    )
    return coalesce((sample_size >= min_samples) & exceeds_limit, lit(False))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
