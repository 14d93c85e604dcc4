"""Generate candidate PII spans and compute their numeric features.

All patterns are possessive or bounded and only match from the start of a run. Matching therefore
takes linear time and does not grow the stack, however long the text or its alphanumeric runs are.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    forall,
    get,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

# Tie-break order for spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "account", "secret")
CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A rule that yields the leftmost non-overlapping matches of ``pattern`` as candidates.

    ``cue`` is a cheap prefilter regex that every match contains; texts without it are skipped. A
    match that passes the ``proves`` validator is confirmed as PII by its format alone.
    """

    kind: str
    cue: str
    pattern: str
    proves: Callable[[Column], Column] | None = None


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in ``value`` pass the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return coalesce(
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0, lit(False)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++"
_OBFUSCATED_EMAIL_PATTERN = (
    rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:\.{_LABEL})*+(?:{_DOT}{_LABEL})++"
)
_TOKEN_CHAR = r"[A-Za-z0-9_+/-]"

CANDIDATE_GENERATORS = (
    CandidateGenerator("email", "@", _EMAIL_PATTERN, lambda _: lit(True)),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator("email", r"dot[ \])]", _OBFUSCATED_EMAIL_PATTERN),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])"
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"(?<![\w+])\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+(?!\w)"
    ),
    CandidateGenerator(
        "account", "[0-9]", r"(?<![\w-])[0-9]{2,4}+(?:-[0-9]{2,4}+){2}(?![\w-])"
    ),
    CandidateGenerator(
        "account",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        rf"(?<!{_TOKEN_CHAR})(?=[A-Za-z_+/-]*+[0-9]){_TOKEN_CHAR}{{12,}}+",
    ),
)

# Context keywords that indicate either a kind of PII or a non-sensitive number.
_CONTEXT_WORDS = {
    "phone": "tel|phone|call|fax|mobile|cell|teléfono|téléphone|telefon",
    "card": "card|visa|mastercard|amex|tarjeta|carte|karte",
    "account": "ssn|social security|iban|account|cuenta|compte|konto",
    "secret": "password|passwd|pwd|secret|token|key|bearer|contraseña|passwort",
    "harmless": "order|invoice|ref|isbn|version|build|commit|checksum|sha|ticket|total|date|doi",
}
_SHAPE_PATTERNS = {
    "bracketed": r"^\(",
    "leading_zero": "^0",
    "has_year": "(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])",
    "hexadecimal": "^[0-9a-f]++$",
    "key_prefix": "^(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)",
}
_CHARACTER_CLASSES = {
    "digits": "[0-9]",
    "uppers": "[A-Z]",
    "lowers": "[a-z]",
    "spaces": " ",
    "dots": r"\.",
    "dashes": "-",
    "colons": ":",
}


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Extract candidate spans, which may overlap, from the ``text`` of each ``document``.

    Each candidate has its ``generator``, ``kind``, ``start`` and ``end`` (zero-based code point
    offsets, end exclusive), its ``value``, the context ``before`` and ``after`` it, and a ``proven``
    flag for format validation. Only matches and their context are shuffled, not the full text.
    """
    # Splitting on a pattern yields the gaps between matches, whose lengths give the match offsets.
    scans = (
        when(
            F.col("text").rlike(generator.cue),
            struct(
                regexp_extract_all("text", lit(generator.pattern), 0).alias("values"),
                split("text", generator.pattern).alias("gaps"),
            ),
        )
        for generator in CANDIDATE_GENERATORS
    )
    gap_before, gap_after = (
        get("scan.gaps", F.col("match_no") + offset) for offset in (0, 1)
    )
    cumulative_window = Window.partitionBy("document", "generator").orderBy("match_no")
    kind = get(
        lit([generator.kind for generator in CANDIDATE_GENERATORS]), F.col("generator")
    )
    format_checks = (
        when(F.col("generator") == i, generator.proves(F.col("value")))
        for i, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.proves
    )
    return (
        texts.select("document", posexplode(array(*scans)).alias("generator", "scan"))
        .select("*", posexplode("scan.values").alias("match_no", "value"))
        .select(
            *("document", "generator", "match_no", "value"),
            (length(gap_before) + length("value")).alias("advance"),
            right(gap_before, lit(CONTEXT_CHARS)).alias("before"),
            left(gap_after, lit(CONTEXT_CHARS)).alias("after"),
        )
        .repartition("document")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window).cast("int"))
        .withColumn("start", F.col("end") - length("value"))
        .withColumns({"kind": kind, "proven": coalesce(*format_checks, lit(False))})
        .drop("match_no", "advance")
    )


def features() -> dict[str, Column]:
    """Return the numeric feature columns used to score a candidate, keyed by name."""
    value = F.col("value")
    before = lower("before")
    after = F.col("after")
    group_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda run: length(run)
    )
    feature_cols = {
        **{
            f"by_generator_{i}": F.col("generator") == i
            for i in range(len(CANDIDATE_GENERATORS))
        },
        **{
            name: regexp_count(value, lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
        **{name: value.rlike(pattern) for name, pattern in _SHAPE_PATTERNS.items()},
        **{
            f"{category}_word_before": before.rlike(
                rf"(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"
            )
            for category, keywords in _CONTEXT_WORDS.items()
        },
        "length": length(value),
        "digit_groups": size(group_lengths),
        "first_group": try_element_at(group_lengths, lit(1)),
        "last_group": try_element_at(group_lengths, lit(-1)),
        "shortest_group": array_min(group_lengths),
        "luhn": passes_luhn(value),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "inside_word": before.rlike(r"[\p{L}/_]\z") | after.rlike(r"^[\p{L}/_]"),
    }
    return {
        name: coalesce(col.cast("double"), lit(0.0))
        for name, col in feature_cols.items()
    }
