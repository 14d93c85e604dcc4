"""Unsupervised extraction of recurring complaints from ticket descriptions.

Descriptions mix the complaint with boilerplate (greetings, sign-offs and pasted logs) that is even
more frequent. Unlike boilerplate, a complaint is sometimes the entire description. A *theme* is
therefore a frequent phrase with its stop words removed. Phrases are excluded if they appear
standalone too rarely for their frequency, contain only generic words, or extend a more frequent
theme by one word.
"""

from collections.abc import Set

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    col,
    count,
    count_if,
    explode,
    flatten,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from ticketmill.functions.measures import percentage, sums
from ticketmill.functions.text import clauses, words
from ticketmill.functions.times import truncate_to_month, parse_timestamp
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import join_summary
from ticketmill.operators.precedence import (
    ASCENDING,
    DESCENDING,
    first_per_key,
    get_latest_tickets,
)
from ticketmill.session import ScratchDirectory

_LANGUAGES = ("spanish", "english")
# Stop words that are kept because they change the meaning of a complaint.
_NEGATIONS = {"no", "sin", "not"}
# Generic ticket vocabulary that does not identify a specific problem.
DOMAIN_STOP_WORDS = frozenset(
    "ayer hoy urgente favor gracias ayuda revisar funciona da error fallo problema comportamiento "
    "extraño yesterday today urgent please thanks help check works working problem issue".split()
)
MIN_TICKETS = 5
MIN_STANDALONE_SHARE = 0.005
_TICKET_COLUMNS = ("incident_code", "month_year", "inc_type")


def assign_ticket_themes(
    raised_rows: DataFrame,
    min_tickets: int = MIN_TICKETS,
    min_standalone_share: float = MIN_STANDALONE_SHARE,
    domain_stop_words: Set[str] = DOMAIN_STOP_WORDS,
) -> DataFrame:
    """Return each ticket with its month, cause and most specific ``theme`` (null if none matches).

    A theme must occur in at least ``min_tickets`` tickets and be the only clause in approximately
    ``min_standalone_share`` of them or more. If several match, themes that have appeared standalone
    take precedence, then the one with the lowest support.
    """
    scratch = ScratchDirectory(raised_rows.sparkSession)
    tickets = scratch.save(_with_phrases(get_latest_tickets(raised_rows)))
    occurrences = tickets.withColumn("theme", explode("phrases"))
    is_clause = array_contains("clauses", col("theme"))
    phrase_counts = occurrences.groupBy("theme").agg(
        count("*").alias("support"),
        count_if(is_clause).alias("as_clause"),
        count_if(is_clause & (size("clauses") == 1)).alias("standalone"),
    )
    specific_words = array_except(
        split("theme", " "), lit(sorted(domain_stop_words | _NEGATIONS))
    )
    complaint_phrases = scratch.save(
        phrase_counts.filter((col("support") >= min_tickets) & (col("as_clause") > 0))
        .filter(col("standalone") + 1 > col("support") * min_standalone_share)
        .filter(size(specific_words) > 0)
    )
    themes = _drop_phrase_variants(complaint_phrases).withColumn(
        "alone", col("standalone") > 0
    )
    themes = scratch.save(themes)
    occurrences = occurrences.select(*_TICKET_COLUMNS, "theme")
    matches = join_summary(
        occurrences, themes, ["theme"], count="support", spread_by="incident_code"
    )
    specificity_order = {"alone": DESCENDING, "support": ASCENDING, "theme": ASCENDING}
    candidates = union_all(matches, tickets.select(*_TICKET_COLUMNS))
    return first_per_key(candidates, ["incident_code"], specificity_order).select(
        *_TICKET_COLUMNS, "theme"
    )


def summarise_themes_by_month(tickets: DataFrame) -> DataFrame:
    """Count tickets per theme and month, and measure how well the known causes cover each theme.

    ``main_cause_pct`` is the percentage of a theme's tickets that have its most frequent cause. A
    low value means no cause fits the theme; a high value means it is a subcategory of that cause.
    """
    theme_window = Window.partitionBy("theme")
    has_cause = col("inc_type").isNotNull()
    tickets_per_cause = F.sum(when(has_cause, col("tickets"))).over(
        Window.partitionBy("theme", "inc_type")
    )
    return (
        tickets.groupBy("theme", "month_year", "inc_type")
        .agg(count("*").alias("tickets"), F.min("incident_code").alias("example_code"))
        .withColumn("theme_tickets", F.sum("tickets").over(theme_window))
        .withColumn("filed", tickets_per_cause)
        .withColumn("main", F.max(struct("filed", "inc_type")).over(theme_window))
        .groupBy("theme", "month_year", "theme_tickets", "main")
        .agg(
            *sums("tickets"),
            F.sum(when(has_cause, 0).otherwise(col("tickets"))).alias(
                "tickets_without_cause"
            ),
            F.min("example_code").alias("example_code"),
        )
        .select(
            "theme",
            "month_year",
            "tickets",
            "tickets_without_cause",
            "example_code",
            "theme_tickets",
            col("main.inc_type").alias("main_cause"),
            percentage("main.filed", "theme_tickets").alias("main_cause_pct"),
        )
    )


def _drop_phrase_variants(phrases: DataFrame) -> DataFrame:
    """Drop phrases that extend a more frequent clause by one leading or trailing word."""
    base_phrases = phrases.selectExpr("theme AS core", "as_clause AS core_as_clause")
    subphrases = phrases.withColumn(
        "core", explode(_clause_variants(split("theme", " ")))
    )
    variants = subphrases.join(base_phrases, "core").filter(
        "core_as_clause > as_clause"
    )
    return phrases.join(variants.select("theme"), "theme", "anti")


def _with_phrases(tickets: DataFrame) -> DataFrame:
    """Extract each ticket's ``clauses`` as strings and the distinct ``phrases`` they contain."""
    stop_words = {
        w
        for language in _LANGUAGES
        for w in StopWordsRemover.loadDefaultStopWords(language)
    }
    excluded_words = sorted(stop_words - _NEGATIONS)

    def extract_content_words(clause: Column) -> Column:
        return F.filter(words(clause), lambda word: ~word.isin(excluded_words))

    tokenized_clauses = transform(
        clauses("incident_description"), extract_content_words
    )
    return (
        tickets.withColumn(
            "clauses", F.filter(tokenized_clauses, lambda clause: size(clause) > 0)
        )
        .withColumn("month_year", truncate_to_month(parse_timestamp("creation_tstamp")))
        .select(
            *_TICKET_COLUMNS,
            array_distinct(flatten(transform("clauses", _clause_variants))).alias(
                "phrases"
            ),
            transform("clauses", lambda clause: array_join(clause, " ")).alias(
                "clauses"
            ),
        )
    )


def _clause_variants(clause: Column) -> Column:
    """Return the clause text and, for three or more words, variants without the first or last word.

    This lets "since yesterday the printer jams" match "the printer jams".
    """
    full_text = array_join(clause, " ")
    subphrases = [
        array_join(F.slice(clause, start, size(clause) - 1), " ") for start in (1, 2)
    ]
    return when(size(clause) >= 3, array(full_text, *subphrases)).otherwise(
        array(full_text)
    )
