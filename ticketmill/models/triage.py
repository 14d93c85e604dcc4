"""Text classification to predict a new ticket's cause and support team.

The naive Bayes model is stored as a table with one row per co-occurring term and label. Training
is an aggregation and scoring is a join, so there is no limit on the number of terms or labels.
Terms are deduplicated per ticket so that a pasted log does not outweigh the complaint itself.
"""

import functools
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    lit,
    log,
    log1p,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from ticketmill.functions.text import words
from ticketmill.functions.times import timestamp_ntz_literal
from ticketmill.models import evidence
from ticketmill.operators.joins import prepare_lookup
from ticketmill.operators.precedence import get_latest_tickets
from ticketmill.session import ScratchDirectory, run_concurrently

cloudpickle.register_pickle_by_value(evidence)

_SMOOTHING = 0.5
# Approximate number of term occurrences per block. A task holds one block in memory at a time.
_BLOCK_TERMS = 250_000
_ROUTING_FIELDS = ("inc_category", "client_loc")
# Words in a sentence are highly correlated, so each routing field is weighted as several terms.
_FIELD_WEIGHT = 4


def infer_causes(raised_rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the cause of each ticket that has none or was uploaded at or after ``cutoff``."""
    ranked = _rank_labels(raised_rows, "inc_type", _description_tokens(), cutoff, 1)
    return ranked.select(
        "incident_code", "inc_type", get("ranking", 0).alias("predicted_cause")
    )


def suggest_teams(
    closed_rows: DataFrame, cutoff: datetime, num_suggestions: int = 3
) -> DataFrame:
    """Rank the top teams for each ticket that has none or was uploaded at or after ``cutoff``."""
    field_terms = array_compact(
        array(*[concat(lit(f"{name}="), name) for name in _ROUTING_FIELDS])
    )
    terms = concat(
        _description_tokens(), flatten(array_repeat(field_terms, _FIELD_WEIGHT))
    )
    ranked = _rank_labels(closed_rows, "support_group", terms, cutoff, num_suggestions)
    suggested_groups = col("ranking").alias("suggested_groups")
    return ranked.select("incident_code", "support_group", suggested_groups)


def _description_tokens() -> Column:
    return array_distinct(words("incident_description"))


def _rank_labels(
    df: DataFrame, label: str, terms: Column, cutoff: datetime, top: int
) -> DataFrame:
    """Train on labelled tickets uploaded before ``cutoff`` and return the rest with a ``ranking``.

    Candidate labels are those that share a term with the ticket, plus the ``top`` most frequent.
    """
    spark = df.sparkSession
    scratch = ScratchDirectory(df.sparkSession)
    is_training = col(label).isNotNull() & (
        col("modified_at") < timestamp_ntz_literal(cutoff)
    )
    tickets = scratch.save(
        get_latest_tickets(df).select(
            "incident_code",
            label,
            terms.alias("terms"),
            is_training.alias("is_example"),
        )
    )
    training_df = tickets.filter("is_example").withColumnRenamed(label, "label")
    scoring_df = tickets.filter("NOT is_example")
    count_exprs = count("*").alias("tickets"), F.sum(size("terms")).alias("label_terms")
    label_counts, weights = run_concurrently(
        spark,
        lambda: scratch.save(training_df.groupBy("label").agg(*count_exprs)),
        lambda: scratch.save(_term_log_likelihood_ratios(training_df)),
    )
    vocabulary_size = max(1, weights.select("term").distinct().count())
    priors = label_counts.select(
        "label",
        log("tickets").alias("prior"),
        log(col("label_terms") / _SMOOTHING + vocabulary_size).alias("dilution"),
    )
    top_labels = label_counts.orderBy(desc("tickets"), "label").limit(top)
    fallback = top_labels.select(lit(evidence.ANY_TICKET), "label", lit(0))
    model = (
        weights.union(fallback)
        .join(prepare_lookup(priors), "label")
        .groupBy("term")
        .agg(
            collect_list(struct("label", "weight", "prior", "dilution")).alias("labels")
        )
    )
    return _rank_in_blocks(scoring_df.drop("is_example"), model, top)


def _rank_in_blocks(tickets: DataFrame, model: DataFrame, top: int) -> DataFrame:
    """Score each ticket against ``model``, replacing its ``terms`` with a ``ranking`` of labels.

    Frequent terms co-occur with nearly every label, so a direct join would fan out to one row per
    ticket, term and label. Instead, tickets are hash-partitioned into blocks, and each block is
    cogrouped with one model row per distinct term, however many of its tickets contain that term.
    """
    parallelism = tickets.sparkSession.sparkContext.defaultParallelism
    output_schema = f"{tickets.drop('terms').schema.toDDL()}, ranking array<string>"
    tickets = tickets.withColumn("terms", array_append("terms", evidence.ANY_TICKET))
    total_terms = tickets.agg(zeroifnull(F.sum(size("terms")))).first()[0]
    block_id = pmod(
        xxhash64("incident_code"),
        lit(max(parallelism, 1 + total_terms // _BLOCK_TERMS)),
    )
    block_terms = tickets.select(
        block_id.alias("block"), explode("terms").alias("term")
    ).distinct()
    return (
        tickets.withColumn("block", block_id)
        .groupBy("block")
        .cogroup(block_terms.join(model, "term").groupBy("block"))
        .applyInArrow(functools.partial(evidence.rank_block, top=top), output_schema)
    )


def _term_log_likelihood_ratios(training_df: DataFrame) -> DataFrame:
    """Compute each term's smoothed log-likelihood ratio under a label, relative to an unseen term."""
    pairs = training_df.select("label", explode("terms").alias("term")).groupBy(
        "term", "label"
    )
    weight = F.round(log1p(count("*") / _SMOOTHING) / evidence.UNIT).cast("long")
    return pairs.agg(weight.alias("weight"))
