"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining
0.4 is sampled without replacement: each document has an inclusion probability ``p`` and a uniform
random number ``u``, and documents are selected in ascending order of
``(u / (1 - u)) / (p / (1 - p))``. The sample size is fixed in words rather than documents, because
targets are word counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ticketmill.llm.copies import replicate_rows
from ticketmill.llm.text import document_key, text_or_empty, word_count
from ticketmill.operators.joins import join_summary
from ticketmill.session import ScratchDirectory, materialize, scratch_space

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the total word count is allocated to the sources in proportion to ``weights``.
    This is either a mapping, where missing sources have weight 0, or a list that is cycled over the
    sources sorted by name (nulls last). Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources. A source's sampled word count
    deviates from its target by at most half the size of one of its documents.

    Within a source, inclusion probabilities are proportional to ``preference``, flattened just
    enough that none exceeds 1. The default is the logarithm of the word count, which slightly
    favours full texts over stubs. Null, negative and non-finite preferences are treated as 0.

    Returns one row per row of ``docs``, with ``doc_id``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words), ``source``, ``copies`` and the ``inclusion`` probability of the
    last copy. A null source is treated like any other source. Null texts have no words, and texts
    without words are never selected. Duplicate rows are sampled independently. The plan is
    deterministic for the same rows and ``seed``, and empty input gives an empty plan.
    """
    plan = _build_mix_plan(docs, weights, budget, max_copies, preference, seed)
    sampled_words = (col("copies") * col("size")).alias("taken")
    columns = (
        "size",
        "source_size",
        "target",
        sampled_words,
        "stratum.source",
        "copies",
        "inclusion",
    )
    return plan.select("document.doc_id", *columns)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample and replicate the rows of ``docs`` according to :func:`plan_mix`.

    All columns are preserved. Rows with the same ``doc_id``, text and source are collapsed to one
    representative row, which receives their combined copy count.
    """
    join_keys = ["document", "stratum"]
    plan = _build_mix_plan(docs, weights, budget, max_copies, preference, seed).filter(
        "copies > 0"
    )
    plan = materialize(plan.groupBy(*join_keys).agg(F.sum("copies").alias("copies")))
    sampled_docs = (
        docs.select(
            struct("*").alias("row"),
            document_key().alias("document"),
            _source_join_key(),
        )
        .withColumn(
            "repeat_no",
            row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
        )
        .filter("repeat_no = 1")
        .join(plan, join_keys)
    )
    return replicate_rows(sampled_docs, "document", col("copies")).select("row.*")


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    preference: Column | None,
    seed: int,
) -> DataFrame:
    with scratch_space(docs.sparkSession) as scratch:
        sizes = scratch.save(
            _with_random_draws(_compute_document_sizes(docs, preference), seed)
        )
        # Sum as decimals so that the result does not depend on row order.
        weighted_sum = F.sum(
            (col("size") * col("preference")).cast("decimal(38, 9)")
        ).cast("double")
        sources = sizes.groupBy("stratum").agg(
            count("*").alias("documents"),
            F.sum("size").alias("source_size"),
            try_divide(weighted_sum, F.sum("size")).alias("mean_preference"),
            F.max("preference").alias("max_preference"),
        )
        sources = scratch.save(_with_weights(scratch, scratch.save(sources), weights))
        sources = sources.withColumn(
            "target", _target_word_count(sources, budget, max_copies)
        )
        plan = join_summary(
            sizes, sources, ["stratum"], count="documents", spread_by="draw"
        )

        sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        plan = plan.withColumn("certain", floor(sampling_rate))
        plan = plan.withColumn(
            "inclusion", _inclusion_probability(sampling_rate - col("certain"))
        )
        draw = col("draw")
        inclusion = col("inclusion")
        rank = try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)
        plan = plan.withColumn("rank", coalesce(rank, lit(float("inf"))))
        plan = _with_exclusive_prefix_sum(
            scratch, plan, ["stratum"], ["rank", "draw"], col("size")
        )

        remaining_words = col("target") - col("certain") * col("source_size")
        is_sampled = col("total_before") + col("size") / 2 < remaining_words
        copies = when(
            col("size") > 0, col("certain") + is_sampled.cast("int")
        ).otherwise(0)
        columns = "document", "stratum", "size", "source_size", "target", "inclusion"
        return materialize(plan.select(*columns, copies.alias("copies")))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("stratum")


def _compute_document_sizes(docs: DataFrame, preference: Column | None) -> DataFrame:
    size = word_count(text_or_empty())
    preference = log1p(size) if preference is None else preference.cast("double")
    sizes = docs.select(
        document_key().alias("document"),
        _source_join_key(),
        size.alias("size"),
        preference.alias("given"),
    )
    is_valid = (col("given") > 0) & (col("given") < float("inf"))
    cleaned_preference = when(is_valid, col("given")).otherwise(0.0)
    return sizes.withColumn("preference", cleaned_preference).drop("given")


def _with_random_draws(sizes: DataFrame, seed: int) -> DataFrame:
    """Add a uniform random ``draw`` in (0, 1), numbering duplicate rows so each gets its own."""
    numbered = replicate_rows(
        sizes.groupBy(*sizes.columns).count(), "document", col("count")
    )
    row_hash = xxhash64(lit(seed), "document", "copy_no")
    draw = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    return numbered.select(*sizes.columns, draw.alias("draw"))


def _with_weights(
    scratch: ScratchDirectory, sources: DataFrame, weights: Weights
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [((source,), float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "stratum struct<source: string>, weight double"
        )
        return sources.join(weights_df, "stratum", "left").fillna({"weight": 0.0})
    order_cols = [col("stratum.source").asc_nulls_last()]
    numbered = _with_exclusive_prefix_sum(scratch, sources, [], order_cols, lit(1))
    weight_idx = (col("total_before") % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_idx)
    return numbered.select(*sources.columns, weight.alias("weight"))


def _target_word_count(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Compute each source's target word count by water-filling.

    The number of words per unit of weight is raised until no additional source reaches its cap.
    """
    size = col("source_size")
    weight = col("weight")
    max_words = (size * max_copies).cast("double")
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 15)"))),
        ).first()
        if not uncapped_weight:
            break
        next_level = (total_words * budget - capped_words * max_copies) / float(
            uncapped_weight
        )
        if next_level <= level:
            break
        level = next_level
    return least(weight * level, max_words)


def _inclusion_probability(fraction: Column) -> Column:
    """Return probabilities, linear in preference, that sample ``fraction`` of words on average."""
    mean = col("mean_preference")
    proportional_slope = try_divide(fraction, mean)
    max_slope = try_divide(
        1 - fraction, greatest(col("max_preference") - mean, lit(0.0))
    )
    adjustment = least(proportional_slope, max_slope) * (col("preference") - mean)
    return least(
        greatest(fraction + coalesce(adjustment, lit(0.0)), lit(0.0)), lit(1.0)
    )


def _with_exclusive_prefix_sum(
    scratch: ScratchDirectory,
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    value: Column,
) -> DataFrame:
    """Add ``total_before``, the sum of ``value`` over the preceding rows of the same group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned and
    summed within each partition, so only a group's partition totals are shuffled to one task.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = scratch.save(partitioned)
    key_cols = [*group_cols, "range_no"]
    frame = Window.unboundedPreceding, -1
    offset_window = (
        Window.partitionBy(lit(0), *group_cols).orderBy("range_no").rowsBetween(*frame)
    )
    local_window = (
        Window.partitionBy(*key_cols).orderBy(*order_cols).rowsBetween(*frame)
    )
    totals = partitioned.groupBy(*key_cols).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *key_cols, F.sum("total").over(offset_window).alias("offset")
    )
    prefix_sum = coalesce("offset", lit(0)) + coalesce(
        F.sum(value).over(local_window), lit(0)
    )
    return (
        partitioned.join(offsets, key_cols)
        .withColumn("total_before", prefix_sum)
        .drop("range_no", "offset")
    )
