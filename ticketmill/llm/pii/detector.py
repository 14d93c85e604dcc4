"""Train a PII classifier on candidate spans, then detect and redact PII with it."""

import functools
import operator
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from ticketmill.llm.pii.candidates import PII_KINDS, features, generate_candidates
from ticketmill.llm.text import document_key, assign_fold
from ticketmill.session import scratch_space

SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, proven: boolean, score: double>>"
)
_CANDIDATE_THRESHOLDS = [step / 20 for step in range(1, 20)]


@dataclass(frozen=True)
class PiiDetector:
    """Gradient-boosted ``trees`` as SQL over the feature columns, with a threshold per PII kind."""

    trees: tuple[str, ...]
    thresholds: Mapping[str, float]

    def score(self) -> Column:
        """Return the probability that a candidate is PII, computed from its feature columns."""
        margin = functools.reduce(operator.add, map(expr, self.trees), lit(0.0))
        return 1 / (1 + exp(-2 * margin))

    def find_spans(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with a ``spans`` column of the PII detected in each full ``text``.

        Each span has its ``kind``, ``start`` and ``end`` (zero-based code point offsets, end
        exclusive), its ``score``, and a ``proven`` flag for format validation. Proven spans are
        always included, even if they overlap. Any other candidate is included if its score reaches
        its kind's threshold and no included span contains it. Spans are sorted by start, then kind.

        All rows are preserved, including duplicates. A null or empty text gets an empty array, and
        an existing ``spans`` column is replaced.
        """
        thresholds = lit([float(self.thresholds[kind]) for kind in PII_KINDS])
        kind_index = array_position(lit(list(PII_KINDS)), col("kind")).cast("int")
        span_window = Window.partitionBy("document").orderBy(
            "start", desc("end"), desc("proven"), desc("score"), "generator"
        )
        max_prev_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = struct("kind", "start", "end", "proven", "score").alias("span")
        sorted_spans = sort_array(collect_list(struct("start", kind_index, span)))[
            "span"
        ]
        spans_by_doc = (
            generate_candidates(docs.select(document_key().alias("document"), "text"))
            .withColumns(features())
            .withColumn("score", when(col("proven"), 1.0).otherwise(self.score()))
            .withColumn("selected", col("score") >= element_at(thresholds, kind_index))
            .withColumn("end", when(col("selected"), col("end")))
            .withColumn("covered", max_prev_end)
            .filter(col("proven") | (col("end") > coalesce("covered", lit(0))))
            .groupBy("document")
            .agg(sorted_spans.alias("spans"))
        )
        input_cols = (
            col("row")[name].alias(name) for name in docs.drop("spans").columns
        )
        return (
            docs.select(struct("*").alias("row"), document_key().alias("document"))
            .join(spans_by_doc, "document", "left")
            .select(
                *input_cols,
                coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans"),
            )
        )


def train_detector(
    annotated: DataFrame,
    n_trees: int = 16,
    max_depth: int = 6,
    false_negative_cost: float = 3.0,
) -> PiiDetector:
    """Train on texts with a ``doc_id`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    The trees are fitted on three quarters of the texts. The rest are held out to pick each kind's
    lowest-cost threshold, where a missed span costs ``false_negative_cost`` times as much as a false
    positive. A kind with no positive held-out examples is only reported through format validation.
    """
    labels = annotated.select(document_key().alias("document"), inline("spans"))
    labels = labels.select(
        "document", "kind", "start", "end", lit(1.0).alias("label")
    ).distinct()
    feature_cols = features()
    with scratch_space(annotated.sparkSession) as scratch:
        examples = scratch.save(
            generate_candidates(
                annotated.select(document_key().alias("document"), "text")
            )
            .filter("NOT proven")
            .join(labels, ["document", "kind", "start", "end"], "left")
            .withColumns(feature_cols)
            .select(
                "document.doc_id",
                "kind",
                zeroifnull("label").alias("label"),
                *feature_cols,
            )
        )
        is_held_out = assign_fold(4).eqNullSafe(0)
        tree_exprs = _fit_boosted_trees(
            examples.filter(~is_held_out), list(feature_cols), n_trees, max_depth
        )
        detector = PiiDetector(tree_exprs, dict.fromkeys(PII_KINDS, 1.0))
        scored = examples.filter(is_held_out).select(
            "kind", "label", detector.score().alias("score")
        )
        return replace(
            detector,
            thresholds=detector.thresholds
            | _calibrate_thresholds(scored, false_negative_cost),
        )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """

    def merge_span(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        extended = last.withField("end", greatest(last.end, span.end))
        preceding = F.slice(merged, 1, size(merged) - 1)
        return when(span.start < last.end, array_append(preceding, extended)).otherwise(
            array_append(merged, span)
        )

    def replace_spans(merged: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(merged, index - 1).end)
            prefix = substring(text, prev_end + 1, span.start - prev_end)
            return concat(prefix, lit("["), upper(span.kind), lit("]"))

        suffix = substr(text, zeroifnull(try_element_at(merged, lit(-1)).end) + 1)
        return concat(array_join(transform(merged, redact_segment), ""), suffix)

    return aggregate(
        spans.cast(SPANS_SCHEMA), array().cast(SPANS_SCHEMA), merge_span, replace_spans
    )


def _fit_boosted_trees(
    examples: DataFrame, feature_names: list[str], n_trees: int, max_depth: int
) -> tuple[str, ...]:
    """Fit the trees and compile them to SQL, so scoring needs neither the model nor vectors."""
    if examples.isEmpty():
        return ()
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        examples
    )
    model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.5, seed=0
    ).fit(vectors)
    return tuple(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Recursively convert the next subtree in a tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line):
        left = _tree_to_sql(lines, feature_names)
        _ = next(lines)
        right = _tree_to_sql(lines, feature_names)
        return f"IF({feature_names[int(split[1])]} <= {split[2]}D, {left}, {right})"
    return f"{line.removeprefix('Predict: ')}D"


def _calibrate_thresholds(
    scored: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the lowest-cost threshold per kind, breaking ties by closeness to 0.5."""
    is_selected = col("score") >= col("threshold")
    label = col("label")
    cost = when(is_selected, 1 - label).otherwise(false_negative_cost * label)
    sort_key = struct("cost", F.abs(col("threshold") - 0.5), "threshold")
    return dict(
        scored.withColumn("threshold", explode(lit(_CANDIDATE_THRESHOLDS)))
        .groupBy("kind", "threshold")
        .agg(F.sum(cost).alias("cost"), F.max(label).alias("seen"))
        .filter("seen > 0")
        .groupBy("kind")
        .agg(F.min(sort_key)["threshold"])
        .collect()
    )
