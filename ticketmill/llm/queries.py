"""Queries that run each corpus operator on its table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from ticketmill.llm.jaccard_join import find_similarity_components
from ticketmill.llm.language_id import train_language_filters
from ticketmill.llm.line_dedup import dedup_lines
from ticketmill.llm.mixing import plan_mix
from ticketmill.llm.packing import pack_documents
from ticketmill.llm.pii.detector import train_detector
from ticketmill.llm.pii.examples import generate_synthetic_examples
from ticketmill.llm.quality_classifier import (
    THRESHOLD,
    QualityModel,
    train_quality_model,
)
from ticketmill.llm.quality_rules import apply_quality_rules
from ticketmill.llm.text import assign_fold
from ticketmill.llm.top_k import quantize, top_k
from ticketmill.session import scratch_space
from ticketmill.sources.filesystem import escape_glob
from ticketmill.sources.tables import get_table_path

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(escape_glob(get_table_path(data_dir, table)))


def train_holdout_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on ``docs``, holding out the labels of one of five folds."""
    return train_quality_model(
        docs, read(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 words and return their placements."""
    return pack_documents(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the format-validated ones."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read(spark, data_dir, "documents")
    with scratch_space(spark) as scratch:
        detector = train_detector(scratch.save(generate_synthetic_examples(docs)))
    validated_spans = F.filter("spans", lambda span: span.proven)
    return detector.find_spans(docs).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag the holdout set."""
    docs = read(spark, data_dir, "documents")
    score = train_holdout_quality_model(spark, docs, data_dir).score(col("text"))
    scored = docs.select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    return plan_mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language, and ``kept`` flag."""
    return apply_quality_rules(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two folds and holding out the third."""
    docs = read(spark, data_dir, "documents")
    is_held_out = assign_fold(3) == 1
    prediction = train_language_filters(docs.filter(~is_held_out)).identify(col("text"))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(queries, vectors, 5)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines from each document."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_similarity_components(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
