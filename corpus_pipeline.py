"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, so any intermediate result can be persisted and inspected.
Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ticketmill.llm import queries
from ticketmill.llm.jaccard_join import drop_near_duplicates
from ticketmill.llm.line_dedup import dedup_lines
from ticketmill.llm.mixing import mix_sources
from ticketmill.llm.packing import build_packed_sequences
from ticketmill.llm.text import has_word
from ticketmill.llm.workspace import Workspace, corpus_settings
from ticketmill.sources.filesystem import escape_glob
from ticketmill.sources.versions import VersionedFolder


def drop_poor_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with the quality classifier, keeping all of them if there are no labels.

    The prediction depends only on the full text, so duplicate rows are kept or dropped together.
    Null text is treated as empty.
    """
    return queries.train_holdout_quality_model(spark, docs, data_dir).keep_good(docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicate lines and drop documents that lose all their words as a result.

    ``n_chars`` is recomputed from the new text. Text that was already null or blank is unchanged.
    Among similar lines, the first by ``doc_id`` (nulls first) is kept in every copy of its row.
    """
    other_columns = struct("*").dropFields("text").alias("row")
    deduped = dedup_lines(docs.select("doc_id", "text", other_columns))
    updated_columns = {"text": col("text"), "n_chars": length("text")}
    columns = (
        updated_columns.get(field.name, col("row")[field.name])
        .cast(field.dataType)
        .alias(field.name)
        for field in docs.schema
    )
    return deduped.filter((col("n_removed") == 0) | has_word(col("text"))).select(
        *columns
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    The first document in each group by ``doc_id`` (nulls first) is kept, and duplicate rows
    collapse to one. Null and blank texts never match.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight.

    Null is treated as a separate source, duplicate rows count individually, and documents with no
    words are dropped.
    """
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return one row per training sequence, with the IDs and texts of its documents.

    Duplicate rows are all packed. Texts over the maximum sequence length are cut to fit, and texts
    with no words are dropped.
    """
    return build_packed_sequences(docs)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_similar_documents),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    workspace = Workspace(spark)
    docs = source_docs = queries.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = workspace.save(stage(spark, docs, data_dir)), docs
        if previous_docs is not source_docs:
            workspace.release(previous_docs)
    return docs


def run_resumably(spark: SparkSession, data_dir: str, stages_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output in ``stages_dir``.

    An interrupted run resumes after the last completed stage; partially written tables are ignored.
    Checkpoints are never overwritten, so use a new ``stages_dir`` if the corpus changes.
    """
    checkpoints = VersionedFolder(spark, stages_dir)
    stage_paths = {version.label: version.path for version in checkpoints.versions()}
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        if name not in stage_paths:
            with checkpoints.new_version("stage", name) as version:
                result = stage(spark, docs, data_dir)
                with corpus_settings(spark):
                    result.write.parquet(version.path)
            stage_paths[name] = version.path
        docs = spark.read.parquet(escape_glob(stage_paths[name]))
    return docs
