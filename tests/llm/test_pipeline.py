"""Tests for the corpus pipeline and its individual stages."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, explode, lit, raise_error

import corpus_pipeline
from tests.comparison import records, collect_sorted_tuples
from tests.llm import corpus
from ticketmill.llm.text import document_key
from ticketmill.session import materialize

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, row string"
)
LABEL_SCHEMA = "doc_id long, quality int"


def write(spark, data_dir, docs, labels):
    corpus.table(spark, DOCUMENT_SCHEMA, docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    corpus.table(spark, LABEL_SCHEMA, labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    texts = {
        n: "\n".join(corpus.generate_text(rng, 40) for _ in range(3)) for n in range(40)
    }
    low_quality = {
        n: "!! ".join(corpus.generate_text(rng, 80).upper().split())
        for n in range(40, 60)
    }
    duplicates = {
        60: texts[0],
        61: texts[1].split("\n")[0] + "\n" + corpus.generate_text(rng, 50),
        # Same words with different line breaks, so only the document-level join detects it.
        62: texts[2].replace("\n", " "),
    }
    edge_cases = dict(enumerate(corpus.EDGE_CASE_TEXTS, start=70)) | {
        None: corpus.generate_text(rng, 60)
    }
    rows = [
        (
            n,
            text,
            None,
            ("a", "b", None)[(n or 0) % 3],
            text and len(text) or None,
            "extra",
        )
        for n, text in (texts | low_quality | duplicates | edge_cases).items()
    ]
    labels = [
        (n, int(n not in low_quality)) for n in [*texts, *low_quality, *edge_cases]
    ]
    data_dir = write(spark, tmp_path, [*rows, rows[5]], labels)

    outputs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    _, filtered, line_deduped, doc_deduped, mixed = (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(output, "doc_id"))
        for output in outputs[:-1]
    )
    assert (
        filtered.keys() >= texts.keys() | duplicates.keys()
        and not filtered.keys() & low_quality.keys()
    )
    assert filtered - line_deduped == Counter([60])
    unique_line = duplicates[61].split("\n")[1]
    assert collect_sorted_tuples(
        outputs[2].filter("doc_id = 61"), "text", "n_chars"
    ) == [(unique_line, len(unique_line))]
    assert line_deduped - doc_deduped == Counter([5, 62])
    assert mixed.keys() < doc_deduped.keys() and 1 < max(mixed.values()) <= 3

    packed_lengths = Counter()
    for sequence in records(outputs[-1]):
        for doc_id, length in zip(sequence["doc_ids"], sequence["lengths"]):
            packed_lengths[doc_id] += length
    word_counts = {
        n: len(corpus.split_words(text))
        for n, text in collect_sorted_tuples(outputs[3], "doc_id", "text")
    }
    assert packed_lengths == {
        doc_id: copies * word_counts[doc_id] for doc_id, copies in mixed.items()
    }


@pytest.fixture
def odd_stage(spark, tmp_path):
    """Return a function that runs one stage on edge-case texts, a duplicate row and a null ID."""
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (3, corpus.EDGE_CASE_TEXTS[3]),
        (None, "no id"),
    ]
    docs = corpus.documents(spark, rows).withColumn("n_chars", F.length("text"))

    def run_stage(name):
        result = dict(corpus_pipeline.STAGES)[name](
            spark, docs, write(spark, tmp_path, [], [])
        )
        assert name == "best_fit_packing" or result.dtypes == docs.dtypes
        return docs, result

    return run_stage


@pytest.mark.parametrize("name", ["quality_classifier", "line_dedup"])
def test_valid_edge_case_rows_pass_through_unchanged(odd_stage, name):
    docs, result = odd_stage(name)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(docs)


def test_jaccard_join_drops_only_the_duplicate_edge_case_row(odd_stage):
    docs, result = odd_stage("jaccard_join")
    assert collect_sorted_tuples(result) == collect_sorted_tuples(docs.distinct())


def test_single_source_mix_emits_each_non_blank_edge_case_row_once(odd_stage):
    docs, result = odd_stage("source_mixing")
    assert collect_sorted_tuples(result) == [
        row for row in collect_sorted_tuples(docs) if corpus.split_words(row[1])
    ]


def test_packing_preserves_all_words_of_edge_case_rows(odd_stage):
    def count_words(texts):
        return Counter(
            word
            for (text,) in collect_sorted_tuples(texts)
            for word in corpus.split_words(text)
        )

    docs, result = odd_stage("best_fit_packing")
    assert count_words(result.select(explode("texts"))) == count_words(
        docs.select("text")
    )


def test_join_with_materialized_keys_reuses_document_partitioning(
    sample_docs, no_broadcasts
):
    texts = sample_docs.select(document_key().alias("document"), "text")
    joined = texts.repartition("document").join(
        materialize(texts.select("document")), "document"
    )
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    sequences = corpus_pipeline.run(spark, write(spark, tmp_path, [], []))
    assert sequences.isEmpty() and "doc_ids" in sequences.columns


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write(spark, tmp_path, [(1, "raw")], [])
    started_stages = []

    def make_stage(name):
        def append_stage_name(spark, docs, data_dir):
            started_stages.append(name)
            suffix = (
                raise_error("stopped") if started_stages == ["a", "b"] else lit(name)
            )
            return docs.withColumn("text", concat_ws(" ", "text", suffix))

        return name, append_stage_name

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stage, "abc")])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_resumably(spark, input_dir, tmp_path / "stages [1]")
    for _ in range(2):
        result = corpus_pipeline.run_resumably(
            spark, input_dir, tmp_path / "stages [1]"
        )
        assert collect_sorted_tuples(result, "text") == [
            ("raw a b c",)
        ] and started_stages == ["a", "b", "b", "c"]
