"""Tests for the byte network's numerical correctness and the classifier's held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.comparison import records, collect_sorted_tuples
from tests.llm import corpus
from ticketmill.llm import byte_network, queries
from ticketmill.llm.quality_classifier import train_quality_model


def shouted(text):
    return "!! ".join(text.upper().split())


@given(st.lists(st.integers(0, 700), min_size=1, max_size=5))
def test_chunks_cover_every_sliding_window(lengths):
    texts = [random.Random(length).randbytes(length) for length in lengths]
    chunks, counts = byte_network.split_into_chunks(texts)

    def get_windows(symbols):
        return set(
            zip(*(symbols[offset:] for offset in range(byte_network.FILTER_BYTES)))
        )

    for text, text_chunks in zip(texts, np.split(chunks, np.cumsum(counts))):
        chunk_windows = set().union(
            *(get_windows(chunk[chunk < 256].tolist()) for chunk in text_chunks)
        )
        assert chunk_windows == get_windows(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = byte_network.init_network()
    network = byte_network.ByteNetwork(
        *(w + rng.normal(scale=0.1, size=w.shape) for w in initial_network)
    )
    texts = [rng.bytes(300), b"short", b""]
    labels = np.array([1, 0, 1])

    def compute_loss(model):
        scores = model.predict(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = network.gradients(*byte_network.split_into_chunks(texts), labels)
    for name, weights, gradient in zip(network._fields, network, gradients):
        perturbation = rng.normal(scale=1e-7, size=weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_scores_full_texts_and_handles_edge_case_rows(spark):
    rng = random.Random(9)
    rows = [
        (n, (str if n % 2 else shouted)(corpus.generate_text(rng, 60)))
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (0, 1),
        (70, None),
        (None, 1),
        (71, 1),
        (72, 5),
    ]
    docs = corpus.documents(
        spark, [*rows, rows[0], (70, "a"), (71, None), (72, "b"), (None, "c")]
    )
    labels = corpus.table(spark, "doc_id long, quality int", labels)
    model = train_quality_model(docs, labels, steps=100)
    retrained_model = train_quality_model(docs.repartition(5), labels, steps=100)
    assert all(map(np.array_equal, model.network, retrained_model.network))

    clean_text = corpus.generate_text(rng, 2000)
    texts = [
        clean_text,
        f"{clean_text} {shouted(corpus.generate_text(rng, 30_000))}",
        *corpus.EDGE_CASE_TEXTS,
    ]
    eval_docs = corpus.documents(spark, enumerate(texts))
    scores = [
        score
        for _, score in collect_sorted_tuples(
            eval_docs.select("doc_id", model.score(col("text")))
        )
    ]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores)
    filtered = model.keep_good(eval_docs)
    assert filtered.columns == eval_docs.columns
    assert collect_sorted_tuples(filtered, "doc_id") == [
        (n,) for n, score in enumerate(scores) if score >= 0.3
    ]


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        byte_network, "fit", lambda texts, *_: sample_sizes.append(len(texts))
    )
    docs = corpus.documents(spark, [(n, "x" * 100) for n in range(50)])
    labels = docs.select("doc_id", lit(1).alias("quality"))
    train_quality_model(docs, labels, max_documents=20)
    train_quality_model(docs, labels, max_bytes=750)
    assert sample_sizes == [20, 7]


def test_model_trained_without_labels_scores_one_half(spark):
    docs = corpus.documents(spark, [(1, "text")])
    model = train_quality_model(
        docs, corpus.table(spark, "doc_id long, quality int", [])
    )
    assert collect_sorted_tuples(docs.select(model.score(col("text")))) == [(0.5,)]


def test_accuracy_on_held_out_sample_labels(spark, sample_dir, sample_docs):
    labels = dict(
        collect_sorted_tuples(
            queries.read(spark, sample_dir, "labels"), "doc_id", "quality"
        )
    )
    scored = records(queries.quality_scores(spark, sample_dir))
    assert len(scored) == sample_docs.count()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored
    )
    held_out = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) > 0.95
    )
