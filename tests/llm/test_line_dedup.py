"""Tests for fuzzy line deduplication against brute-force and hand-computed results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_sorted_tuples
from tests.llm import corpus
from tests.shuffles import get_shuffle_stats, capture_saved_table_plans
from ticketmill.llm import queries
from ticketmill.llm.line_dedup import MinHash, dedup_lines

RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_removed"


def expected_texts(rows):
    first_positions = {}
    for doc_id, text in rows:
        for line_number, line in enumerate(text.split("\n")):
            first_positions.setdefault(line, (doc_id, line_number))
    shingle_sets = {
        position: {line[n : n + 5] for n in range(len(line) - 4)}
        for line, position in first_positions.items()
    }
    retained_positions = set(
        corpus.find_connected_components(
            shingle_sets, corpus.brute_force_similar_pairs(shingle_sets, "0.8")
        ).values()
    )
    return [
        (
            doc_id,
            "\n".join(
                x
                for n, x in enumerate(text.split("\n"))
                if (doc_id, n) in retained_positions
            ),
        )
        for doc_id, text in rows
    ]


def test_matches_brute_force_when_clusters_span_many_tiles(spark, no_broadcasts):
    rng = random.Random(2)
    lines = [
        corpus.generate_text(rng, rng.randint(1, 40), rng.choice(["aa", "cc"]))
        for _ in range(100)
    ]
    for n_words, n_variants in ((12, 150), (30, 80), *[(20, 3)] * 20):
        base = corpus.generate_text(rng, n_words, "bb")
        lines += [
            corpus.apply_random_edits(rng, base, rng.randint(0, 3))
            for _ in range(n_variants)
        ]
    for _ in range(30):
        lines.append(corpus.apply_random_edits(rng, lines[-1], 1))
    lines += ["Accept all cookies"] * 200
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::90])) for n in range(90)]
    deduped = dedup_lines(corpus.documents(spark, rows), chunk_texts=16)
    assert collect_sorted_tuples(deduped, "doc_id", "text") == expected_texts(rows)


def test_handles_edge_case_rows(spark):
    full_line = "abcdefghijklmnopqrstuvwx"
    long_line = corpus.generate_text(random.Random(0), 40_000)
    cases = [
        ((None, "hi"), ("hi", 1, 0)),
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 1, 0)),
        ((3, "hi\n\n \nho\nho\n"), ("\n \nho\n", 6, 2)),
        ((4, "hi"), ("", 1, 1)),
        # Sharing 16 of 20 shingles meets the threshold exactly; sharing 15 falls below it.
        (
            (5, f"{full_line}\n{full_line[:20]}\n{full_line[5:]}"),
            (f"{full_line}\n{full_line[5:]}", 3, 1),
        ),
        ((6, "😀 twice\nho"), ("😀 twice", 2, 1)),
        ((6, "😀 twice\nho"), ("😀 twice", 2, 1)),
        ((7, f"{long_line}\n{long_line} and more"), (long_line, 2, 1)),
        ((8, "again\n" * 20_000), ("again\n", 20_001, 19_999)),
    ]
    docs = corpus.documents(spark, [row for row, _ in cases])
    deduped = dedup_lines(docs)
    assert deduped.columns == [*docs.columns, "n_lines", "n_removed"]
    assert collect_sorted_tuples(deduped, *RESULT_COLUMNS) == [
        (row[0], *expected) for row, expected in cases
    ]


def test_sample_output_lines_are_a_unique_subset_of_input(
    spark, sample_dir, sample_docs
):
    before = dict(collect_sorted_tuples(sample_docs, "doc_id", "text"))
    after = dict(
        collect_sorted_tuples(
            queries.fuzzy_line_dedup(spark, sample_dir), "doc_id", "text"
        )
    )
    output_lines = [
        line for text in after.values() for line in text.split("\n") if line
    ]
    distinct_input_lines = {
        line for text in before.values() for line in text.split("\n")
    }
    assert after.keys() == before.keys()
    assert (
        len(output_lines) == len(set(output_lines))
        and set(output_lines) < distinct_input_lines
    )
    assert len(output_lines) > 0.9 * len(distinct_input_lines)


@pytest.mark.parametrize("shared", [16, 80, 800])
def test_lsh_banding_achieves_theoretical_recall(shared):
    rng = random.Random(shared)
    minhash = MinHash()
    n_unique = shared // 8
    lines = []
    for _ in range(2000):
        text = "".join(
            chr(rng.randrange(0x400, 0x500)) for _ in range(shared + 2 * n_unique + 4)
        )
        lines += [text[n_unique:], text[:-n_unique]]
    keys = minhash.band_keys(pa.array(lines))[0].reshape(2000, 2, -1)
    assert (keys[:, 0] == keys[:, 1]).any(axis=1).mean() >= minhash.recall(0.8) - 0.01
    assert len(np.unique(keys[:, 0])) == keys[:, 0].size


def test_candidate_lines_are_shuffled_only_twice(spark, no_broadcasts, monkeypatch):
    line = corpus.generate_text(random.Random(4), 60)
    plan_nodes = capture_saved_table_plans(monkeypatch)
    deduped = dedup_lines(corpus.documents(spark, [(1, f"{line}\n{line}!"), (2, line)]))
    assert collect_sorted_tuples(deduped, "doc_id", "text") == [(1, line), (2, "")]
    assert (
        sum(n for columns, n in get_shuffle_stats(plan_nodes) if "STRING" in columns)
        == 2 * 2
    )
