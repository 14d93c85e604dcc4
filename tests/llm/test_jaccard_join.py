"""Tests for the Jaccard similarity join and its helpers against brute-force references."""

import random
import string
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm import corpus
from tests.shuffles import get_shuffle_stats, capture_saved_table_plans
from ticketmill.llm import buckets, queries, signature_tree
from ticketmill.llm.jaccard_join import (
    Router,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from ticketmill.llm.tiles import TokenSets

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = corpus.split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def expected_components(rows, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = corpus.find_connected_components(
        shingle_sets, corpus.brute_force_similar_pairs(shingle_sets, threshold)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def rows():
    """Rows with a large near-duplicate cluster, an edit chain, a shared prefix, duplicates and edge cases."""
    rng = random.Random(1)
    base = corpus.generate_text(rng, 120)
    prefix = corpus.generate_text(rng, 60)
    texts = [
        corpus.apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(150)
    ]
    texts.append(corpus.generate_text(rng, 150))
    for _ in range(40):
        texts.append(corpus.apply_random_edits(rng, texts[-1], 2))
    texts += [
        f"{prefix} {corpus.generate_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ]
    texts += [corpus.generate_text(rng, rng.randint(1, 8)) for _ in range(40)]
    texts += [
        base.upper(),
        base.replace(" ", "\n\t"),
        "É b",
        "é b",
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    ("width", "threshold", "chunk_texts"), [(4, "0.85", 8), (2, "0.5", 1024)]
)
def test_components_match_brute_force(
    spark, no_broadcasts, rows, width, threshold, chunk_texts
):
    result = find_similarity_components(
        corpus.documents(spark, rows), width, float(threshold), chunk_texts
    )
    assert collect_sorted_tuples(result) == expected_components(rows, width, threshold)


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, rows):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    expected_pairs = corpus.brute_force_similar_pairs(
        {first_id_by_text[text]: shingles(text, 5) for _, text in rows}, "0.8"
    )
    expected_pairs |= {
        (first_id_by_text[t], n): 1
        for n, t in rows
        if first_id_by_text[t] != n and corpus.split_words(t)
    }
    result = find_similar_pairs(corpus.documents(spark, rows), chunk_texts=16)
    assert_same_rows(
        collect_sorted_tuples(result),
        [(*pair, float(similarity)) for pair, similarity in expected_pairs.items()],
    )


def test_sample_components_match_brute_force(spark, sample_dir, sample_docs):
    expected = expected_components(
        collect_sorted_tuples(sample_docs, "doc_id", "text"), 4, "0.85"
    )
    assert collect_sorted_tuples(queries.jaccard_classes(spark, sample_dir)) == expected


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(24)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:20], words[5:])
    )
    rows = [
        (3, full_text),
        (2, at_threshold),
        (4, below_threshold),
        (4, below_threshold),
        (4, "x"),
        (None, "y"),
        (1, "y"),
    ]
    docs = corpus.documents(spark, [*rows, (5, None), (6, None)])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [
        (None, "y"),
        (2, at_threshold),
        (4, below_threshold),
        (4, "x"),
        (5, None),
        (6, None),
    ]
    assert collect_sorted_tuples(deduped, "doc_id", "text") == expected


def test_shuffles_only_candidate_texts_and_only_twice(
    spark, no_broadcasts, monkeypatch
):
    rng = random.Random(2)
    texts = [corpus.generate_text(rng, 100) for _ in range(60)]
    near_duplicates = texts[:20] + [f"{text} end" for text in texts[:20]]
    rows = list(enumerate(near_duplicates * 3 + texts[20:]))
    plan_nodes = capture_saved_table_plans(monkeypatch)
    result = find_similarity_components(corpus.documents(spark, rows))
    assert collect_sorted_tuples(result) == expected_components(rows, 5, "0.8")
    assert sum(
        n for columns, n in get_shuffle_stats(plan_nodes) if "STRING" in columns
    ) == 2 * len(near_duplicates)


def test_corpus_is_shingled_once_for_counts_and_once_for_routing_keys(
    spark, monkeypatch
):
    rng, common_bitmaps = random.Random(3), []
    footer = " ".join(f"w{n}" for n in range(12))
    rows = list(
        enumerate(
            [f"{n} {footer}" for n in range(30)] + [corpus.generate_text(rng, 50), None]
        )
    )

    def spy_router(width, threshold, common):
        common_bitmaps.append(common.value)
        return Router(width, threshold, common)

    monkeypatch.setattr("ticketmill.llm.jaccard_join.Router", spy_router)
    plan_nodes = capture_saved_table_plans(monkeypatch)
    result = find_similarity_components(corpus.documents(spark, rows))
    assert collect_sorted_tuples(result) == expected_components(rows, 5, "0.8")
    arrow_inputs = [
        node.child().schema().fieldNames()
        for node in plan_nodes
        if "Arrow" in node.nodeName()
    ]
    assert sum("text" in list(columns) for columns in arrow_inputs) == 2
    assert np.bitwise_count(common_bitmaps[0].view(np.uint64)).sum() == len(
        shingles(footer, 5)
    )


def test_rows_with_null_or_duplicate_ids_are_matched_by_text(spark, no_broadcasts):
    text_a, text_b = (" ".join(f"{letter}{n}" for n in range(24)) for letter in "ab")
    rows = [
        (None, text_a),
        (None, text_a),
        (1, f"{text_a} end"),
        (1, text_b),
        (1, text_b),
        (1, None),
    ]
    rows += [(2, f"{text_b} end"), (3, text_b), (None, "")]
    expected = [
        (None, 20, None),
        (None, 20, None),
        (1, 21, None),
        (1, 20, 1),
        (1, 20, 1),
    ]
    expected += [(1, 0, 1), (2, 21, 1), (3, 20, 1), (None, 0, None)]
    assert_same_rows(
        collect_sorted_tuples(
            find_similarity_components(corpus.documents(spark, rows))
        ),
        expected,
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_components(corpus.documents(spark, []), threshold=0)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.sampled_from(["0.3", "0.8", "1"]),
)
def test_dual_tree_traversal_matches_brute_force(sets, threshold):
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    tile = TokenSets.of(tokens, np.array([len(token_set) for token_set in sets]))
    left, right = np.split(np.arange(len(sets)), [len(sets) // 3 + 1])
    matches = signature_tree.join(tile, left, right, Fraction(threshold))
    similar_pairs = corpus.brute_force_similar_pairs(dict(enumerate(sets)), threshold)
    expected = {
        (a, b, len(sets[a] & sets[b]))
        for a, b in similar_pairs
        if a in left and b in right
    }
    assert set(zip(*matches)) == expected


def test_traversal_prunes_most_pairs_at_internal_nodes(monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    duplicated_sets = np.repeat(
        rng.integers(2**63, size=(256, 50), dtype=np.uint64), 2, axis=0
    )
    original_surviving_pairs = signature_tree.surviving_pairs

    def spy_surviving_pairs(a, b, i, j, threshold):
        comparison_counts.append(len(i))
        return original_surviving_pairs(a, b, i, j, threshold)

    monkeypatch.setattr(signature_tree, "surviving_pairs", spy_surviving_pairs)
    all_indices = np.arange(512)
    tile = TokenSets.of(duplicated_sets.ravel(), np.full(512, 50))
    matches = signature_tree.join(tile, all_indices, all_indices, Fraction("0.8"))
    assert (matches.left != matches.right).sum() == 256
    assert sum(comparison_counts) < 0.02 * 512**2 / 2


@settings(deadline=None, max_examples=150)
@given(st.integers(1, 300), st.sampled_from(["0.4", "0.8", "0.85", "1"]), st.randoms())
def test_texts_at_threshold_share_a_routing_key(n_shared, threshold, rng):
    min_similarity = Fraction(threshold)
    n_different = int(n_shared / min_similarity) - n_shared
    salt = rng.random()
    words = [f"{salt}-{n}" for n in range(n_shared + n_different)]
    n_left_only = rng.randint(0, n_different)
    texts = pa.array(
        [" ".join(words[: n_shared + n_left_only]), " ".join(words[n_left_only:])]
    )
    common = SimpleNamespace(value=np.full(2**18, rng.getrandbits(63)))
    keys, counts = Router(1, min_similarity, common).keys(texts)
    assert set(keys[: counts[0]]) & set(keys[counts[0] :])


def test_hot_key_sends_only_three_entries_to_its_shard():
    keys = np.array([7] * 1000 + [2**63], np.uint64)
    packed = buckets.pack_by_shard(keys, np.arange(1001), shards=4).to_pylist()
    sizes = {row["shard"]: len(row["keys"]) // 8 for row in packed}
    assert {shard: size for shard, size in sizes.items() if shard >= 0} == {0: 3, 2: 1}
    assert sum(sizes.values()) == 1001
