"""Expected-value and round-trip tests for prefix-target examples, using synthetic conversations."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from tests.comparison import collect_sorted_tuples
from tests.llm import corpus
from ticketmill.llm.chat import (
    ChatTemplate,
    audit_examples,
    extract_loss_text,
    build_prefix_target_examples,
)

SCHEMA = "conv_id long, turn long, role string, text string, end string, body string"
ROLES = "system", "user", "assistant", "user", "assistant", "user"
CONVERSATION_TURNS = [
    (1, n, role, text) for n, (role, text) in enumerate(zip(ROLES, "S😀ABCD"))
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    examples = build_prefix_target_examples(
        corpus.table(spark, SCHEMA, reversed(CONVERSATION_TURNS))
    )
    first = "<|turn|>system<|text|>S</s><|turn|>user<|text|>😀</s><|turn|>assistant<|text|>A</s>"
    second = first + "<|turn|>user<|text|>B</s><|turn|>assistant<|text|>C</s>"
    assert collect_sorted_tuples(examples) == [
        (1, 0, 3, first, 77, 78, False),
        (1, 1, 5, second, 132, 133, True),
    ]
    assert not corpus.has_python_operator(examples)


def test_can_train_on_end_marker_and_keep_unanswered_turns(spark):
    turns = corpus.table(spark, SCHEMA, CONVERSATION_TURNS)
    examples = build_prefix_target_examples(
        turns, train_turn_end=True, keep_unanswered=True
    )
    assert collect_sorted_tuples(examples.select("n_turns", extract_loss_text())) == [
        (3, "A</s>"),
        (5, "C</s>"),
        (6, ""),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "[b]", "<|c|>", ())]
)
def test_adversarial_and_long_conversations_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        *template.controls,
        *"<[\\\n😀$",
        "/s>",
        "|turn|>",
        "|a|>",
        "INST]",
        "b]",
        "word ",
    ]
    rows, expected = [], []
    for conv_id, n_turns in enumerate([1, 2, 3, 5, 8] * 8 + [150]):
        roles = rng.choices(
            ["user", "assistant", "assistant", template.text_start, ""], k=n_turns
        )
        turns = [
            (role, "".join(rng.choices(fragments, k=rng.randrange(9))))
            for role in roles
        ]
        rows += [(conv_id, turn_no, *turn) for turn_no, turn in enumerate(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, n_turns, sha256(transcript), len(loss_text), sha256(loss_text))
        )
    rng.shuffle(rows)
    turns = corpus.table(spark, SCHEMA, rows)
    audit = audit_examples(
        build_prefix_target_examples(turns, template, keep_unanswered=True), template
    )
    assert [row[:5] for row in collect_sorted_tuples(audit)] == expected


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    long_text = "x" * 300_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", long_text),
        (None, 1, None, None),
    ]
    rows += [(None, 2, "assistant", "twice")] * 2
    examples = build_prefix_target_examples(
        corpus.table(spark, SCHEMA, rows), keep_unanswered=True
    )
    transcript = f"\n\nuser\n{long_text}\n" + "assistant\ntwice\n" * 2 + "user\nlast\n"
    actual = collect_sorted_tuples(
        audit_examples(examples), "conv_id", "turns_sha256", "loss_chars", "n_examples"
    )
    assert actual == [(None, sha256(transcript), 10, 3)]


def test_returns_no_examples_for_empty_input_or_no_replies(spark):
    for rows in ([], CONVERSATION_TURNS[:2]):
        assert audit_examples(
            build_prefix_target_examples(corpus.table(spark, SCHEMA, rows))
        ).isEmpty()


def test_only_control_strings_are_escaped(spark):
    escaped = ChatTemplate().escape(lit(r"a < b[0] \n </s> <\/s> [INST]"))
    assert collect_sorted_tuples(spark.range(1).select(escaped)) == [
        (r"a < b[0] \n <\/s> <\\/s> [\INST]",)
    ]


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_start="<<SYS>>")
