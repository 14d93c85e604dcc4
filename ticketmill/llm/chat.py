"""Convert conversations to prefix-target training examples using only DataFrame functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from ticketmill.llm.copies import split_copies_into_chunks
from ticketmill.llm.text import text_or_empty

# Output size is quadratic in conversation length, so split a conversation's examples across tasks.
EXAMPLES_PER_TASK = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    These markers and the ``reserved`` strings are control strings. Inside a role or text, each is
    escaped with a backslash after its first character, in addition to any already there. This
    prevents content from being parsed as a marker, leaves other text unchanged, and is reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or special_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped: a control string has two characters or more, "
                    "no backslash, and no control string's first character further on."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return regexp_replace(text, self._openers(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return regexp_replace(text, self._openers(r"\\++") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(body: Column) -> Column:
            header = substring_index(body, self.text_start, 1)
            role = substring_index(header, self.turn_start, -1)
            text = substring_index(body, self.text_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _openers(self, backslashes: str) -> str:
        """Build a regex capturing a control string's first character if ``backslashes`` follows."""
        patterns = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self.controls
        )
        return f"({'|'.join(patterns)})"


def build_prefix_target_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    target_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` reply, with all preceding turns as context.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each example has ``conv_id``,
    ``example_no`` (zero-based), ``n_turns``, the formatted ``text``, the loss mask range
    ``[loss_start, loss_end)`` in zero-based code points, and ``is_last``, which flags the
    conversation's final example. The mask covers only the last reply, plus its end marker if
    ``train_turn_end`` is set.

    Turns after the last reply carry no training signal. With ``keep_unanswered`` they are emitted
    as an extra example with an empty mask, so conversations can be reconstructed from the examples.

    Rows are ordered by ``turn``, nulls last, then by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. The last example contains the whole conversation, so it must fit in a string.
    """
    transcripts = _format_transcripts(
        turns, template, target_role, train_turn_end, keep_unanswered
    )
    num_examples = size("examples")
    chunk_start = col("first").cast("int")
    chunk = F.slice("examples", chunk_start + 1, EXAMPLES_PER_TASK)
    example_no = chunk_start + col("position")
    return (
        split_copies_into_chunks(
            transcripts, "conv_id", num_examples, EXAMPLES_PER_TASK
        )
        .select("*", posexplode(chunk).alias("position", "example"))
        .select(
            "conv_id",
            example_no.alias("example_no"),
            "example.n_turns",
            left("transcript", col("example.end").cast("int")).alias("text"),
            "example.loss_start",
            "example.loss_end",
            (example_no == num_examples - 1).alias("is_last"),
        )
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(substring("text", start + 1, end - start))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse examples and summarise the model inputs and training targets per conversation.

    ``n_turns`` and ``turns_sha256`` (over role, line feed, text, line feed per turn) are parsed
    from the last example. ``loss_chars`` and ``loss_sha256`` cover the text in all loss masks,
    in order. ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = examples.select(
        "conv_id",
        struct("example_no", extract_loss_text(template).alias("text")).alias("reply"),
        length("text").alias("chars"),
        when(col("is_last"), template.parse(col("text"))).alias("turns"),
    ).withColumns(
        {"count": array_size("turns"), "hash": sha2(array_join(lines, ""), 256)}
    )
    loss_text = array_join(sort_array(collect_list("reply"))["text"], "")
    return (
        parsed.drop("turns")
        .repartition("conv_id")
        .groupBy("conv_id")
        .agg(
            F.max("count").cast("long").alias("n_turns"),
            F.max("hash").alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
    )


def _format_transcripts(
    turns: DataFrame,
    template: ChatTemplate,
    target_role: str,
    train_turn_end: bool,
    keep_unanswered: bool,
) -> DataFrame:
    """Format each conversation once and collect the prefix and mask offsets of its ``examples``."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_start, text_start, turn_end = map(lit, template.controls[:3])
    role = template.escape(col("role"))
    body = col("body")
    turns_with_offsets = (
        turns.select(
            "conv_id", "turn", *(text_or_empty(c).alias(c) for c in ("role", "text"))
        )
        .repartition("conv_id")
        .withColumn("body", template.escape(col("text")))
        .withColumn("formatted", concat(turn_start, role, text_start, body, turn_end))
        .withColumn("n_turns", row_number().over(turn_window))
        .withColumn("end", F.sum(length("formatted")).over(cumulative_window))
        .withColumn("is_final", lead("role").over(turn_window).isNull())
    )
    is_reply = col("role") == target_role
    text_end = col("end") - len(template.turn_end)
    mask = {
        "loss_start": text_end - length(body),
        "loss_end": col("end") if train_turn_end else text_end,
    }
    bounds = (
        when(is_reply, offset).otherwise(col("end")).alias(name)
        for name, offset in mask.items()
    )
    ends_example = is_reply | (col("is_final") & lit(keep_unanswered))
    example = when(ends_example, struct("n_turns", "end", *bounds))
    formatted = sort_array(collect_list(struct("n_turns", "formatted")))["formatted"]
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(formatted, "").alias("transcript"),
        sort_array(collect_list(example)).alias("examples"),
    )
