"""Format conversations for training and parse them back, without Python UDFs.

A conversation is rendered as ``<s>`` followed by ``<|role|>user<|content|>Hello</s>`` per turn.
Control strings in roles and text are reversibly escaped, so content cannot inject a turn.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from claimroles.llm.columns import extract_spans, sanitize_text
from claimroles.llm.content_parts import PartVisitor, escape, build_part, unescape

BEGIN = "<s>"
ROLE = "<|role|>"
CONTENT = "<|content|>"
END = "</s>"


def add_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` as a single text part."""
    return turns.withColumn("parts", array(build_part("text", text=col("text"))))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Build one training record per conversation from ``(conv_id, turn, role, parts)`` rows.

    A record has ``conv_id``, ``segment``, the ``formatted`` text, ``loss_spans`` over the content
    of the ``trained_roles`` (code point and byte offsets, end-exclusive), the ``attachments`` in
    placeholder order, and ``attachment_tokens``, the number of tokens they expand to.

    Each record is held in a single row and built by a single task. For unbounded conversations,
    such as bot logs, ``turns_per_segment`` splits them into consecutive records by turn number.

    Null turn numbers sort last, ties are broken by role and then content, and duplicate rows are
    kept as separate turns. Null roles and content are treated as empty. Rows with a null
    ``conv_id`` form one conversation. Text is never truncated, other columns are ignored, and an
    empty input produces no records.
    """
    segment = floor(col("turn") / turns_per_segment) if turns_per_segment else lit(0)
    flattened_df = turns.select(
        "conv_id",
        segment.cast("bigint").alias("segment"),
        "turn",
        sanitize_text("role").alias("role"),
        visitor.flatten(col("parts")).alias("flat"),
    )
    content = col("flat.content")
    attachments = col("flat.attachments")
    rendered = concat(lit(ROLE), escape(col("role")), lit(CONTENT), content, lit(END))
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "flat"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    offsets_df = flattened_df.withColumns(
        {
            "number": row_number().over(turn_window),
            "end": F.sum(length(rendered)).over(cumulative_window)
            + len(BEGIN)
            - len(END),
            "byte_end": F.sum(octet_length(rendered)).over(cumulative_window)
            + len(BEGIN)
            - len(END),
        }
    )

    start = col("end") - length(content)
    end_marker_length = len(END) if train_on_end else 0
    span = struct(
        start.alias("start"),
        (col("end") + end_marker_length).alias("end"),
        (col("byte_end") - octet_length(content)).alias("byte_start"),
        (col("byte_end") + end_marker_length).alias("byte_end"),
    )
    shifted_attachments = transform(
        attachments, lambda item: item.withField("start", item["start"] + start)
    )
    turn = struct(
        "number",
        rendered.alias("text"),
        when(col("role").isin(list(trained_roles)), span).alias("span"),
        shifted_attachments.alias("attachments"),
    )
    records = offsets_df.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    all_attachments = flatten("turns.attachments")
    n_tokens = aggregate(
        all_attachments["n_tokens"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return records.select(
        "conv_id",
        "segment",
        concat(lit(BEGIN), array_join("turns.text", "")).alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
        all_attachments.alias("attachments"),
        n_tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, CONTENT, 1), ROLE, -1)
        text = substring_index(turn, CONTENT, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        F.filter(split(formatted, END), lambda turn: turn != ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each loss span."""
    return transform(extract_spans(formatted, loss_spans), unescape)


def audit_records(records: DataFrame) -> DataFrame:
    """Parse the records and compute counts and checksums to reconcile against the source."""
    formatted = col("formatted")
    parsed_df = records.select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
        "attachment_tokens",
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "attachment_tokens",
    )
