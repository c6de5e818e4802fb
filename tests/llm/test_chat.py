"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from claimroles.llm import chat
from claimroles.llm.content_parts import PART_SCHEMA, PartVisitor
from tests.llm.helpers import has_python_operator, with_clashing_columns

TEXT_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
ADVERSARIAL_TEXTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<|role|>",
    "<|content|>",
    "<|image_1|>",
]
ADVERSARIAL_TEXTS += [
    "<",
    "[",
    "\\",
    "|",
    "/s>",
    "/INST]",
    "$1",
    "\n",
    " ",
    "é",
    "😀",
    "if a < b & c",
]


def text(value):
    return {"type": "text", "text": value}


def decode_records(records):
    formatted = col("formatted")
    columns = chat.parse_turns(formatted), chat.extract_loss_texts(
        formatted, col("loss_spans")
    )
    rows = records.select("conv_id", *columns).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in rows
    }


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        text("Compare é "),
        {"type": "image", "uri": "a.png", "width": 57, "height": 56},
        text(" with "),
        {"type": "document", "uri": "b.pdf", "pages": 3},
    ]
    answer = [{"type": "audio", "uri": "c.wav", "seconds": 1.01}, text("Done.")]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question)], PARTS_SCHEMA
    )

    records = chat.format_conversations(turns, train_on_end=True)

    [record] = records.collect()
    assert record.formatted == (
        "<s><|role|>user<|content|>Compare é <|image_1|> with <|document_2|></s>"
        "<|role|>assistant<|content|><|audio_1|>Done.</s>"
    )
    assert [(item.uri, item.n_tokens) for item in record.attachments] == [
        ("a.png", 6),
        ("b.pdf", 768),
        ("c.wav", 26),
    ]
    assert all(
        record.formatted.startswith(f"<|{a.type}_", a.start) for a in record.attachments
    )
    assert record.attachment_tokens == 800
    [span] = record.loss_spans
    assert record.formatted[span.start : span.end] == "<|audio_1|>Done.</s>"
    assert not has_python_operator(records)


def test_adversarial_text_round_trips_when_split_across_parts(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(300):
        turns = [
            (
                rng.choice(["user", "assistant", rng.choice(ADVERSARIAL_TEXTS)]),
                rng.choices(ADVERSARIAL_TEXTS, k=5),
            )
            for _ in range(3)
        ]
        rows += [
            (conv_id, n, role, list(map(text, parts)))
            for n, (role, parts) in enumerate(turns)
        ]
        joined = [(role, "".join(parts)) for role, parts in turns]
        expected[conv_id] = (
            joined,
            [content for role, content in joined if role == "assistant"],
        )

    records = chat.format_conversations(spark.createDataFrame(rows, PARTS_SCHEMA))

    assert decode_records(records) == expected
    for row in records.collect():
        assert [row.formatted.count(token) for token in ADVERSARIAL_TEXTS[:7]] == [
            3,
            1,
            0,
            0,
            3,
            3,
            0,
        ]


def test_plain_text_is_not_escaped(spark):
    code = r"if a < b && c[i] > 0: print('<p>\n</p>')"
    turns = chat.add_text_parts(
        spark.createDataFrame([(1, 0, "user", code)], TEXT_SCHEMA)
    )

    assert code in chat.format_conversations(turns).first().formatted


def test_edge_case_rows(spark):
    long_text = "é" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "assistant", "")] * 2 + [(None, 1, "assistant", long_text)]
    turns = with_clashing_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "parts", "flat", "segment"
    )

    assert decode_records(chat.format_conversations(chat.add_text_parts(turns))) == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], []),
        None: (
            [("assistant", ""), ("assistant", ""), ("assistant", long_text)],
            ["", "", long_text],
        ),
    }


@pytest.mark.parametrize(
    ("parts", "content", "tokens"),
    [
        (None, "", 0),
        ([None, {"type": "sticker", "text": "hi"}, {"type": None}], "hi", 0),
        (
            [{"type": "image"}, {"type": "audio", "seconds": 1e300}],
            "<|image_1|><|audio_2|>",
            2,
        ),
        (
            [{"type": "image", "width": 2**31 - 1, "height": 2**31 - 1}],
            "<|image_1|>",
            4096,
        ),
        ([{"type": "video", "seconds": 2.0}], "<|video_1|>", 600),
    ],
)
def test_edge_case_parts_with_custom_visitor(spark, parts, content, tokens):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, video):
            return video["seconds"] * 300

    turns = spark.createDataFrame([(1, 0, "user", parts)], PARTS_SCHEMA)

    [record] = chat.format_conversations(turns, VideoPartVisitor()).collect()

    assert record.formatted == f"<s><|role|>user<|content|>{content}</s>"
    assert record.attachment_tokens == tokens


def test_long_conversation_round_trips_with_and_without_segmentation(spark):
    turns = spark.range(50_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "repeat('é', 100) AS text"
    )

    def get_record_sizes(**options):
        records = chat.format_conversations(chat.add_text_parts(turns), **options)
        return [
            (row.n_turns, row.loss_chars)
            for row in chat.audit_records(records).collect()
        ]

    assert get_record_sizes() == [(50_000, 5_000_000)]
    assert get_record_sizes(turns_per_segment=10_000) == [(10_000, 1_000_000)] * 5


def test_empty_input(spark):
    records = chat.format_conversations(spark.createDataFrame([], PARTS_SCHEMA))

    assert chat.audit_records(records).collect() == []
