"""Tests that forced-boundary BPE encoding produces the same token IDs as the tokenizers library."""

import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimroles.errors import SettingError
from claimroles.llm import bpe
from claimroles.llm.codec import Codec
from claimroles.llm.tokenizer_files import TokenizerFile
from tests.llm.helpers import unpack_token_ids, with_clashing_columns

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic fragments that cover every branch of pre-tokenization and normalisation.
TEXT_FRAGMENTS = [
    *(
        "'",
        "'s",
        "'S",
        "t",
        "re",
        "ll",
        "the",
        "A",
        "1",
        "23",
        "٣",
        "!",
        "</w>",
        "\x00",
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "﻿"),
    *("é", "é", "Σ", "İ", "中文", "😀", "<|endoftext|>", "<|startoftext|>", "-" * 70),
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=10
).map("".join)


@cache
def both(name: str) -> tuple[Codec, Tokenizer]:
    tokenizer = TokenizerFile.read(name)
    return Codec(tokenizer), Tokenizer.from_buffer(tokenizer.content)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(texts=st.lists(TEXTS, max_size=6))
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]

    ids, offsets = codec.encode(pa.array(texts, pa.string()))

    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    decoded = [
        reference.decode(text_ids, skip_special_tokens=False) for text_ids in expected
    ]
    assert codec.decode(ids, offsets).to_pylist() == decoded


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_long_text_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("claimroles.llm.codec._PASSAGE_CHARS", 1)
    monkeypatch.setattr("claimroles.llm.workers.SLICE_BYTES", 1000)
    codec, reference = both(name)
    texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=5000))
        for seed in range(2)
    ]

    ids, offsets = codec.encode(pa.array(texts))

    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in reference.encode_batch(texts)
    ]


def test_fragment_boundaries_never_split_a_token():
    codec, reference = both("byte_bpe_50k.json")
    word = "自然语言处理jqxthe"
    data = np.frombuffer(word.encode(), np.uint8)
    tokens = reference.encode(word).tokens

    boundaries = codec.fragment_bounds(data, np.array([0, len(data)])).tolist()

    assert len(boundaries) > 5
    assert set(boundaries) <= {0, *np.cumsum([len(token) for token in tokens])}
    assert len(data) - 1 not in boundaries


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows(documents, name):
    rows = [(1, None), (2, ""), (None, " \n"), (3, "Twice."), (3, "Twice.")]
    rows += [(4, "ab" * 50_000), (5, "One more line.\n" * 20_000)]
    docs = with_clashing_columns(documents(rows), "n_tokens", "token_ids", "decoded")
    reference = both(name)[1]

    encoded = bpe.encode(docs, TokenizerFile.read(name), and_decode=True).collect()

    assert [row.doc_id for row in encoded] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(encoded, rows):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (row.n_tokens, unpack_token_ids(row.token_ids)) == (len(ids), ids)
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(documents, byte_tokenizer):
    texts = ["".join(TEXT_FRAGMENTS), "", "  spaced \r\n"]

    decoded = bpe.decode(bpe.encode(documents(texts), byte_tokenizer), byte_tokenizer)

    assert [row.decoded for row in decoded.collect()] == texts


def test_decoding_unknown_and_invalid_ids_matches_reference(spark, byte_tokenizer):
    invalid_ids = [15496, 99_999, 127]
    rows = [(1, np.array(invalid_ids, "<u4").tobytes()), (2, None)]

    encoded = spark.createDataFrame(rows, "doc_id int, token_ids binary").coalesce(1)
    decoded = dict(bpe.decode(encoded, byte_tokenizer).collect())

    assert decoded == {1: both("byte_bpe_50k.json")[1].decode(invalid_ids), 2: ""}


def test_invalid_utf8_bytes_are_replaced(spark, byte_tokenizer):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")

    assert bpe.encode(docs, byte_tokenizer, and_decode=True).first().decoded == "a�b"


def test_empty_input(documents, word_tokenizer):
    assert bpe.encode(documents([]), word_tokenizer).collect() == []


def test_rejects_unsupported_or_missing_tokenizer(documents, byte_tokenizer, tmp_path):
    unsupported_config = json.loads(byte_tokenizer.content) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(unsupported_config))

    with pytest.raises(SettingError, match="byte-level BPE"):
        bpe.encode(documents(["x"]), TokenizerFile.read(tmp_path / "other.json"))
    with pytest.raises(SettingError, match="no .json or .model tokenizer file"):
        TokenizerFile.read(tmp_path / "absent.json")
