"""Encode a corpus to token IDs using forced-boundary splitting (see ``codec``), and decode it.

Token IDs are packed into one binary value per text, as four little-endian bytes each. Training
data loaders memory-map this format, and Spark can slice and hash it without unpacking.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from claimroles.errors import SettingError
from claimroles.llm.codec import TOKEN_ID_DTYPE, is_supported, load_codec
from claimroles.llm.columns import sanitize_text
from claimroles.llm.tokenizer_files import TokenizerFile
from claimroles.llm.workers import (
    to_binary_array,
    prepare_workers,
    to_byte_buffer,
    slices,
)


def encode(
    docs: DataFrame, tokenizer: TokenizerFile, and_decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` without a shuffle, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    The IDs match the ``tokenizers`` library with no special tokens added; a special token's
    string inside a text is encoded as that token. ``and_decode`` adds the round-tripped text as
    ``decoded`` in the same pass. Null or empty text produces no IDs, and text is never truncated.
    Rows are processed independently, so null and duplicate ``doc_id`` values pass through.
    Other columns are ignored, and an empty input produces no rows.
    """
    require_supported(tokenizer)
    prepare_workers(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer)
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            token_ids, offsets = codec.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(token_ids, offsets),
            }
            if and_decode:
                columns["decoded"] = codec.decode(token_ids, offsets)
            yield pa.record_batch(columns)

    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    columns_ddl = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if and_decode else ""
    )
    return texts_df.mapInArrow(
        encode_batches, build_doc_id_schema(texts_df, columns_ddl)
    )


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode ``token_ids``, including special tokens, returning ``doc_id`` and ``decoded``.

    As in the ``tokenizers`` library, unknown IDs are skipped, invalid UTF-8 becomes U+FFFD, and
    tokens are joined with spaces if the tokenizer has no decoder. Null IDs decode to empty text.
    """
    require_supported(tokenizer)
    prepare_workers(encoded_df.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["token_ids"])
        ):
            data, offsets = to_byte_buffer(chunk["token_ids"])
            decoded = codec.decode(
                data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "decoded": decoded})

    token_ids_df = encoded_df.select(
        "doc_id", coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return token_ids_df.mapInArrow(
        decode_batches, build_doc_id_schema(token_ids_df, "decoded string")
    )


def require_supported(tokenizer: TokenizerFile) -> None:
    """Fail fast with ``SettingError`` if the codec cannot reproduce this tokenizer's output."""
    if not is_supported(tokenizer):
        raise SettingError(
            "only byte-level BPE .json tokenizers with the usual word split work"
        )


def build_doc_id_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema of the input's ``doc_id`` field, type preserved, followed by ``columns_ddl``."""
    return StructType([df.schema["doc_id"], *StructType.fromDDL(columns_ddl)])
