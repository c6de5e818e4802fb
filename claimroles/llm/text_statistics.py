"""Per-document text counts and the interpretable metrics that quality rules are built from."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import greatest, lit

from claimroles.llm.words import ngram_hashes, sorted_unique, split_words
from claimroles.llm.workers import sizes_to_offsets, apply_text_udf, to_byte_buffer

# Characters that are typical of markup, tables and decoration.
SYMBOLS = "#*$%&|<>"

_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
_TOKEN_ID_BITS = 32


class TextCounts(NamedTuple):
    """Word, line and character counts for a text. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    """Number of non-blank lines that duplicate an earlier line."""
    n_repeat_words: int
    """Number of words covered by a trigram that occurs more than once in the text."""
    n_lines: int
    n_distinct_words: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
MEASURES = ("n_words", *RATIOS)


def text_counts(spark: SparkSession) -> Column:
    """Return the ``TextCounts`` of the ``text`` column as a struct."""
    return apply_text_udf(
        spark,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in TextCounts._fields),
    )


def compute_measures(counts: Column) -> dict[str, Column]:
    """Compute the ``MEASURES`` from a ``TextCounts`` struct. A ratio of 0/0 evaluates to 0."""
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double")} | ratios


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    (words, word_offsets), (lines, line_offsets) = split_words(
        texts
    ), _split_non_blank_lines(texts)
    word_ids = _encode_per_text(words, word_offsets)
    n_lines = np.diff(line_offsets)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[word_offsets])

    def count_distinct_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(sorted_unique(ids) >> _TOKEN_ID_BITS, minlength=len(texts))

    counts = TextCounts(
        n_words=np.diff(word_offsets),
        word_chars=sum_per_text(pc.utf8_length(words).to_numpy()),
        n_dup_lines=n_lines
        - count_distinct_per_text(_encode_per_text(lines, line_offsets)),
        n_repeat_words=sum_per_text(_repeated_trigram_mask(word_ids)),
        n_lines=n_lines,
        n_distinct_words=count_distinct_per_text(word_ids),
        **_character_counts(texts),
    )
    return pa.StructArray.from_arrays(counts, TextCounts._fields)


def _split_non_blank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    return (
        lines.flatten().filter(is_non_blank),
        sizes_to_offsets(is_non_blank)[lines.offsets.to_numpy()],
    )


def _encode_per_text(tokens: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Dictionary-encode tokens, with the text index in the high bits to scope IDs to one text."""
    text_indices = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    return (
        text_indices << _TOKEN_ID_BITS | tokens.dictionary_encode().indices.to_numpy()
    )


def _repeated_trigram_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated trigram.

    A trigram that spans two texts has a unique combination of text indices, so it never repeats.
    """
    trigram_hashes = ngram_hashes(word_ids.view(np.uint64), 3)
    order = np.argsort(trigram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return is_covered


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    raw_bytes, counts = data.tobytes(), {}
    for name, characters in _CHARACTER_CLASSES.items():
        mask = raw_bytes.translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        counts[name] = np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )
    return counts
