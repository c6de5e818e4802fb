"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

Degenerate model output and pages with a duplicated widget can repeat a phrase of any length. Each
text is processed within its partition, so there is no shuffle and no key skew.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from claimroles.errors import SettingError
from claimroles.llm.columns import WHITE_SPACE, make_temp_column_name, unpack_struct
from claimroles.llm.square_catchers import RunFinder
from claimroles.llm.words import split_words
from claimroles.llm.workers import (
    to_binary_array,
    sizes_to_offsets,
    apply_text_udf,
    to_byte_buffer,
)

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, collapsed string"
)
_WORD_BATCH_SIZE = 1 << 15
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def find_runs(docs: DataFrame, least_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add ``n_words``, ``runs``, ``n_dropped`` and the ``collapsed`` text for each ``text``.

    A run is a maximal repetition with smallest ``period`` q that is at least ``least_words`` and 2q
    words long. Runs may overlap and nest; they are sorted by ``start``, a zero-based word index,
    and then by period. ``collapsed`` drops the words after the first period of each run and joins
    the rest with single spaces. Words are split on ASCII whitespace and compared exactly.

    A null or blank text has no words, no runs and an empty ``collapsed``. Texts are never truncated
    and rows are processed independently, so duplicate rows get the same result. Existing columns
    with the same names are overwritten, and empty input yields empty output.
    """
    temp_col = make_temp_column_name()
    result = _apply_to_texts(docs, _detect_runs, least_words, _RESULT_SCHEMA)
    return unpack_struct(docs.withColumn(temp_col, result), temp_col)


def collapse_runs(docs: DataFrame, least_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Remove the words that ``find_runs`` drops from each ``text``, keeping all rows.

    Each word is removed with its preceding whitespace, which preserves the lines, paragraphs and
    indentation around a run. Null texts, texts without a run and all other columns are unchanged.
    """
    collapsed = _apply_to_texts(docs, _remove_repeated_words, least_words, "string")
    return docs.withColumn("text", coalesce(collapsed, "text"))


def _apply_to_texts(
    docs: DataFrame, func: Callable, least_words: int, result_type: str
) -> Column:
    if least_words < 2:
        raise SettingError("a run has at least two words")
    return apply_text_udf(
        docs.sparkSession, partial(func, least_words=least_words), result_type
    )


def _detect_runs(texts: pa.Array, least_words: int) -> pa.Array:
    words, offsets = split_words(texts)
    text_indices, starts, periods, ends = _find_runs(words, offsets, least_words)

    keep_mask = _outside_ranges_mask(starts + periods, ends, len(words))
    retained_offsets = sizes_to_offsets(keep_mask)[offsets]
    retained_words = pa.LargeListArray.from_arrays(
        retained_offsets, words.filter(keep_mask)
    )

    runs = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - starts, periods],
        ["start", "length", "period"],
    )
    run_offsets = np.searchsorted(text_indices, np.arange(len(offsets))).astype(
        np.int32
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            pa.ListArray.from_arrays(run_offsets, runs),
            np.diff(offsets - retained_offsets),
            pc.binary_join(retained_words, pa.scalar(" ", words.type)),
        ],
        ["n_words", "runs", "n_dropped", "collapsed"],
    )


def _remove_repeated_words(texts: pa.Array, least_words: int) -> pa.Array:
    """Return each text with its runs collapsed, or null if there is nothing to remove."""
    words, offsets = split_words(texts)
    _, starts, periods, ends = _find_runs(words, offsets, least_words)

    data, byte_offsets = to_byte_buffer(texts)
    is_space = _IS_SPACE[data]
    is_boundary = np.append(is_space, True)
    is_boundary[byte_offsets] = True
    word_ends = np.flatnonzero(~is_space & is_boundary[1:]) + 1
    # A segment spans from the end of one word to the end of the next. The first word of a text is
    # never dropped, so segments that cross a text boundary are always retained.
    segment_sizes = np.diff(word_ends, prepend=0, append=len(data))
    keep_mask = _outside_ranges_mask(starts + periods, ends, len(segment_sizes))
    removed_bytes = sizes_to_offsets(segment_sizes * ~keep_mask)[offsets]
    collapsed = to_binary_array(
        data[keep_mask.repeat(segment_sizes)], byte_offsets - removed_bytes
    ).cast(pa.string())
    return pc.if_else(np.diff(removed_bytes) > 0, collapsed, None)


def _outside_ranges_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside all the ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:-1] == 0


def _find_runs(
    words: pa.Array, offsets: np.ndarray, least_words: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, period and end of each run, with positions indexing ``words``.

    The texts are passed to ``RunFinder`` as one sequence. Each is terminated by a unique sentinel,
    which cannot be part of a run.
    """
    ids = words.dictionary_encode().indices.to_numpy()
    indices = np.arange(len(offsets))
    sequence = np.insert(ids, offsets[1:], -indices[1:])
    finder = RunFinder(least_words, longest_period=np.diff(offsets).max(initial=0) // 2)
    for start in range(0, len(sequence), _WORD_BATCH_SIZE):
        finder.append(sequence[start : start + _WORD_BATCH_SIZE])
    starts, periods, ends = np.array(finder.runs(), np.int64).reshape(-1, 3).T
    text_indices = np.searchsorted(offsets + indices, starts, "right") - 1
    return text_indices, starts - text_indices, periods, ends - text_indices
