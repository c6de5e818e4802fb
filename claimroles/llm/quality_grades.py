"""Grade documents with an ordinal regression model trained on ratings and hashed text features."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimroles.llm.columns import (
    make_temp_column_name,
    filter_by_struct_field,
    unpack_struct,
)
from claimroles.llm.ordinal_regression import (
    FEATURE_DTYPE,
    SparseRows,
    fit_cumulative_link,
    sigmoid,
)
from claimroles.llm.sampling import sample_labelled_docs
from claimroles.llm.words import word_hashes
from claimroles.llm.workers import apply_text_udf, to_byte_buffer

NUM_HASH_BUCKETS = 1 << 20

# Buckets below this one hold byte values; those above it hold hashed words and stems.
_REPEATED_WORD_BUCKET = 0x100
_STEM_CHARS = 5
_SMOOTHING_WORDS, _SMOOTHING_BYTES = 50, 300
_PREDICTION_SCHEMA = (
    "score double, expected_grade double, tail_probability double, kept boolean"
)


@dataclass(frozen=True)
class GradeModel:
    """The ``weights`` of selected hash ``buckets`` and thresholds between adjacent ``grades``."""

    grades: tuple[float, ...] = ()
    buckets: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()
    thresholds: tuple[float, ...] = ()


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    most_rows: int = 10_000,
    most_weights: int = 2048,
    penalty: float = 0.05,
) -> GradeModel:
    """Fit on at most ``most_rows`` documents with ``ratings`` (``doc_id``, numeric ``grade``).

    Null grades are ignored. If the ratings contain only one grade, the model always predicts it.
    Only the ``most_weights`` most discriminative hashed features are retained.
    """
    features = apply_text_udf(docs.sparkSession, _packed_features, "binary")
    sample = sample_labelled_docs(docs, ratings, "grade", features, most_rows)
    grades, levels = np.unique(
        [float(row.label) for row in sample], return_inverse=True
    )
    if len(grades) < 2:
        return GradeModel(tuple(grades.tolist()))
    examples = [np.frombuffer(row.features, FEATURE_DTYPE) for row in sample]
    fitted = fit_cumulative_link(examples, levels, most_weights, penalty)
    return GradeModel(*(tuple(values.tolist()) for values in (grades, *fitted)))


def predict_grades(
    docs: DataFrame,
    model: GradeModel,
    least_grade: float,
    least_probability: float = 0.5,
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` for each ``text``.

    The tail probability is ``P(grade >= least_grade)``, and ``kept`` is true where it is at least
    ``least_probability``. Texts are scored in full and independently; a null or empty text scores
    0. A model trained without ratings returns a null expected grade and keeps every row. Existing
    columns with the same names are overwritten. Duplicate rows get the same result, and empty
    input yields empty output.
    """
    return unpack_struct(
        *_with_predictions(docs, model, least_grade, least_probability)
    )


def drop_low_grades(
    docs: DataFrame,
    model: GradeModel,
    least_grade: float,
    least_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``predict_grades`` marks as ``kept``, with their original columns."""
    return filter_by_struct_field(
        *_with_predictions(docs, model, least_grade, least_probability), "kept"
    )


def _with_predictions(
    docs: DataFrame, model: GradeModel, least_grade: float, least_probability: float
) -> tuple[DataFrame, str]:
    temp_col = make_temp_column_name()
    predict = partial(_predict, model, least_grade, least_probability)
    return (
        docs.withColumn(
            temp_col, apply_text_udf(docs.sparkSession, predict, _PREDICTION_SCHEMA)
        ),
        temp_col,
    )


def _predict(
    model: GradeModel, least_grade: float, least_probability: float, texts: pa.Array
) -> pa.Array:
    weights = np.zeros(NUM_HASH_BUCKETS)
    weights[list(model.buckets)] = model.weights
    scores = (
        SparseRows.of(_extract_hashed_features(texts)).times(weights).astype(np.float64)
    )
    if model.grades:
        prob_at_least = sigmoid(scores[:, None] - [-np.inf, *model.thresholds, np.inf])
        expected = pa.array(-np.diff(prob_at_least, axis=1) @ model.grades)
        tail_prob = prob_at_least[:, np.searchsorted(model.grades, least_grade)]
    else:
        expected = pa.nulls(len(texts), pa.float64())
        tail_prob = np.ones(len(texts))
    return pa.StructArray.from_arrays(
        [
            pa.array(scores),
            expected,
            pa.array(tail_prob),
            pa.array(tail_prob >= least_probability),
        ],
        ["score", "expected_grade", "tail_probability", "kept"],
    )


def _packed_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [features.tobytes() for features in _extract_hashed_features(texts)],
        pa.binary(),
    )


def _extract_hashed_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    text_bytes = (data[start:end] for start, end in zip(offsets, offsets[1:]))
    return list(
        map(
            _build_feature_vector,
            text_bytes,
            word_hashes(texts),
            word_hashes(texts, _STEM_CHARS),
        )
    )


def _build_feature_vector(
    spelling: np.ndarray, words: np.ndarray, stems: np.ndarray
) -> np.ndarray:
    """Return square-rooted relative frequencies of bytes, adjacent repeated words, words and stems.

    Relative frequencies keep the score from growing with text length, and bytes and stems let the
    model generalise to out-of-vocabulary words. The frequencies are smoothed so that the few words
    of a very short text do not outweigh the many words of a long one.
    """
    byte_counts = np.bincount(spelling, minlength=1)
    byte_values = np.flatnonzero(byte_counts)
    hashed = (
        np.concatenate([words, ~stems]) % (NUM_HASH_BUCKETS - _REPEATED_WORD_BUCKET - 1)
        + _REPEATED_WORD_BUCKET
        + 1
    )
    hashed[1 : len(words)][words[1:] == words[:-1]] = _REPEATED_WORD_BUCKET
    buckets, counts = np.unique(hashed.astype(np.int32), return_counts=True)
    frequencies = [
        byte_counts[byte_values] / (len(spelling) + _SMOOTHING_BYTES),
        counts / (len(words) + _SMOOTHING_WORDS),
    ]
    features = np.empty(len(byte_values) + len(buckets), FEATURE_DTYPE)
    features["column"] = np.concatenate([byte_values, buckets])
    features["value"] = np.sqrt(np.concatenate(frequencies))
    return features
