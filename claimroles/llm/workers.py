"""Helpers for running Arrow code in Spark's Python workers, in batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from claimroles.llm.columns import sanitize_text
from claimroles.sources.scratch import Scratch

SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_initialised_contexts: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size, unless already configured.

    With long texts, Spark's default batches are copied several times outside its managed heap.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the package once per context. If loaded from an archive, the workers already have it."""
    context = spark.sparkContext
    if context in _initialised_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(
        Scratch(spark).write_bytes("claimroles-workers.zip", buffer.getvalue())
    )
    _initialised_contexts.add(context)


def slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``SLICE_BYTES`` of text or binary; no value is split."""
    return slices_by_size(pc.binary_length(values).fill_null(0).to_numpy())


def slices_by_size(sizes: Sequence[int]) -> Iterator[slice]:
    """Return consecutive slices of about ``SLICE_BYTES``, given each row's size in bytes."""
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)) + 1
    )
    offsets = [0, *split_points.tolist(), len(sizes)]
    return map(slice, offsets, offsets[1:])


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF. It must return one value per text."""
    prepare_workers(spark)

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices(texts)])

    # The UDF is deterministic, but marking it otherwise stops a later filter from re-evaluating it.
    return arrow_udf(compute_in_slices, result_type).asNondeterministic()(
        sanitize_text()
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    _, offsets_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array that shares its memory."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive items of these sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
