"""Column expressions shared by several corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    substring,
    transform,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as non-null, valid UTF-8, the form in which every operator reads it."""
    return coalesce(make_valid_utf8(column), lit(""))


def make_temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def unpack_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a temporary struct column; its fields overwrite columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def filter_by_struct_field(df: DataFrame, struct_col: str, field: str) -> DataFrame:
    """Filter by a boolean field of a temporary struct column, and drop that column."""
    return df.where(col(struct_col)[field]).drop(struct_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return transform(array(value), func)[0]


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given as ``byte_start`` and exclusive ``byte_end``.

    Resolving a character offset requires a scan from the start of the text, while byte offsets
    keep the work linear regardless of the number of spans.
    """

    def extract_span(data: Column, span: Column) -> Column:
        start = span["byte_start"] + 1
        length = span["byte_end"] - span["byte_start"]
        return substring(data, start.cast("int"), length.cast("int")).cast("string")

    return evaluate_once(
        text.cast("binary"),
        lambda data: transform(spans, lambda span: extract_span(data, span)),
    )
