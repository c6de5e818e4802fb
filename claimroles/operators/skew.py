"""Detect hot keys and heavily duplicated rows by sampling.

Sampling only affects how rows are distributed across tasks and never changes a result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from claimroles.operators.sizing import inputs_within_limits

HOT_KEY_ROWS_KEY = "spark.claimroles.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_SALTED_KEYS = 256
_BYTES_PER_ROW = 20
_HOT_KEYS_PER_TASK = 5
_SALTS_PER_PARTITION = 4
_CONTENT_SALTS_PER_PARTITION = 64
_COPIES, _COPY = "_copies", "_copy"


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of a column, each to be distributed across ``slices`` salts."""

    column: str
    values: tuple[str | int, ...]
    slices: int

    def own_slice(self, row_hash: Column | None = None) -> Column:
        """Return a row's salt, from ``row_hash`` or else its content; 0 unless its key is hot."""
        return pmod(
            F.expr("hash(*)") if row_hash is None else row_hash, self._slices_of_row()
        )

    def every_slice(self) -> Column:
        """Return a generator expression that replicates a row for every salt of its key."""
        return explode(sequence(lit(0), self._slices_of_row() - 1))

    def is_hot(self) -> Column:
        """Return a predicate for whether a row has a hot key; never null."""
        return isnotnull(self.column) & col(self.column).isin(*self.values)

    def _slices_of_row(self) -> Column:
        return when(self.is_hot(), self.slices).otherwise(1)


def content_salt(rows: DataFrame) -> Column:
    """Return a small salt derived from row content, for rows that can go to any partition."""
    return pmod(
        F.expr("hash(*)"), _CONTENT_SALTS_PER_PARTITION * _get_shuffle_partitions(rows)
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether any input table is too large for a single task, by bytes or by row count."""
    max_rows_per_task = _HOT_KEYS_PER_TASK * _get_hot_key_threshold(rows)
    return not inputs_within_limits(
        rows, max_rows_per_task * _BYTES_PER_ROW, max_rows_per_task
    )


def find_hot_keys(rows: DataFrame, column: str) -> HotKeys | None:
    """Sample a column for values that occur in more than ``spark.claimroles.hotKeyRows`` rows.

    Only a table that ``is_large`` is sampled. Any hot key that is missed is left to adaptive query
    execution (AQE).
    """
    return sample_hot_keys(rows, [column])[0]


def sample_hot_keys(rows: DataFrame, exprs: Sequence[str]) -> list[HotKeys | None]:
    """Find the hot keys of each of several columns or SQL expressions, from a single sample."""
    if not is_large(rows):
        return [None] * len(exprs)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(rows))
    aliases = [f"term_{index}" for index in range(len(exprs))]
    any_not_null = " OR ".join(f"{alias} IS NOT NULL" for alias in aliases)
    most_frequent = (
        rows.selectExpr(*exprs)
        .toDF(*aliases)
        .sample(fraction=fraction, seed=0)
        .groupingSets([[alias] for alias in aliases], *aliases)
        .count()
        .where(
            F.expr(any_not_null)
            & (col("count") > _get_hot_key_threshold(rows) * fraction)
        )
        .orderBy(desc("count"))
        .take(_MAX_SALTED_KEYS * len(exprs))
    )
    n_salts = _SALTS_PER_PARTITION * _get_shuffle_partitions(rows)
    hot_values = [
        tuple(row[alias] for row in most_frequent if row[alias] is not None)
        for alias in aliases
    ]
    return [
        HotKeys(expr, values, n_salts) if values else None
        for expr, values in zip(exprs, hot_values)
    ]


def deduplicate_if_skewed(rows: DataFrame, sample_cols: Sequence[str]) -> DataFrame:
    """Deduplicate the rows if a sample of ``sample_cols`` suggests a heavily duplicated row.

    Duplicates get the same salt and compress so well that AQE does not detect the skew, so only
    deduplication keeps them from overloading one task. It costs a shuffle, which is not worthwhile
    for moderate duplication. Use it only where duplicates do not affect the result.
    """
    return rows.distinct() if _has_duplicate_skew(rows, sample_cols) else rows


def distinct_if_large(rows: DataFrame) -> DataFrame:
    """Deduplicate a small subset of a large table, where sampling for skew would rescan the table.

    Only the subset is shuffled, and no downstream step has to process the duplicates.
    """
    return rows.distinct() if is_large(rows) else rows


def count_duplicates_if_skewed(
    rows: DataFrame, sample_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Like ``deduplicate_if_skewed``, but record in ``count_col`` how many rows each represents."""
    return count_duplicates_if(_has_duplicate_skew(rows, sample_cols), rows, count_col)


def count_duplicates_if(
    deduplicate: bool, rows: DataFrame, count_col: str
) -> DataFrame:
    """Optionally deduplicate, recording in ``count_col`` how many input rows each represents."""
    if deduplicate:
        return rows.groupBy(*rows.columns).agg(count("*").alias(count_col))
    return rows.withColumn(count_col, lit(1).cast("bigint"))


def collapse_duplicates_if(
    has_duplicate_skew: bool, rows: DataFrame, name: str = "rows"
) -> DataFrame:
    """Optionally collapse duplicates into one row with a count, for ``expand_duplicates`` to undo.

    Collapsed tables with different ``name`` values can be inner- or left-joined to each other.
    """
    return (
        count_duplicates_if(True, rows, f"{_COPIES}_of_{name}")
        if has_duplicate_skew
        else rows
    )


def duplicate_count_columns(rows: DataFrame) -> list[str]:
    """Return the columns added by ``collapse_duplicates_if``, which every step must preserve."""
    return [column for column in rows.columns if column.startswith(f"{_COPIES}_of_")]


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Restore the duplicates that the joins would have produced had no table been collapsed.

    Duplicates are generated in batches distributed across tasks, at the cost of one more shuffle.
    """
    count_cols = duplicate_count_columns(rows)
    batch_size = _get_hot_key_threshold(rows)
    if not count_cols:
        return rows
    total_copies = prod(coalesce(count_col, lit(1)) for count_col in count_cols)
    batches = rows.withColumn(_COPIES, total_copies).drop(*count_cols)
    batches = batches.withColumn(
        _COPY, explode(sequence(lit(1), _COPIES, lit(batch_size)))
    )
    repartitioned = batches.repartition(_get_shuffle_partitions(rows), *batches.columns)
    batch_end = least(col(_COPY) + batch_size - 1, col(_COPIES))
    return repartitioned.withColumn(_COPY, explode(sequence(_COPY, batch_end))).drop(
        _COPY, _COPIES
    )


def join_with_collapsed_duplicates(
    has_duplicate_skew: bool, rows: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Call ``join_fn(rows, *count_cols)``, which must treat rows independently and keep duplicates.

    With ``has_duplicate_skew``, duplicates go through the joins as one row, with their count in
    ``count_cols``. They are then expanded, along with those of any collapsed table that was joined.
    """
    rows = collapse_duplicates_if(has_duplicate_skew, rows)
    return expand_duplicates(join_fn(rows, *duplicate_count_columns(rows)))


def _has_duplicate_skew(rows: DataFrame, sample_cols: Sequence[str]) -> bool:
    digests = rows.selectExpr(f"xxhash64({', '.join(sample_cols)}) AS digest")
    return find_hot_keys(digests, "digest") is not None


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_KEY, str(DEFAULT_HOT_KEY_ROWS)))
