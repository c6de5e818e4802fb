"""Move lists that are too long for a cell to an overflow table with one row per entry.

A single task must build each cell, and a spreadsheet cell holds at most 32,767 characters. Inside
``long_lists_aside``, a list over the limit is never concatenated. Its cell holds a reference
instead, and its entries remain rows, which can be sorted and written in parallel.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from claimroles.functions.evidence import ListColumn
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import salted_lookup
from claimroles.operators.sizing import row_count
from claimroles.sources.scratch import keep

_GROUP_ID = "_group_id"

_current_long_lists: ContextVar["LongLists | None"] = ContextVar(
    "long lists", default=None
)


@dataclass
class LongLists:
    """Collects, for one report, the lists of groups where any list exceeds ``cell_chars``."""

    cell_chars: int
    _entries: list[DataFrame] = field(default_factory=list)

    def take_out(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Sequence[Column],
        list_columns: Sequence[ListColumn],
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of groups within the limit, and summaries of any overflowing groups."""
        # The ID is incompressible, so compute it on demand instead of storing or grouping by it.
        df = keep(df)
        group_id = md5(to_json(struct(*keys))).alias(_GROUP_ID)
        max_length = array_max(array(*map(_list_length, list_columns))).alias("chars")
        group_lengths = df.groupBy(*keys).agg(max_length)
        overflow_ids = keep(
            group_lengths.where(col("chars") > self.cell_chars).select(group_id)
        )
        if not row_count(overflow_ids):
            return df, None

        df = df.select("*", group_id)
        overflow_df = salted_lookup(df, overflow_ids, _GROUP_ID, "left_semi")
        for listing in list_columns:
            entries = overflow_df.select(
                _list_id(listing).alias("list_id"), listing.entry.alias("entry")
            )
            self._entries.append(entries.dropna())
        summaries = overflow_df.groupBy(_GROUP_ID, *keys).agg(
            *aggregates, *map(_list_reference, list_columns)
        )
        return salted_lookup(df, overflow_ids, _GROUP_ID, "left_anti"), summaries.drop(
            _GROUP_ID
        )

    def entries(self) -> DataFrame | None:
        """Return the overflow rows (``list_id``, ``entry``), or ``None`` if no list overflowed."""
        return union_by_name(self._entries) if self._entries else None


@contextmanager
def long_lists_aside(cell_chars: int) -> Iterator[LongLists]:
    """Move lists longer than ``cell_chars`` to an overflow table while one report is built."""
    token = _current_long_lists.set(LongLists(cell_chars))
    try:
        yield _current_long_lists.get()
    finally:
        _current_long_lists.reset(token)


def current_long_lists() -> LongLists | None:
    """Return the collector of the active ``long_lists_aside`` context, or ``None`` outside one."""
    return _current_long_lists.get()


def _list_length(listing: ListColumn) -> Column:
    return F.sum(length(listing.entry) + len(listing.separator)) - len(
        listing.separator
    )


def _list_id(listing: ListColumn) -> Column:
    return concat(lit(f"{listing.name}-"), _GROUP_ID)


def _list_reference(listing: ListColumn) -> Column:
    n_entries = count(listing.entry)
    text = format_string("[%d entries in list %s]", n_entries, _list_id(listing))
    return when(n_entries > 0, text).alias(listing.name)
