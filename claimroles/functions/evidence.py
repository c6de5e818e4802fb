"""Human-readable list columns that give analysts supporting evidence in reports."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    size,
    sort_array,
    when,
)

ID_SEPARATOR = ", "
EVIDENCE_SEPARATOR = " | "


class ListColumn(NamedTuple):
    """Specification of a report's list column, with one ``entry`` per row in a group."""

    name: str
    entry: Column
    separator: str


def concat_sorted(entry: Column | str, separator: str = ID_SEPARATOR) -> Column:
    """Concatenate a group's non-null entries, sorted as strings, or return null if there are none.

    Duplicates are kept. For potentially very large groups, use ``operators.lists`` instead.
    """
    entries = collect_list(
        (col(entry) if isinstance(entry, str) else entry).cast("string")
    )
    # Unlike array_join, concat_ws allocates its result once and at the right size.
    return when(size(entries) > 0, concat_ws(separator, sort_array(entries)))


def build_id_list(column: str, name: str | None = None) -> ListColumn:
    """Define a list of a column's values. ``name`` defaults to the pluralized column name."""
    return ListColumn(name or f"{column}s", col(column).cast("string"), ID_SEPARATOR)


def evidence(*phrases: Column | str) -> ListColumn:
    """Define the ``evidence`` list column, where each entry joins the phrases with spaces."""
    return ListColumn("evidence", concat_ws(" ", *phrases), EVIDENCE_SEPARATOR)


def describe_exposure() -> Column:
    """Describe a motor exposure by its origin and ID."""
    return concat("origin", lit(" exposure "), "exposure_id")


def describe_incident(type_column: str | None = None) -> Column:
    """Describe an exposure's incident and, optionally, its type, noting any missing values."""
    description = concat(lit("on incident "), "incident_id")
    if type_column is not None:
        type_suffix = concat(lit(" of type "), type_column)
        description = concat(
            description, coalesce(type_suffix, lit(" of no known type"))
        )
    return coalesce(description, lit("with no incident"))
