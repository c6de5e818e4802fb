"""Lookups in small configuration tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_list, collect_set, lit

from claimroles.operators.joins import lookup_join

_MOST_LISTED_VALUES = 1000


def lookup_with_defaults(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    override_key: str,
    value: str,
    distinct: bool = False,
) -> DataFrame:
    """Add ``matches``: the values of all lookup entries for a row's keys and ``override_key``.

    A row with no such entry falls back to the defaults, which are the entries for its keys whose
    ``override_key`` is null. If neither exists, ``matches`` is null. Rows are never duplicated.
    """
    collect = collect_set if distinct else collect_list
    values_by_key = lookup.groupBy(*keys, override_key).agg(
        collect(value).alias("matches")
    )
    defaults = values_by_key.where(f"{override_key} IS NULL").selectExpr(
        *keys, "matches AS _defaults"
    )
    df = lookup_join(df, values_by_key, [*keys, override_key], "left")
    df = lookup_join(df, defaults, keys, "left")
    return df.withColumn("matches", coalesce("matches", "_defaults")).drop("_defaults")


def build_pushdown_filter(expr: Column, lookup: DataFrame) -> Column:
    """Build a null-safe ``IN`` predicate from the non-null values of ``expr`` in ``lookup``.

    Unlike a join, the predicate is pushed down to where rows are read or generated. If there are
    too many values to inline in the query plan, it is true for every row.
    """
    values = (
        lookup.select(expr.alias("value"))
        .dropna()
        .distinct()
        .take(_MOST_LISTED_VALUES + 1)
    )
    if len(values) > _MOST_LISTED_VALUES:
        return lit(True)
    return coalesce(expr.isin(sorted(row.value for row in values)), lit(False))
