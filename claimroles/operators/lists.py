"""Aggregate each group's members into one sorted, untruncated, delimited string.

A single task must build each string. For a very large group, other tasks first sort and concatenate
ranges of its entries, so that the final task merges a few strings instead of millions; the result
is the same. The job still fails if a list exceeds that task's memory or Spark's 2 GB limit for a
value; use ``long_lists_aside`` to output such lists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    collect_list,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimroles.functions.evidence import ListColumn, concat_sorted
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import (
    semi_join,
    bloom_prefilter,
    spread_join,
    prepare_skew_join,
)
from claimroles.operators.long_lists import current_long_lists
from claimroles.operators.skew import HotKeys, find_hot_keys
from claimroles.sources.scratch import keep

_GROUP, _SLICE = "_group", "_slice"
_NUM_RANGES = 128


def aggregate_with_lists(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *list_columns: ListColumn,
) -> DataFrame:
    """Return one row per group with its keys, the aliased ``aggregates`` and ``list_columns``."""
    if (long_lists := current_long_lists()) is None:
        return _aggregate_with_cell_limit(df, keys, aggregates, list_columns)
    within_limit_df, overflow_summaries = long_lists.take_out(
        df, keys, aggregates, list_columns
    )
    summaries = _aggregate_with_cell_limit(
        within_limit_df, keys, aggregates, list_columns
    )
    return (
        summaries
        if overflow_summaries is None
        else summaries.unionByName(overflow_summaries)
    )


def with_list_column(
    df: DataFrame,
    members: DataFrame,
    key: str,
    listing: ListColumn,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a ``listing`` column of the ``members`` that share each row's key; null if none do.

    A list can be far wider than the rest of a row, so call this last. Lists are built only for keys
    in ``df``, and the list of a skewed key is replicated only to tasks that hold rows with that
    key. ``hot`` gives the skewed keys of ``members``.
    """
    df = keep(df)
    members = bloom_prefilter(members, df, key)
    lists_df = aggregate_with_lists(
        semi_join(members, df, key, hot), [key], [], listing
    )
    left_hot_keys = find_hot_keys(df, key)
    if left_hot_keys is None:
        return spread_join(df, lists_df, key, "left")
    salted_df = df.withColumn(_SLICE, left_hot_keys.own_slice())
    replicated_lists = spread_join(
        salted_df.select(key, _SLICE).distinct(), lists_df, key
    )
    return spread_join(salted_df, replicated_lists, [key, _SLICE], "left").drop(_SLICE)


def _aggregate_with_cell_limit(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    list_columns: Sequence[ListColumn],
) -> DataFrame:
    df, hot = prepare_skew_join(df.withColumn(_GROUP, xxhash64(*keys)), _GROUP)
    non_skewed_df = df if hot is None else df.where(~hot.is_hot())
    list_aggregates = [
        concat_sorted(entry, separator).alias(name)
        for name, entry, separator in list_columns
    ]
    summaries = non_skewed_df.groupBy(*keys).agg(*aggregates, *list_aggregates)
    if hot is None:
        return summaries

    skewed_df = df.where(hot.is_hot()).withColumn(_GROUP, struct(*keys))
    group_totals = skewed_df.groupBy(_GROUP, *keys).agg(
        struct(*keys, *aggregates).alias("head")
    )
    partial_lists = union_by_name(
        _concat_within_ranges(skewed_df, listing) for listing in list_columns
    )
    # Safe to broadcast: there is one row per hot key, and sampling caps the number of hot keys.
    groups = partial_lists.join(broadcast(group_totals), _GROUP).groupBy("head")
    merged_df = groups.agg(*map(_merge_range_lists, list_columns))
    return summaries.union(
        merged_df.select("head.*", *(listing.name for listing in list_columns))
    )


def _concat_within_ranges(df: DataFrame, listing: ListColumn) -> DataFrame:
    """Concatenate each group's entries per range, with range boundaries sampled by hash."""
    entries = df.select(_GROUP, listing.entry.alias("entry"))
    boundaries = [
        row.entry for row in entries.orderBy(F.hash("entry")).take(_NUM_RANGES - 1)
    ]
    lower_bounds = F.filter(
        lit(boundaries).cast("array<string>"), lambda boundary: boundary <= col("entry")
    )
    ranges = entries.withColumn("range", size(lower_bounds)).groupBy(_GROUP, "range")
    partial_list = struct(
        "range", concat_sorted("entry", listing.separator).alias("text")
    )
    return ranges.agg(partial_list.alias(listing.name))


def _merge_range_lists(listing: ListColumn) -> Column:
    partial_lists = array_compact(sort_array(collect_list(listing.name))["text"])
    return when(
        size(partial_lists) > 0, concat_ws(listing.separator, partial_lists)
    ).alias(listing.name)
