"""Skew-resistant equi-joins that avoid sending a hot key to a single task.

Every join here returns the same rows as ``DataFrame.join``. It also joins on a salt column, which
is 0 for non-skewed rows and serves two purposes:

* Rows with a known hot key, or with a null key that an outer join must keep, get different
  salts and so reach different tasks.
* Each side gets its own shuffle. Adaptive query execution (AQE) splits a skewed partition only in
  that plan shape, not when a side is aggregated by the join key, so unexpected hot keys are
  split too.

A column of zeros adds almost no shuffle cost, and the join output stays in key order, so it
compresses well in the next shuffle or file. Using a hash instead would lose both benefits.

Salts are derived from row content, never from a random number, so task retries are deterministic.
This reads every column of the left side, so select only the columns you need beforehand.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from claimroles.operators.sieves import Sieve
from claimroles.operators.sizing import (
    input_sizes,
    has_underestimated_input,
    inputs_within_limits,
)
from claimroles.operators.skew import HotKeys, content_salt, find_hot_keys, is_large
from claimroles.sources.scratch import keep

BROADCAST_BYTES_KEY = "spark.claimroles.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 4 * 1024 * 1024
BROADCAST_ROWS_KEY = "spark.claimroles.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_SALT_COLUMN = "_spread"
# After column pruning, Spark's size estimate can be this many times smaller than the table.
_MAX_PRUNING_KEYS = 16

JoinKeys = str | Sequence[str]


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    hot: HotKeys | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join on same-named keys; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    ``hot`` lists the skewed key values of the left side. Their right-side rows are replicated for
    every salt, so pass it only when the right side has few rows per value.

    ``distinct`` deduplicates the right side within the join's own shuffle. AQE then cannot split
    a skewed key, so use it only when ``hot`` comes from a sample or no key can be hot, and when
    each key has few distinct rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    keys = _as_list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides to hash alike"
        )

    # Always 0, but the optimiser would drop a literal from the join condition.
    left_salt = right_salt = expr(f"pmod(hash({', '.join(keys)}), 1)")
    if hot is not None:
        left_salt = hot.own_slice()
        right_salt = hot.every_slice()
    if how in ("left", "left_anti"):
        has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
        left_salt = when(has_null_key, content_salt(left)).otherwise(left_salt)

    right = right.withColumn(_SALT_COLUMN, right_salt)
    value_cols = [name for name in right_types if name not in keys]
    if distinct:
        value_sets = right.groupBy(*keys, _SALT_COLUMN).agg(
            collect_set(struct(*value_cols)).alias("_rows")
        )
        right = value_sets.select(_SALT_COLUMN, *keys, inline_outer("_rows"))
    if _has_broadcast_risk(right) or (how == "inner" and _has_broadcast_risk(left)):
        right = right.hint("merge")
    joined = left.withColumn(_SALT_COLUMN, left_salt).join(
        right, [*keys, _SALT_COLUMN], how
    )
    return joined.selectExpr(
        *left_types, *(value_cols if how in ("inner", "left") else [])
    )


def materialise_if_joined(rows: DataFrame) -> DataFrame:
    """Materialise the rows if they come from several tables, to avoid recomputing joins."""
    return keep(rows) if len(input_sizes(rows)) > 1 else rows


def prepare_skew_join(rows: DataFrame, key: str) -> tuple[DataFrame, HotKeys | None]:
    """Return the rows and their hot keys, materialising large joins to avoid recomputing them."""
    if is_large(rows):
        rows = materialise_if_joined(rows)
    return rows, find_hot_keys(rows, key)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``spread_join``, sampling ``left`` for hot keys that no staging table can predict."""
    left, hot = prepare_skew_join(left, key)
    return spread_join(left, right, key, how, hot)


def left_join_skewed_right(
    left: DataFrame, right: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Run a left ``spread_join`` against a materialised table that may be heavily skewed.

    AQE cannot split the right side of a left outer join. However, hot keys found on that side are
    guaranteed to match, so they use an inner join with the sides swapped for salting.
    """
    right_hot_keys = find_hot_keys(right, key)
    if right_hot_keys is None:
        return spread_join(left, right, key, "left", hot)
    is_hot = right_hot_keys.is_hot()
    non_skewed = spread_join(
        left.where(~is_hot), right.where(~is_hot), key, "left", hot
    )
    return non_skewed.unionByName(
        spread_join(right.where(is_hot), left.where(is_hot), key, hot=right_hot_keys)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join to a filter or aggregate of a single table that is expected to be small.

    Broadcasts the lookup if the table is small enough, and otherwise falls back to ``spread_join``.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), _as_list(on), how)
    return spread_join(rows, lookup, on, how, hot)


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup_join``, detecting hot keys first if the lookup cannot be broadcast.

    Samples ``rows``, or if given ``sampled``, a materialised table that their keys come from.
    """
    hot = None if fits_broadcast(lookup) else find_hot_keys(sampled or rows, key)
    return lookup_join(rows, lookup, key, how, hot)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a filter or aggregate of one materialised table is small enough to broadcast.

    The table must be within both the byte limit and the row limit.
    """
    max_bytes = lookup.sparkSession.conf.get(
        BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    return inputs_within_limits(
        lookup, int(max_bytes), _get_broadcast_row_limit(lookup)
    )


def semi_join(
    rows: DataFrame, right: DataFrame, on: JoinKeys, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose keys occur in ``right``."""
    return spread_join(rows, _distinct_keys(right, on), on, "left_semi", hot)


def semi_join_stored(rows: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Semi join against a materialised table that may contain many duplicate keys.

    With few distinct keys, ``rows`` is not shuffled. If the keys fit a Bloom filter, only the rows
    that pass it are shuffled.
    """
    keys = right.select(*_as_list(on))
    if fits_broadcast(keys):
        # The table is small enough for a single task, which avoids a shuffle.
        keys = keys.coalesce(1).distinct()
    else:
        keys = keep(keys.dropna().distinct())
    if not fits_broadcast(keys) and (bloom_filter := Sieve.of(keys)):
        rows, _ = bloom_filter.split(rows, *keys.columns)
    return lookup_join(rows, keys, on, "left_semi").select(*rows.columns)


def bloom_prefilter(
    rows: DataFrame, right: DataFrame, *key_sets: JoinKeys
) -> DataFrame:
    """Return the rows that match ``right`` on any of the key sets, plus possible false positives.

    Scans the rows once without shuffling them, so use it before highly selective exact joins.
    ``right`` must be cheap to rescan. Nothing is filtered out if the input is small or no Bloom
    filter can be built.
    """
    return bloom_prefilter_all([rows], right, *key_sets)[0]


def bloom_prefilter_all(
    tables: list[DataFrame], right: DataFrame, *key_sets: JoinKeys
) -> list[DataFrame]:
    """Apply ``bloom_prefilter`` to several tables, building each Bloom filter only once."""
    if not any(map(is_large, tables)):
        return tables
    flagged, flag_cols = tables, [f"_{uuid4().hex}" for _ in key_sets]
    for flag_col, keys in zip(flag_cols, map(_as_list, key_sets)):
        bloom_filter = Sieve.of(right.select(*keys).dropna())
        if bloom_filter is None:
            return tables
        flagged = [bloom_filter.flag(rows, flag_col, *keys) for rows in flagged]
    return [rows.where(" OR ".join(flag_cols)).drop(*flag_cols) for rows in flagged]


def prefilter_for_join(
    small_df: DataFrame, table: DataFrame, on: JoinKeys
) -> tuple[DataFrame, DataFrame]:
    """Return ``small_df`` and ``table`` ready to join, with ``table`` Bloom-filtered if large.

    Otherwise the join would shuffle the whole table once ``small_df`` is too large to broadcast.
    """
    if not is_large(table):
        return small_df, table
    small_df = materialise_if_joined(small_df)
    return small_df, bloom_prefilter(table, small_df, on)


def join_wide_rows(
    rows: DataFrame, key: Column, right: DataFrame, how: str
) -> DataFrame:
    """Join rows that are costly to shuffle to a materialised table whose first column is ``key``.

    ``how`` is ``left``, ``left_semi`` or ``left_anti``. The rows keep their columns, whatever their
    names, and a left join adds the table's non-key columns. A small table is broadcast. If its keys
    fit a Bloom filter, rows that cannot match bypass the shuffle, at the cost of a second scan.
    """
    if how not in ("left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be sieved")
    right_key = f"_{uuid4().hex}"
    right = right.toDF(right_key, *right.columns[1:])

    def join_on_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(right_df, key == col(right_key), how).drop(right_key)

    if fits_broadcast(right):
        return join_on_key(rows, broadcast(right))
    bloom_filter = Sieve.of(right.select(right_key))
    if bloom_filter is None:
        return join_on_key(rows, right)
    candidates, unmatched = bloom_filter.split(rows, key)
    if how == "left_semi":
        return join_on_key(candidates, right)
    missing_fields = right.schema[1:] if how == "left" else []
    nulls = (lit(None).cast(field.dataType) for field in missing_fields)
    return join_on_key(candidates, right).union(unmatched.select("*", *nulls))


def anti_join(
    rows: DataFrame, right: DataFrame, on: JoinKeys, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose keys do not occur in ``right``, including rows with a null key."""
    return spread_join(rows, _distinct_keys(right, on), on, "left_anti", hot)


def with_match_flag(
    rows: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether a row's keys occur in ``right``, without fan-out."""
    flagged_keys = _distinct_keys(right, on).withColumn(flag_col, lit(True))
    return spread_join(rows, flagged_keys, on, "left", hot).withColumn(
        flag_col, isnotnull(flag_col)
    )


def with_sparse_match_flag(
    rows: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``with_match_flag`` to wide, materialised rows of which few match.

    If the keys fit a Bloom filter, rows it rejects bypass the shuffle, at the cost of a second scan.
    """
    if not is_large(rows):
        return with_match_flag(rows, right, on, flag_col, hot)
    keys = keep(_distinct_keys(right, on).dropna())
    if (bloom_filter := Sieve.of(keys)) is None:
        return with_match_flag(rows, keys, on, flag_col, hot)
    flagged = bloom_filter.flag(rows, flag_col, *keys.columns)
    # Hot-key rows compress so well that one task may read them all, so redistribute them too.
    needs_shuffle = col(flag_col) if hot is None else col(flag_col) | hot.is_hot()
    verified = with_match_flag(
        flagged.where(needs_shuffle).drop(flag_col), keys, on, flag_col, hot
    )
    return verified.unionByName(flagged.where(~needs_shuffle))


def _has_broadcast_risk(side: DataFrame) -> bool:
    """Return whether Spark, which considers only byte size, might broadcast far too many rows."""
    threshold = side.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold > 0 and has_underestimated_input(
        side, _MAX_PRUNING_KEYS * threshold, _get_broadcast_row_limit(side)
    )


def _get_broadcast_row_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS))
    )


def _distinct_keys(rows: DataFrame, on: JoinKeys) -> DataFrame:
    return rows.select(*_as_list(on)).distinct()


def _as_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
