"""Joins that avoid shuffling a bucketed table.

``spread_join`` adds a salt column to the join keys, so it always shuffles both sides. That shuffle
is unnecessary for a table already bucketed by its join key. The trade-off is that adaptive query
execution cannot split a skewed bucket, so hot keys must be known in advance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from claimroles.operators.joins import spread_join
from claimroles.operators.sizing import bucket_columns
from claimroles.operators.skew import HotKeys


def bucket_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Run an inner or left ``spread_join`` without shuffling a side bucketed by some of the keys.

    ``hot`` must be sampled from the left side. Only rows with hot keys use the salted shuffle.
    """
    left_bucket_keys = _filed_by(left, keys)
    right_bucket_keys = _filed_by(right, keys)
    bucket_keys = right_bucket_keys or left_bucket_keys
    if not bucket_keys:
        return spread_join(left, right, keys, how, hot, distinct)

    non_hot_left = left if hot is None else left.where(~hot.is_hot())
    lookup = right.distinct() if distinct else right
    joined = _bucketed_join(
        non_hot_left,
        lookup,
        keys,
        bucket_keys,
        how,
        moves_left=bucket_keys != left_bucket_keys,
    )
    if hot is None:
        return joined
    hot_sides = (side.where(hot.is_hot()) for side in (left, right))
    return joined.unionByName(spread_join(*hot_sides, keys, how, hot, distinct))


def _filed_by(df: DataFrame, keys: Sequence[str]) -> list[str]:
    columns = bucket_columns(df)
    return columns if set(columns) <= set(keys) else []


def _bucketed_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    bucket_keys: Sequence[str],
    how: str,
    moves_left: bool,
) -> DataFrame:
    conditions = []
    for key in (*bucket_keys, *(key for key in keys if key not in bucket_keys)):
        left_key, right_key = col(key), col(f"_{key}")
        if key not in bucket_keys:
            # Spark only uses buckets that cover every equi-join key, so use a range predicate here.
            conditions.append(left_key.between(right_key, right_key))
        elif how == "left" and moves_left:
            # Null keys never match, so spread them across buckets to avoid skew.
            null_salt = F.hash(*left.columns).cast(left.schema[key].dataType)
            conditions += [
                coalesce(left_key, null_salt) == right_key,
                left_key.isNotNull(),
            ]
        else:
            conditions.append(left_key == right_key)
    key_aliases = {key: f"_{key}" for key in keys}
    lookup = right.withColumnsRenamed(key_aliases).hint("merge")
    return left.join(lookup, conditions, how).drop(*key_aliases.values())
