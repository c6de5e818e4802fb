"""Union and group-by helpers. Aggregates are used so that data is reduced before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when


def min_struct(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the columns from the row that sorts first by them, nulls last."""
    fields = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    sort_key = expr(f"struct({fields})")
    return F.min(sort_key if where is None else when(where, sort_key))


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order_by`` columns of the row that sorts first for each key."""
    first_rows = df.groupBy(*keys).agg(min_struct(*order_by).alias("_first"))
    return first_rows.selectExpr(*keys, *(f"_first.{column}" for column in order_by))


def find_shared_keys(
    df: DataFrame, keys: Sequence[str], member_col: str, count_col: str
) -> DataFrame:
    """Return keys with multiple distinct ``member_col`` values, counted in ``count_col``."""
    return (
        df.groupBy(*keys)
        .agg(count_distinct(member_col).alias(count_col))
        .where(col(count_col) > 1)
    )


def distinct_if(deduplicate: bool, df: DataFrame) -> DataFrame:
    """Return the distinct rows if ``deduplicate`` is set, otherwise all rows."""
    return df.distinct() if deduplicate else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
