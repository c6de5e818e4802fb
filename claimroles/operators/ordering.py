"""Global sorting and row numbering that tolerate skewed sort keys.

Range partitioning never splits equal keys, so sorting by claim alone sends a whole block claim to
one task. Here each row's position in its source file is the tiebreaker. This distributes even
exact duplicates, and is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from claimroles.operators.joins import lookup_join
from claimroles.sources.scratch import keep

_TIE = "_tie"
_FILE = "_file"
_INDEX = "_index"
_BEFORE = "_before"


def sort_globally(parquet_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort a Parquet-backed DataFrame across partitions of roughly equal size."""
    tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index")
    return parquet_df.withColumn(_TIE, tiebreaker).orderBy(*keys, _TIE).drop(_TIE)


def with_row_index(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Add a zero-based ``position`` column in key order; ties are ordered arbitrarily."""
    return with_global_positions(
        with_file_positions(keep(sort_globally(keep(df), *keys)))
    )


def with_file_positions(parquet_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` (default all) and the Parquet metadata ``with_global_positions`` needs."""
    metadata_cols = (
        col("_metadata.file_name").alias(_FILE),
        col("_metadata.row_index").alias(_INDEX),
    )
    return parquet_df.select(*columns or "*", *metadata_cols)


def with_global_positions(df: DataFrame, *partition_by: str) -> DataFrame:
    """Add a zero-based ``position`` to sorted tables that came through ``with_file_positions``.

    The ``partition_by`` columns identify each table. A row's position is its index in its file plus
    the row count of all earlier files, so the window covers one count per file, never a whole table.
    """
    file_keys = [*partition_by, _FILE]
    file_window = Window.partitionBy(*partition_by).orderBy(length(_FILE), _FILE)
    offset = (F.sum("count").over(file_window) - col("count")).alias(_BEFORE)
    file_offsets = keep(df.groupBy(*file_keys).count().select(*file_keys, offset))
    position = col(_BEFORE) + col(_INDEX)
    indexed_df = lookup_join(df, file_offsets, file_keys).withColumn(
        "position", position
    )
    return indexed_df.drop(_FILE, _INDEX, _BEFORE)
