"""Distinguish duplicate exposure rows from conflicting ones.

Rows that are equal in every column but ``created_at`` are duplicates of one *version*. Two versions
conflict if they share an exposure ID, or a case that may have only one exposure of their kind.
The data does not indicate which is correct, so both are flagged and the conflict is not resolved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    every,
    isnotnull,
    lit,
    when,
)

from claimroles.audits.intake import (
    BLOCKING_KEYS,
    EXPOSURE_ID_KEYS,
    UniqueKey,
    duplicate_keys,
)
from claimroles.operators.joins import salted_lookup
from claimroles.sources.staging import Staging

CLEAN = "clean"
CONFLICTING_ID = "conflicting_id"
CROWDED_CASE = "crowded_case"

# In order of precedence. At most one key per status applies to any row.
_KEYS_BY_STATUS = {CONFLICTING_ID: EXPOSURE_ID_KEYS, CROWDED_CASE: BLOCKING_KEYS}


def versions_of(exposures: DataFrame) -> DataFrame:
    """Return the earliest row of each version, with the version's row count in ``copies``.

    A null ``created_at`` counts as the earliest, consistent with point-in-time extract loads.
    """
    dedup_columns = [column for column in exposures.columns if column != "created_at"]
    earliest_created_at = when(every(isnotnull("created_at")), F.min("created_at"))
    return exposures.groupBy(*dedup_columns).agg(
        earliest_created_at.alias("created_at"), count("*").alias("copies")
    )


def contested_keys(staging: Staging) -> DataFrame:
    """Find duplicate exposure IDs and load-blocking case keys in both exposure tables."""
    return duplicate_keys(staging, (*EXPOSURE_ID_KEYS, *BLOCKING_KEYS))


def add_conflict_status(
    exposures: DataFrame, table: str, duplicate_keys: DataFrame
) -> DataFrame:
    """Add ``status`` to exposure rows or versions, given materialized ``contested_keys`` output."""
    labels = duplicate_keys.select(
        concat_ws(" ", "check_name", "key_value").alias("_label")
    )
    for status, keys in _KEYS_BY_STATUS.items():
        label = coalesce(
            *(_format_key_label(key) for key in keys if key.table == table)
        )
        status_lookup = labels.withColumn(status, lit(status))
        exposures = salted_lookup(
            exposures.withColumn("_label", label), status_lookup, "_label", "left"
        )
    status = coalesce(*_KEYS_BY_STATUS, lit(CLEAN))
    return exposures.withColumn("status", status).drop("_label", *_KEYS_BY_STATUS)


def _format_key_label(key: UniqueKey) -> Column:
    return when(key.among(), concat(lit(f"{key.name} "), key.column))
