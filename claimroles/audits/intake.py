"""Data quality checks on the staging tables, to run before a load."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimroles.domain import OWN_DAMAGE, OWN_INJURY
from claimroles.functions.classify import is_household_third_party_exposure
from claimroles.functions.codes import is_blank, is_code
from claimroles.operators.groups import union_by_name
from claimroles.sources.schemas import STAGING_SCHEMAS, TEXT
from claimroles.sources.staging import Staging


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint on a column, optionally limited to the rows matching ``among``."""

    name: str
    table: str
    column: str
    among: Callable[[], Column] = lambda: lit(True)


# Duplicates of these keys block the own-case load: it has no tie-breaker between two exposures.
BLOCKING_KEYS = (
    UniqueKey(
        "hh_tp_case",
        "exposures_household",
        "case_id",
        is_household_third_party_exposure,
    ),
    UniqueKey(
        "motor_ad_case",
        "exposures_motor",
        "case_id",
        lambda: is_code("origin", OWN_DAMAGE),
    ),
    UniqueKey(
        "motor_pa_case",
        "exposures_motor",
        "case_id",
        lambda: is_code("origin", OWN_INJURY),
    ),
)
EXPOSURE_ID_KEYS = (
    UniqueKey("motor_exposure", "exposures_motor", "exposure_id"),
    UniqueKey("household_exposure", "exposures_household", "exposure_id"),
)
UNIQUE_KEYS = (
    *BLOCKING_KEYS,
    UniqueKey("claim", "claims", "claim_id"),
    UniqueKey("claim_root", "claims", "root_case_id"),
    UniqueKey("claim_contact", "claim_contacts", "claim_contact_id"),
    *EXPOSURE_ID_KEYS,
    UniqueKey("incident", "incidents", "incident_id"),
)

# (child table, key columns, parent table). The key columns have the same names in both tables.
FOREIGN_KEYS = (
    ("contacts", ("root_case_id",), "claims"),
    ("contacts", ("header_id",), "headers"),
    ("claim_contacts", ("claim_id",), "claims"),
    ("claim_contacts", ("contact_id",), "contacts"),
    ("exposures_motor", ("claim_id",), "claims"),
    ("exposures_motor", ("incident_id",), "incidents"),
    ("exposures_household", ("claim_id",), "claims"),
    ("exposures_household", ("incident_id",), "incidents"),
    ("selected_risks", ("root_case_id",), "claims"),
    ("selected_risks", ("policy_key", "risk_id"), "risk_units"),
    ("case_records", ("root_case_id",), "claims"),
)


def duplicate_keys(
    staging: Staging, keys: Sequence[UniqueKey] = UNIQUE_KEYS
) -> DataFrame:
    """Return the non-null key values that appear in multiple rows, including exact duplicates.

    Each table is scanned once, regardless of how many of its keys are checked.
    """

    def build_key_struct(key: UniqueKey) -> Column:
        value = when(key.among(), col(key.column).cast("string"))
        return struct(lit(key.name).alias("check_name"), value.alias("key_value"))

    tables = list(dict.fromkeys(key.table for key in keys))
    staging.open(*tables)
    key_values = union_by_name(
        staging.table(table).select(
            inline(
                array(*(build_key_struct(key) for key in keys if key.table == table))
            )
        )
        for table in tables
    )
    return (
        key_values.where(isnotnull("key_value"))
        .groupBy("check_name", "key_value")
        .agg(count("*").alias("row_count"))
        .where(col("row_count") > 1)
        .withColumn(
            "blocks_load", col("check_name").isin([key.name for key in BLOCKING_KEYS])
        )
    )


def count_dangling_references(staging: Staging) -> DataFrame:
    """Count rows with a non-null key, and those with no parent, for each of ``FOREIGN_KEYS``."""
    staging.open(
        *{name for child, _, parent in FOREIGN_KEYS for name in (child, parent)}
    )
    return union_by_name(
        _count_dangling_keys(staging, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def profile_column_completeness(staging: Staging) -> DataFrame:
    """Count rows, nulls and blank strings for every schema column, in one scan per table."""
    staging.open(*STAGING_SCHEMAS)
    return union_by_name(
        _profile_table_completeness(name, staging.table(name))
        for name in STAGING_SCHEMAS
    )


def _count_dangling_keys(
    staging: Staging, child_table: str, columns: Sequence[str], parent_table: str
) -> DataFrame:
    """Count dangling keys with a union and aggregation, avoiding a join on skewed keys."""
    child_keys = staging.table(child_table).selectExpr(*columns, "1 AS naming")
    parent_keys = staging.table(parent_table).selectExpr(*columns, "0 AS naming")
    key_counts = (
        union_by_name([child_keys, parent_keys])
        .dropna()
        .groupBy(*columns)
        .agg(expr("sum(naming) AS uses"), expr("min(naming) = 1 AS missing"))
    )
    return key_counts.selectExpr(
        f"'{child_table}' AS table_name",
        f"'{', '.join(columns)}' AS key_columns",
        f"'{parent_table}' AS named_table",
        "ifnull(sum(uses), 0) AS keyed_rows",
        "ifnull(sum(uses) FILTER (WHERE missing), 0) AS dangling_rows",
        "count_if(missing) AS missing_keys",
    )


def _profile_table_completeness(table_name: str, df: DataFrame) -> DataFrame:
    row_count = count("*").alias("row_count")
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            row_count,
            count_if(isnull(field.name)).alias("null_count"),
            count_if(
                is_blank(field.name) if field.dataType == TEXT else lit(False)
            ).alias("blank_count"),
        )
        for field in STAGING_SCHEMAS[table_name]
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(table_name).alias("table_name"), inline("columns")
    )
