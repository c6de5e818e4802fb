"""Tests for loading between databases, with per-table sources and a catalog table as the target."""

import re

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from claimroles.errors import ConcurrentWriteError, SchemaError, SettingError
from claimroles.operators.buckets import bucket_join
from claimroles.operators.joins import BROADCAST_BYTES_KEY
from claimroles.operators.sieves import BLOOM_FILTER_BYTES_KEY
from claimroles.operators.skew import find_hot_keys
from claimroles.plans.databases import register_tables
from claimroles.plans.delta import merge_delta
from claimroles.queries.jobs import (
    DEFAULT_CUT_OFF,
    load_from_bucketed_tables,
    merge_catalog_target,
    refresh_catalog_target,
)
from claimroles.roles.policies import CLAIM_FALLBACK
from claimroles.roles.target import open_target, read_roles
from claimroles.sources.catalog import CatalogTable, Layout
from claimroles.sources.keyed import DELETED
from claimroles.sources.schemas import CONTACT_ROLES
from claimroles.sources.scratch import keep
from claimroles.sources.staging import read_staging
from tests.helpers import (
    FIXED_PARTITIONS,
    NO_BROADCAST,
    Stopped,
    bag,
    largest_task_share,
    physical_plan,
    settings,
    stop,
)


def read_ids(spark, table_name):
    """Return the table's sorted IDs, read with plain SQL in a new session to bypass this library."""
    return sorted(
        row.id
        for row in spark.newSession().sql(f"SELECT * FROM {table_name}").collect()
    )


@pytest.mark.parametrize(
    "earlier",
    [None, "TABLE {} USING parquet AS SELECT -1L AS id", "VIEW {} AS SELECT -1L AS id"],
    ids=["nothing", "managed table", "view"],
)
def test_refresh_replaces_any_existing_table_or_view(spark, database, earlier):
    table_name = f"{database}.numbers"
    if earlier:
        spark.sql(f"CREATE {earlier.format(table_name)}")
    table = CatalogTable(spark, table_name)

    table.replace(spark.range(5), run="1")
    previous_version_df = spark.table(table_name)
    table.replace(spark.range(7, 9), run="11")

    assert read_ids(spark, table_name) == [7, 8] and table.read().count() == 2
    assert previous_version_df.count() == 5
    assert table.is_from("11") and not table.is_from("1")
    assert sorted(table.folders().values()) == [False, True]
    table.replace(spark.range(0))
    assert read_ids(spark, table_name) == []


def test_failed_interrupted_or_conflicting_refresh_is_not_committed(
    spark, database, monkeypatch
):
    table_name = f"{database}.numbers"
    table = CatalogTable(spark, table_name)
    table.replace(spark.range(2))
    failing_col = when(col("id") < 90, col("id")).otherwise(raise_error("lost"))

    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(100).withColumn("id", failing_col))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table, "_switch_to", stop)
        table.replace(spark.range(100))
    assert read_ids(spark, table_name) == [0, 1]

    concurrent_writer = CatalogTable(spark, table_name)
    monkeypatch.setattr(
        table, "_write", lambda *_: concurrent_writer.replace(spark.range(3))
    )
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.range(100))
    assert read_ids(spark, table_name) == [0, 1, 2]


@pytest.mark.parametrize(
    "definition",
    [
        "(id bigint) USING parquet",
        "(id bigint, kind int) USING orc",
        "(id bigint, kind int) USING parquet PARTITIONED BY (kind)",
        "(id bigint, kind int) USING parquet CLUSTERED BY (id) INTO 2 BUCKETS",
    ],
)
def test_refresh_rejects_mismatched_schema_format_or_layout(
    spark, database, definition
):
    spark.sql(f"CREATE TABLE {database}.other {definition}")
    table = CatalogTable(spark, f"{database}.other")

    with pytest.raises(SettingError):
        table.replace(spark.range(2).withColumn("kind", lit(1)))
    assert table.folders() == {}


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {BROADCAST_BYTES_KEY: "0"},
        {BROADCAST_BYTES_KEY: "0", BLOOM_FILTER_BYTES_KEY: "0"},
    ],
    ids=["broadcast", "sieved", "shuffled"],
)
def test_merge_applies_changes_to_externally_loaded_table(spark, database, limits):
    table_name = f"{database}.roles"
    columns = CONTACT_ROLES.names[::-1]
    roles_df = spark.range(4).selectExpr(
        "string(id) AS claim_contact_id", "'driver' AS role"
    )
    roles_df = roles_df.to(CONTACT_ROLES)
    roles_df.where("claim_contact_id < 3").select(*columns).write.saveAsTable(
        table_name
    )
    changes_df = roles_df.where("claim_contact_id > 0").withColumns(
        {"exposure_id": lit(""), DELETED: col("claim_contact_id") == "1"}
    )

    with settings(spark, NO_BROADCAST | limits):
        target = open_target(spark, f"catalog:{table_name}")
        target.check_mergeable()
        target.merge(keep(changes_df))

    merged_df = spark.table(table_name)
    assert merged_df.columns == columns
    assert bag(merged_df.select("claim_contact_id", "exposure_id")) == dict.fromkeys(
        [("0", None), ("2", ""), ("3", "")], 1
    )


def test_merge_requires_matching_policy_and_no_concurrent_write(
    spark, example, database
):
    staging = read_staging(spark, example.folder)
    target = f"catalog:{database}.roles"
    roles_df = read_roles(spark, example.target)

    with pytest.raises(SchemaError, match="there is no table"):
        merge_delta(staging, target, DEFAULT_CUT_OFF)
    open_target(spark, target, CLAIM_FALLBACK).replace(roles_df, run="7")
    with pytest.raises(
        SettingError, match="holds claim_fallback roles, not own_case roles"
    ):
        merge_delta(staging, target, DEFAULT_CUT_OFF)

    stale_target = open_target(spark, target, CLAIM_FALLBACK)
    open_target(spark, target, CLAIM_FALLBACK).replace(roles_df)
    with pytest.raises(ConcurrentWriteError):
        stale_target.merge(roles_df.withColumn(DELETED, lit(True)))
    assert bag(read_roles(spark, target)) == bag(roles_df)


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ("--target catalog:nowhere.roles", "there is no database nowhere"),
        ("--target catalog:roles;drop", "is no name"),
        ("--target roles --source claim=/x", "there is no staging table claim"),
        ("--target roles --source /x", "--source takes TABLE=LOCATION"),
    ],
)
def test_load_rejects_invalid_source_or_target(run, example, options, message):
    exit_code, output = run(f"load --input {example.folder} {options}")

    assert exit_code == 1 and message in output


def test_register_tables_rejects_existing_table_name(spark, example, database):
    register_tables(spark, example.folder, database, ["claims"])

    with pytest.raises(SettingError, match="already has"):
        register_tables(spark, example.folder, database, ["headers", "claims"])
    assert not spark.catalog.tableExists(f"{database}.headers")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bucket_join_avoids_skew_from_hot_and_null_keys(spark, database, how):
    lookup = CatalogTable(
        spark, f"{database}.lookup", Layout(bucket_by=("key",), buckets=8)
    )
    lookup.replace(
        spark.range(3000).selectExpr("nullif(id div 3, 0) AS key", "id % 2 AS kind")
    )
    skewed_df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id % 2 AS kind", "id"
    )

    with settings(spark, FIXED_PARTITIONS):
        joined_df = bucket_join(
            skewed_df,
            lookup.read(),
            ["key", "kind"],
            how,
            find_hot_keys(skewed_df, "key"),
        )

        assert bag(joined_df) == bag(
            skewed_df.join(lookup.read(), ["key", "kind"], how)
        )
        assert "Bucketed: true" in physical_plan(joined_df)
        assert largest_task_share(joined_df) < 0.25
