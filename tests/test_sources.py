"""Tests for reading staging tables, publishing tables, and managing scratch space."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimroles.audits.intake import (
    FOREIGN_KEYS,
    profile_column_completeness,
    count_dangling_references,
)
from claimroles.errors import ConcurrentWriteError, SchemaError, SettingError
from claimroles.plans.load import load_roles
from claimroles.session import run_concurrently
from claimroles.sources import keyed
from claimroles.sources.files import Folder
from claimroles.sources.keyed import DELETED, KeyedTable
from claimroles.sources.publishing import Publication
from claimroles.sources.schemas import BIGINT, STAGING_SCHEMAS, TEXT, build_schema
from claimroles.sources.scratch import Scratch, keep, scratch_scope, get_checkpoint_dir
from claimroles.sources.staging import read_staging
from tests.extracts import Extract, worked_example, write_table
from tests.helpers import Stopped, bag, snapshot_files, stop


def test_schema_error_lists_every_violation(spark, tmp_path):
    pq.write_table(
        pa.table({"header_id": ["1"], "case_id": [2]}), tmp_path / "headers.parquet"
    )
    staging = read_staging(spark, tmp_path)

    with pytest.raises(SchemaError) as exc_info:
        staging.open("headers")
    assert str(exc_info.value) == (
        "table headers: column header_id is string, expected bigint; "
        "column header_type_code is missing"
    )
    with pytest.raises(SchemaError, match="table claims: no data found"):
        staging.open("claims")


def write_split_contacts(folder: Path, transform) -> str:
    """Write the worked example with contacts in two files, applying ``transform`` to the second."""
    extract = worked_example()
    contacts = extract.rows.pop("contacts")
    contacts_dir = folder / "contacts.parquet"
    write_table(contacts_dir / "0.parquet", "contacts", contacts[:4])
    write_table(contacts_dir / "1.parquet", "contacts", contacts[4:])
    pq.write_table(
        transform(pq.read_table(contacts_dir / "1.parquet")), contacts_dir / "1.parquet"
    )
    return extract.write(folder)


def cast_column(table: pa.Table, column: str, data_type: pa.DataType) -> pa.Table:
    return table.drop([column]).append_column(column, table[column].cast(data_type))


@pytest.mark.parametrize(
    ("spoil", "fault"),
    [
        (lambda table: table.drop(["root_case_id"]), "root_case_id is missing"),
        (lambda table: table.drop(["claim_ref"]), "claim_ref is missing"),
        (lambda table: table.drop(["link_type_code"]), "link_type_code is missing"),
        (lambda table: table.drop(["created_at"]), "created_at is missing"),
        (
            lambda table: cast_column(table, "header_id", pa.string()),
            "header_id is string",
        ),
        (lambda table: cast_column(table, "header_id", pa.int32()), "header_id is int"),
    ],
)
def test_schema_mismatch_in_last_file_fails_profiling_and_load(
    spark, tmp_path, spoil, fault
):
    staging = read_staging(spark, write_split_contacts(tmp_path / "an extract", spoil))
    message = f"table contacts: column {fault}.*1.parquet"

    with pytest.raises(SchemaError, match=message):
        profile_column_completeness(staging)
    with pytest.raises(SchemaError, match=message):
        load_roles(staging, f"{tmp_path}/roles")
    assert not (tmp_path / "roles").exists()


def test_compatible_schema_differences_between_files_are_accepted(spark, tmp_path):
    def apply_compatible_changes(table):
        min_longs = pa.array([-(2**63)] * len(table))
        table = cast_column(table, "created_at", pa.timestamp("us", "UTC")).drop(
            ["link_id"]
        )
        return table.append_column("link_id", min_longs).append_column(
            "extra", min_longs
        )

    assert (
        read_staging(
            spark, write_split_contacts(tmp_path, apply_compatible_changes)
        ).contacts.count()
        == 8
    )


def test_extra_columns_and_utc_timestamps_are_accepted(spark, example, tmp_path):
    table = pq.read_table(f"{example.folder}/exposures_household.parquet").drop(
        ["created_at"]
    )
    timestamps = pa.array(
        [datetime(2024, 3, 1, 23)] * len(table), pa.timestamp("us", "UTC")
    )
    table = table.append_column("created_at", timestamps).append_column(
        "extracted_at", timestamps
    )
    pq.write_table(table, tmp_path / "exposures_household.parquet")

    exposures = read_staging(spark, tmp_path).exposures_household

    assert exposures.schema == STAGING_SCHEMAS["exposures_household"]
    assert exposures.first().created_at == datetime(2024, 3, 1, 23)


def test_tables_can_be_read_from_a_catalog(spark, example):
    claims = read_staging(spark, example.folder).claims
    spark.sql("CREATE DATABASE legacy")
    reordered = claims.select(lit(1).alias("extra"), *reversed(claims.columns))
    reordered.write.saveAsTable("legacy.claims")
    staging = read_staging(spark, "catalog:legacy")

    assert bag(staging.claims) == bag(claims)
    with pytest.raises(SchemaError, match="table contacts: no data found"):
        staging.open("contacts")


def test_empty_tables_are_profiled_as_zeros(spark, tmp_path):
    staging = read_staging(spark, Extract().write(tmp_path))

    columns = profile_column_completeness(staging).collect()
    references = count_dangling_references(staging).collect()

    assert len(columns) == sum(map(len, STAGING_SCHEMAS.values()))
    assert len(references) == len(FOREIGN_KEYS)
    assert {row[-3:] for row in columns + references} == {(0, 0, 0)}


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    folder = worked_example().write(tmp_path / "first extract")
    before = read_staging(spark, folder).fingerprint()
    assert before == read_staging(spark, folder).fingerprint()

    write_table(Path(folder, "incidents.parquet"), "incidents", [])

    assert read_staging(spark, folder).fingerprint() not in (before, None)


def make_score_table(spark, folder, buckets):
    schema = build_schema(name=TEXT, score=BIGINT)
    return KeyedTable(spark, str(folder), "scores", schema, ["name"], buckets=buckets)


@pytest.fixture(params=[1, 4], ids=["plain", "in buckets"])
def table(spark, tmp_path, request):
    return make_score_table(spark, tmp_path, request.param)


@pytest.fixture
def scores(spark):
    """Return a function that builds a scores DataFrame from a SQL VALUES list."""
    return lambda values: spark.sql(
        f"SELECT string(col1) AS name, bigint(col2) AS score FROM VALUES {values}"
    )


def test_upserts_are_merged_on_read_and_compacted_into_snapshot(spark, table, scores):
    assert table.read().isEmpty()
    table.replace(scores("('a', 1), ('b', 1), ('c', 1), (NULL, 1)"))
    table.upsert(scores("('a', 2), ('d', 2), (NULL, 2)"))
    table.upsert(
        scores("('a', 3), ('b', 0), ('d', 0)").withColumn(DELETED, col("score") == 0)
    )
    table.upsert(scores("('d', 4)"))
    expected = {("a", 3): 1, ("c", 1): 1, ("d", 4): 1, (None, 2): 1}
    assert bag(table.read()) == expected

    [subfolder] = table.compact().subfolders

    assert (
        bag(table.read())
        == bag(spark.read.parquet(f"{table.location}/{subfolder}"))
        == expected
    )


def test_change_set_count_stays_bounded(table, scores):
    versions = [table.upsert(scores(f"('a', {score})")) for score in range(20)]

    assert max(len(version.subfolders) for version in versions) <= 16
    assert list(bag(table.read())) == [("a", 19)]


def test_single_key_change_reads_and_rewrites_only_its_bucket(
    spark, scores, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MOST_CHANGE_SETS", 2)
    table = make_score_table(spark, tmp_path, buckets=16)
    change = scores("('7', 1)")
    initial_df = spark.range(1600).selectExpr("string(id) AS name", "0L AS score")
    [snapshot] = table.replace(initial_df, in_buckets=True).subfolders

    def sum_scores(df):
        buckets_read.update(Path(file).parent.name for file in df.inputFiles())
        return df.groupBy("name").agg(F.sum("score").alias("score"))

    buckets_read = set()
    *_, version = (table.absorb(change, sum_scores) for _ in range(3))

    [compacted] = set(version.subfolders) - {snapshot}
    assert (
        buckets_read == {path.name for path in Path(tmp_path, compacted).glob("*=*")}
        and len(buckets_read) == 1
    )
    assert spark.read.parquet(f"{tmp_path}/{compacted}").count() < 150
    assert bag(table.read().groupBy("score").count()) == {(0, 1599): 1, (3, 1): 1}


def test_merging_a_run_is_idempotent_across_compaction(table, scores):
    def sum_scores(df):
        return df.groupBy("name").agg(F.sum("score").alias("score"))

    table.absorb(scores("('a', 1), (NULL, 1)"), sum_scores, run="first")
    table.absorb(scores("('b', 5), (NULL, 5)"), sum_scores, run="second")
    table.compact()
    table.absorb(scores("('b', 5), (NULL, 5)"), sum_scores, run="second")

    assert bag(table.read()) == {("a", 1): 1, ("b", 5): 1, (None, 6): 1}


def test_publish_is_atomic_and_retains_old_files(spark, table, scores, monkeypatch):
    first_version = table.replace(scores("('a', 1)"))
    active_reader = table.read()
    first_files = snapshot_files(table.location)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Publication, "publish", stop)
        table.replace(scores("('lost', 0)"))
    assert table.current() == first_version
    assert Publication(spark, table.location).unused_subfolders() == []

    table.replace(scores("('b', 2)"))

    assert list(bag(table.read())) == [("b", 2)]
    assert list(bag(active_reader)) == [("a", 1)]
    assert first_files.items() <= snapshot_files(table.location).items()
    assert len(Publication(spark, table.location).unused_subfolders()) == 2


def test_upsert_based_on_stale_version_is_rejected(table, scores):
    stale_version = table.replace(scores("('a', 1)"))
    table.upsert(scores("('a', 2)"))

    with pytest.raises(ConcurrentWriteError):
        table.upsert(scores("('a', 3)"), after=stale_version)
    assert list(bag(table.read())) == [("a", 2)]


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))

    for name in map(str, range(20)):
        created = run_concurrently(
            spark, [partial(folder.create_text, name, str(n)) for n in range(8)]
        )
        assert created.count(True) == 1 and folder.read_text(name) == str(
            created.index(True)
        )


def test_scratch_scope_cleans_up_data_materialized_on_any_thread(spark):
    with scratch_scope(spark) as scratch:
        [scoped_df] = run_concurrently(spark, [lambda: keep(spark.range(3))])
        assert all(scratch.location in file for file in scoped_df.inputFiles())

    assert not Path(scratch.location).exists()
    assert keep(spark.range(3)).count() == 3


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    (root / "not ours").write_text("")

    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.location).parent == root

    assert not Path(scratch.location).exists()
    assert (root / "not ours").exists()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host:443"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
