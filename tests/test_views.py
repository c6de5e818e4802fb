"""Tests that catalog views stay in sync with published tables and can be queried with plain SQL."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from claimroles.errors import SchemaError, SettingError
from claimroles.queries.household import hh_orphan_role_summary
from claimroles.sources import keyed
from claimroles.sources.catalog import CatalogTable
from claimroles.sources.schemas import BIGINT, build_schema
from claimroles.sources.staging import read_staging
from claimroles.sources.views import ViewSyncedTable
from claimroles.streaming.arrivals import read_landing_stream
from claimroles.streaming.orphan_incidents import (
    daily_count_table,
    maintain_daily_counts,
)
from tests.extracts import worked_example
from tests.helpers import Stopped, bag, get_reference_rows, stop
from tests.test_streaming import land_files

PAIRS_SCHEMA = build_schema(id=BIGINT, value=BIGINT)


def make_pairs_table(spark, target, buckets=1):
    return ViewSyncedTable(
        spark, str(target), "pairs", PAIRS_SCHEMA, ["id"], buckets=buckets
    )


def make_pairs(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "id AS value")


def read_view_rows(spark, view_name):
    """Return the view's rows as a multiset, using plain SQL in a new session without this library."""
    return bag(spark.newSession().sql(f"SELECT * FROM {view_name}"))


@pytest.mark.parametrize("buckets", [1, 4])
def test_view_reflects_upserts_and_deletes(
    spark, database, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(keyed, "MOST_CHANGE_SETS", 2)
    # Spark redacts table property values that contain a word such as "secret".
    table = make_pairs_table(spark, tmp_path / "secret pairs", buckets)
    view_name = f"{database}.pairs"
    rng, expected = random.Random(0), {}
    table.expose(view_name)
    assert not read_view_rows(spark, view_name)

    for step, size in enumerate([0, 9, 2, 3, 0, 2, 6]):
        changes = [
            (key, step, rng.random() < 0.3)
            for key in rng.sample([None, *range(11)], size)
        ]
        table.upsert(
            spark.createDataFrame(changes, "id bigint, value bigint, _deleted boolean")
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}

        assert read_view_rows(spark, view_name) == {
            row: 1 for row in expected.items() if row[1] is not None
        }

    pre_compaction_df = spark.table(view_name)
    table.compact()
    assert read_view_rows(spark, view_name) == bag(pre_compaction_df)
    assert "JOIN" not in CatalogTable(spark, view_name).state()


def test_table_only_modifies_views_it_owns(spark, database, tmp_path):
    table = make_pairs_table(spark, tmp_path / "pairs")
    view_name = f"{database}.pairs"
    table.expose(view_name)

    with pytest.raises(SettingError, match="is no view of"):
        make_pairs_table(spark, tmp_path / "others").expose(view_name)
    with pytest.raises(SettingError, match="changes only with that"):
        CatalogTable(spark, view_name).replace(make_pairs(spark, 1))

    spark.sql(f"DROP VIEW {view_name}")
    table.replace(make_pairs(spark, 2))
    spark.sql(f"CREATE VIEW {view_name} AS SELECT 7L AS id, 7L AS value")
    table.replace(make_pairs(spark, 3))
    assert read_view_rows(spark, view_name) == {(7, 7): 1}

    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert table.replace(make_pairs(spark, 4)).number == 3


def test_slower_concurrent_writer_does_not_revert_view(spark, database, monkeypatch):
    target = f"catalog:{database}.pairs"
    original_follow = CatalogTable.follow
    make_pairs_table(spark, target).replace(make_pairs(spark, 1))

    def follow_after_concurrent_write(*args):
        monkeypatch.undo()
        make_pairs_table(spark, target).replace(make_pairs(spark, 3))
        original_follow(*args)

    monkeypatch.setattr(CatalogTable, "follow", follow_after_concurrent_write)
    make_pairs_table(spark, target).replace(make_pairs(spark, 2))

    assert read_view_rows(spark, f"{database}.pairs") == bag(make_pairs(spark, 3))


def test_view_syncs_when_restart_skips_committed_batch(
    spark, example, database, tmp_path, monkeypatch
):
    rows = worked_example().rows
    incidents_df = read_staging(spark, example.folder).incidents
    tables = ("exposures_motor", "exposures_household")
    view_name = f"{database}.counts"
    streams = [land_files(spark, tmp_path, table, rows[table]) for table in tables]
    counts_table = daily_count_table(spark, f"catalog:{view_name}")
    original_follow = CatalogTable.follow

    def fail_after_first_commit(*args):
        (stop if counts_table.current().number else original_follow)(*args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(CatalogTable, "follow", fail_after_first_commit)
        maintain_daily_counts(
            *streams, incidents_df, f"catalog:{view_name}"
        ).awaitTermination()
    assert not read_view_rows(spark, view_name)
    maintain_daily_counts(
        *streams, incidents_df, f"catalog:{view_name}"
    ).awaitTermination()

    assert counts_table.current().number == 1 and read_view_rows(
        spark, view_name
    ) == bag(counts_table.read())
    assert sum(row[2] for row in read_view_rows(spark, view_name)) == sum(
        len(rows[table]) for table in tables
    )


def test_streams_from_catalog_table_to_view(spark, run, example, database):
    exposures_df = read_staging(spark, example.folder).exposures_motor
    landing_table = f"{database}.landing"
    spark.catalog.createTable(
        landing_table, source="parquet", schema=exposures_df.schema
    )
    command = f"stream-links --arrivals catalog:{landing_table} --target catalog:{database}.picks"

    assert run(command)[0] == 0 and not read_view_rows(spark, f"{database}.picks")
    for batch in range(2):
        exposures_df.where(f"pmod(hash(exposure_id), 2) = {batch}").write.insertInto(
            landing_table
        )
        assert run(command)[0] == 0

    expected_rows = get_reference_rows(example.folder, "pick_motor_case_links")
    assert read_view_rows(spark, f"{database}.picks") == expected_rows


def test_rejects_source_tables_where_stream_would_miss_inserts(
    spark, example, database, tmp_path
):
    contacts_df = read_staging(spark, example.folder).contacts
    contacts_df.write.partitionBy("product").saveAsTable(f"{database}.scattered")
    contacts_df.drop("product").write.parquet(
        external_path := str(tmp_path / "elsewhere")
    )
    spark.sql(
        f"ALTER TABLE {database}.scattered ADD PARTITION (product=0) LOCATION '{external_path}'"
    )
    contacts_df.write.saveAsTable(f"{database}.in_orc", "orc")
    CatalogTable(spark, f"{database}.refreshed").replace(contacts_df)
    spark.sql(f"CREATE VIEW {database}.viewed AS SELECT * FROM {database}.refreshed")

    for table_name in ("scattered", "in_orc", "refreshed", "viewed"):
        with pytest.raises(SettingError, match=table_name):
            read_landing_stream(spark, "contacts", f"catalog:{database}.{table_name}")
    with pytest.raises(SchemaError):
        read_landing_stream(spark, "contacts", f"catalog:{database}.absent")
