"""Tests for the load's shuffle volume, output compression and shuffle file cleanup."""

import time

import pyarrow.parquet as pq
import pytest

from claimroles.operators.joins import spread_join
from claimroles.plans.load import replace_target
from claimroles.roles.assembly import build_contact_roles
from claimroles.roles.policies import POLICIES
from claimroles.sources.staging import read_staging
from tests.extracts import make_extract_with_default_rules
from tests.helpers import (
    NO_BROADCAST,
    settings,
    get_shuffle_row_counts,
    get_operator_metrics,
)


def test_salting_adds_little_shuffle_overhead(spark):
    left_df = spark.range(50_000).selectExpr("'claim' || id AS key")

    def get_shuffle_bytes(df):
        return sum(get_operator_metrics(df, "Exchange", "shuffleBytesWritten"))

    with settings(spark, NO_BROADCAST):
        right_df = left_df.where("key LIKE '%7'")
        salted_df = spread_join(left_df, right_df, "key", "left")
        unsalted_df = left_df.join(right_df, "key", "left")

        assert get_shuffle_bytes(salted_df) < 1.2 * get_shuffle_bytes(unsalted_df)


@pytest.mark.parametrize("policy", POLICIES)
def test_only_deduplication_shuffles_all_roles(spark, tmp_path, policy):
    extract = make_extract_with_default_rules().claim(1, "motor")
    num_contacts = 20
    roles_per_contact = 30
    for i in range(num_contacts):
        extract.contact(100 + i, 999, case=11)
    for role_index in range(roles_per_contact):
        codes = {"header_type_code": 999, "link_type_code": 1}
        extract.add("role_rules", product="motor", role=f"role{role_index}", **codes)

    with settings(spark, NO_BROADCAST):
        roles_df = build_contact_roles(
            read_staging(spark, extract.write(tmp_path)), POLICIES[policy]
        )

        assert (
            get_shuffle_row_counts(roles_df).count(num_contacts * roles_per_contact)
            == 1
        )


def test_completed_load_cleans_up_shuffle_files(spark, example, tmp_path):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            name
            for name in disk_manager.getAllFiles().mkString("\n").split()
            if "/shuffle_" in name
        }

    staging = read_staging(spark, example.folder)
    # Build the plan once up front to run the size checks, which are not part of the load's write.
    build_contact_roles(staging)
    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll

    replace_target(staging, str(tmp_path))

    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_target_uses_zstd_unless_session_sets_codec(
    spark, example, tmp_path, chosen, codec
):
    with settings(spark, chosen):
        replace_target(read_staging(spark, example.folder), str(tmp_path))

    footers = [pq.read_metadata(file) for file in tmp_path.rglob("part-*.parquet")]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        codec
    }
