"""Tests for the delta merge, which must produce the same result as a full load."""

from collections import Counter
from datetime import datetime

import pytest

from claimroles.errors import SchemaError, SettingError
from claimroles.plans.delta import load_as_of, merge_delta
from claimroles.queries.jobs import DEFAULT_CUT_OFF, merge_delta_roles
from claimroles.roles import increments
from claimroles.roles.assembly import (
    LOAD_TABLES,
    build_candidate_roles,
    build_role_lookups,
)
from claimroles.roles.increments import narrow_lookups
from claimroles.roles.policies import CLAIM_FALLBACK, OWN_CASE
from claimroles.roles.target import read_roles
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import read_staging
from tests.helpers import (
    NO_BROADCAST,
    bag,
    get_reference_rows,
    settings,
    get_downstream_operators,
    stop,
)

LATER = datetime(2024, 11, 5)


def expected_changes(folder: str, definition: str) -> Counter:
    """Return the inserts, deletes and updates between two full loads, diffed in plain Python."""

    def index_by_assignment(cut_off):
        rows = get_reference_rows(folder, definition, cut_off)
        return {tuple(value or "" for value in row[3:]): row for row in rows}

    old = index_by_assignment(str(DEFAULT_CUT_OFF))
    new = index_by_assignment(None)
    return Counter(
        [("insert", *new[key]) for key in new.keys() - old.keys()]
        + [("delete", *old[key]) for key in old.keys() - new.keys()]
        + [
            ("update", *new[key])
            for key in old.keys() & new.keys()
            if old[key] != new[key]
        ]
    )


def test_merge_requires_target_loaded_with_same_policy(spark, example, tmp_path):
    staging = read_staging(spark, example.folder)

    with pytest.raises(SchemaError, match="no table has been published"):
        merge_delta(staging, str(tmp_path), DEFAULT_CUT_OFF)
    with pytest.raises(
        SettingError, match="holds own_case roles, not claim_fallback roles"
    ):
        merge_delta(staging, example.target, DEFAULT_CUT_OFF, CLAIM_FALLBACK)


def test_narrowed_lookups_produce_same_roles_for_contact_subset(spark, sample):
    staging = read_staging(spark, sample.folder)
    contacts_df = staging.contacts.where("header_id % 40 = 0")
    full_lookups = build_role_lookups(staging, CLAIM_FALLBACK)

    with Scratch(spark) as scratch:
        narrowed_lookups = narrow_lookups(contacts_df, full_lookups, scratch)

        assert (
            narrowed_lookups.offers.anchored.count()
            < full_lookups.offers.anchored.count() / 4
        )
        assert bag(build_candidate_roles(contacts_df, narrowed_lookups)) == bag(
            build_candidate_roles(contacts_df, full_lookups)
        )


def test_small_delta_filters_every_table_before_any_aggregate_or_shuffle(
    spark, sample, tmp_path, monkeypatch
):
    staging = read_staging(spark, sample.folder)
    target = str(tmp_path)
    since = datetime(2024, 12, 28)
    load_as_of(staging, target, since)
    original_keep = Scratch.keep
    scans_by_table = {table: [] for table in LOAD_TABLES if table != "role_rules"}

    def record_plan(scratch, df):
        for table, scans in scans_by_table.items():
            scans += get_downstream_operators(table, df)
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", record_plan)
    monkeypatch.setattr(increments, "SMALL_SHARE", 0.5)
    with settings(spark, NO_BROADCAST):
        assert not merge_delta(staging, target, since).isEmpty()

    assert all(scans_by_table.values())
    for operators in (
        operators for scans in scans_by_table.values() for operators in scans
    ):
        expensive_ops = [
            op for op in operators if op.endswith(("Aggregate", "Exchange", "Join"))
        ]
        assert expensive_ops[:1] in ([], ["BroadcastHashJoin"])
    assert bag(read_roles(spark, target)) == bag(read_roles(spark, sample.target))
