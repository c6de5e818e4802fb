"""Tests for physical plan properties that determine whether a job scales."""

import inspect
import re
from pathlib import Path

import pytest

from claimroles.cli import REPORTS
from claimroles.operators.skew import HOT_KEY_ROWS_KEY
from claimroles.queries import steps
from claimroles.roles.assembly import (
    build_candidate_roles,
    build_contact_roles,
    build_role_lookups,
)
from claimroles.roles.policies import OWN_CASE
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import read_staging
from tests.helpers import (
    FIXED_PARTITIONS,
    NO_BROADCAST,
    largest_task_share,
    physical_plan,
    settings,
)

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Window",
    "Python",
    "Pandas",
)
VERBOSE_PLAN_CONF = {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "2000"}


def find_table_scans(table: str, plan: str) -> list[str]:
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_cross_join_window_or_python_udf(spark, example, name, monkeypatch):
    plans = []

    def capture_plan(_, df):
        plans.append(physical_plan(df))
        return df

    monkeypatch.setattr(Scratch, "keep", capture_plan)
    reads_roles = "target" in inspect.signature(REPORTS[name]).parameters
    with settings(spark, NO_BROADCAST):
        params = {"target": example.target} if reads_roles else {}
        plans.append(physical_plan(REPORTS[name](spark, example.folder, **params)))

    assert not [
        operator
        for operator in FORBIDDEN_OPERATORS
        if any(operator in plan for plan in plans)
    ]


def test_load_scans_largest_tables_once_and_broadcasts_only_rules(spark, example):
    with settings(spark, VERBOSE_PLAN_CONF):
        plan = physical_plan(build_contact_roles(read_staging(spark, example.folder)))

    [contacts_scan] = find_table_scans("contacts", plan)
    assert "created_at" not in contacts_scan and "link_id" not in contacts_scan
    assert (
        len(find_table_scans("claim_contacts", plan))
        == len(find_table_scans("headers", plan))
        == 1
    )
    assert (
        plan.count("BroadcastExchange")
        == len(find_table_scans("role_rules", plan))
        == 2
    )


def test_load_samples_each_table_at_most_once(spark, sample, monkeypatch):
    df_class = type(spark.range(0))
    sampled_tables = []
    original_sample = df_class.sample

    def sample_spy(df, **kwargs):
        sampled_tables.extend(Path(file).stem for file in df.inputFiles())
        return original_sample(df, **kwargs)

    monkeypatch.setattr(df_class, "sample", sample_spy)
    with settings(spark, NO_BROADCAST | {HOT_KEY_ROWS_KEY: "100"}):
        plan = physical_plan(build_contact_roles(read_staging(spark, sample.folder)))

    assert len(sampled_tables) == len(set(sampled_tables)) == 5
    assert plan.count("Exchange hashpartitioning") <= 26


@pytest.mark.parametrize("loss_party", ["insured", "third_party"])
def test_claimant_with_many_losses_does_not_cause_skew(spark, example, loss_party):
    losses_df = spark.range(40_000).selectExpr(
        "string(id) AS exposure_id",
        "'clm10' AS claim_id",
        "14L AS case_id",
        f"'{loss_party}' AS loss_party",
    )
    staging = read_staging(spark, example.folder)
    staging = staging.replace(
        exposures_motor=losses_df.to(staging.exposures_motor.schema)
    )

    with settings(spark, FIXED_PARTITIONS):
        roles_df = build_candidate_roles(
            staging.contacts, build_role_lookups(staging, OWN_CASE)
        )

        assert (
            roles_df.where("role = 'claimant' AND product = 'motor'").count()
            == losses_df.count()
        )
        assert largest_task_share(roles_df) < 0.3


def test_policyholder_filter_is_pushed_down_to_scan(spark, example):
    with settings(spark, VERBOSE_PLAN_CONF):
        plan = physical_plan(steps.mandatory_policyholder_roles(spark, example.folder))

    [contacts_scan] = find_table_scans("contacts", plan)
    assert re.search(
        r"PushedFilters: .*In\(header_type_code, \[113,44\]\)", contacts_scan
    )
