"""Tests for deduplicating exposure rows and quarantining those that conflict."""

from collections import Counter
from datetime import datetime

import pytest

from claimroles.errors import ReconciliationError, SettingError
from claimroles.plans import cleaning
from claimroles.plans.cleaning import (
    EXPOSURE_TABLES,
    QUARANTINE,
    VERSIONS,
    clean_exposures,
)
from claimroles.queries.jobs import quarantine_exposure_conflicts
from claimroles.roles.target import read_roles
from claimroles.sources.schemas import STAGING_SCHEMAS
from claimroles.sources.staging import read_staging
from tests.extracts import Extract, worked_example
from tests.helpers import bag, get_reference_rows, snapshot_files, settings
from tests.test_large_groups import NOTHING_BROADCAST

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)


def test_exposures_are_kept_deduplicated_or_quarantined(spark, tmp_path):
    extract = Extract().claim(1, "motor")
    for created_at in (LATE, EARLY, LATE):
        extract.exposure("ad1", 1, "AD", created_at=created_at)
        extract.exposure("ad2", 2, "AD", created_at=created_at)
    extract.exposure("ad2b", 2, "ad ").exposure("pa2", 2, "PA").exposure(
        "pap2", 2, "PA_PLUS"
    )
    extract.exposure("pa3", 3, "PA").exposure("pa3", 3, "PA", incident_id="")
    extract.exposure("pa3b", 3, "PA").exposure("ad4", None, "AD").exposure(
        "ad5", None, "AD"
    )
    extract.claim(2, "household").exposure("tp6", 6).exposure("tp6b", 6).exposure(
        "b6", 6
    )
    extract.exposure("tp2", 2, created_at=EARLY).exposure("tp2", 2)
    staging = read_staging(spark, extract.write(tmp_path / "extract"))

    cleaned = clean_exposures(staging, str(tmp_path / "cleaned"))

    def collect_rows(table, *columns):
        short_id = "regexp_replace(exposure_id, 'mig:(motor_|hh)', '')"
        return bag(cleaned.table(table).selectExpr(short_id, *columns))

    assert collect_rows("exposures_motor", "created_at") == Counter(
        [("ad1", EARLY), ("pa2", None), ("pap2", None), ("ad4", None), ("ad5", None)]
    )
    assert collect_rows("exposures_household", "created_at") == Counter(
        [("b6", None), ("tp2", None)]
    )
    assert collect_rows(QUARANTINE, "product", "status", "created_at") == {
        ("ad2", "motor", "crowded_case", LATE): 2,
        ("ad2", "motor", "crowded_case", EARLY): 1,
        ("ad2b", "motor", "crowded_case", None): 1,
        ("pa3", "motor", "conflicting_id", None): 2,
        ("pa3b", "motor", "crowded_case", None): 1,
        ("tp6", "household", "crowded_case", None): 1,
        ("tp6b", "household", "crowded_case", None): 1,
    }
    assert bag(cleaned.account()) == Counter(
        [("motor", 5, 2, 7), ("household", 2, 1, 2)]
    )
    assert all(
        cleaned.table(name).schema == STAGING_SCHEMAS[name] for name in EXPOSURE_TABLES
    )


def test_cleaning_realistic_extract_matches_reference(spark, sample):
    versions_df = quarantine_exposure_conflicts(spark, sample.folder)

    assert bag(versions_df) == get_reference_rows(
        sample.folder, "quarantine_exposure_conflicts"
    )


def test_cleaning_messy_extract_matches_reference_and_is_idempotent(
    spark, messy, tmp_path
):
    with settings(spark, NOTHING_BROADCAST):
        versions = bag(
            quarantine_exposure_conflicts(spark, messy.folder, output=str(tmp_path))
        )

    assert versions == get_reference_rows(messy.folder, "quarantine_exposure_conflicts")
    clean_versions = {
        (*row, 1, status): 1 for *row, _, status in versions if status == "clean"
    }
    assert (
        bag(quarantine_exposure_conflicts(spark, str(tmp_path))) == clean_versions != {}
    )


def test_cleaning_unblocks_the_load(spark, run, example, tmp_path):
    extract = worked_example().exposure("tp23", 23, incident="inj_tp23")
    folder = (
        extract.exposure("tp99", 99).exposure("tp99b", 99).write(tmp_path / "extract")
    )
    files_before = snapshot_files(folder)
    load_command = f"load --input {folder} --target {tmp_path}/roles"

    assert run(load_command)[0] == 1
    assert run(f"clean --input {folder} --output {tmp_path}/cleaned")[0] == 0
    assert run(f"{load_command} --cleaned {tmp_path}/cleaned")[0] == 0

    assert bag(read_roles(spark, f"{tmp_path}/roles")) == bag(
        read_roles(spark, example.target)
    )
    assert snapshot_files(folder) == files_before
    with pytest.raises(SettingError, match="holds an extract"):
        clean_exposures(read_staging(spark, folder), folder)


def test_only_validated_run_replaces_previous_tables(
    spark, example, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "cleaned")
    find_keys = cleaning.contested_keys
    clean_exposures(read_staging(spark, example.folder), output_dir)
    conflicting_staging = read_staging(
        spark, worked_example().exposure("tp23b", 23).write(tmp_path / "next")
    )
    side_effects = iter([lambda staging: find_keys(staging).limit(0), find_keys])
    injected_faults = [
        (
            "versions_of",
            lambda df: df.selectExpr("*", "1L AS copies").limit(1),
            "accounted",
        ),
        (
            "contested_keys",
            lambda staging: next(side_effects)(staging),
            "hh_tp_case 23 is still",
        ),
    ]

    for func_name, faulty_func, message in injected_faults:
        with monkeypatch.context() as patch, pytest.raises(
            ReconciliationError, match=message
        ):
            patch.setattr(cleaning, func_name, faulty_func)
            clean_exposures(conflicting_staging, output_dir)
    assert read_staging(spark, output_dir).exposures_household.count() == 2

    empty_result = clean_exposures(
        read_staging(spark, Extract().write(tmp_path / "empty")), output_dir
    )
    assert empty_result.table(VERSIONS).isEmpty()
    assert read_staging(spark, output_dir).exposures_household.isEmpty()
