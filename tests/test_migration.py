"""Tests for the audit report packs and the end-to-end migration run."""

from pathlib import Path

import pytest

from claimroles.errors import SettingError
from claimroles.plans import migration
from claimroles.plans.household_audit import HouseholdParameters, run_household_audit
from claimroles.plans.load import load_roles
from claimroles.plans.migration import run_migration
from claimroles.plans.motor_audit import MOTOR_REPORTS, MotorParameters, run_motor_audit
from claimroles.plans.packs import Report, get_latest_pack, save_pack
from claimroles.plans.report_order import REPORT_ORDER
from claimroles.roles.target import read_roles
from claimroles.sources.staging import read_staging
from tests.extracts import worked_example
from tests.helpers import Stopped, bag, get_reference_rows, snapshot_files, stop

INTERNAL_REPORTS = {
    "motor_lost_case_funnel",
    "motor_orphan_incident_summary",
    "motor_case_incident_check",
}


def expected_sheet(staging_dir: str) -> set[tuple]:
    """Compute the expected sign-off sheet from the reference SQL for its reports."""

    def sum_violations(report, count_fn):
        return sum(
            count_fn(*row) for row in get_reference_rows(staging_dir, report).elements()
        )

    def count_subtype_mismatches(id_pattern, subtype, exposure_count, _):
        is_vehicle = (subtype or "").rstrip(" ").lower() == "vehicleincident"
        return (
            exposure_count
            if id_pattern.startswith("mig:HH_veh") and not is_vehicle
            else 0
        )

    violations = {
        "duplicate_case_keys": sum_violations("duplicate_keys", lambda *row: row[3]),
        "untyped_incidents": sum_violations(
            "motor_untyped_incidents", lambda *row: row[1]
        ),
        "vehicle_shape_subtype": sum_violations(
            "hh_incident_shape_profile", count_subtype_mismatches
        ),
        "first_party_incident_rules": sum_violations(
            "motor_first_party_incident_rules", lambda *row: 1
        ),
        "blank_links": sum_violations(
            "motor_first_party_link_proof", lambda *row: row[3]
        ),
        "other_kind_links": sum_violations(
            "motor_first_party_link_proof", lambda *row: row[4]
        ),
        "missing_incident": sum_violations(
            "motor_vehicle_link_proof", lambda *row: row[1]
        ),
        "wrong_incident": sum_violations(
            "motor_vehicle_link_proof", lambda *row: row[2]
        ),
        "unexplained_orphan_roles": sum_violations(
            "hh_orphan_propagation",
            lambda explained, orphans: orphans - (explained or 0),
        ),
    }
    return {(name, count, count == 0) for name, count in violations.items()}


def assert_reports_match_sql(spark, staging_dir: str, output_dir: str) -> None:
    for product, report_count in (("motor", 26), ("household", 15)):
        pack = get_latest_pack(spark, f"{output_dir}/{product}")
        contents = pack.contents().collect()
        assert len(contents) == report_count
        for name, row_count in contents:
            saved_rows = bag(pack.report(name))
            assert saved_rows == get_reference_rows(staging_dir, name), name
            assert row_count == saved_rows.total(), name


def test_restart_reloads_when_extract_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(migration, "run_motor_audit", stop)

    def count_roles_after_interrupted_run(extract):
        staging = read_staging(spark, extract.write(tmp_path / "extract"))
        with pytest.raises(Stopped):
            run_migration(staging, f"{tmp_path}/roles", f"{tmp_path}/reports")
        return read_roles(spark, f"{tmp_path}/roles").count()

    assert count_roles_after_interrupted_run(worked_example()) == 19
    assert (
        count_roles_after_interrupted_run(worked_example().contact(250, 131, case=23))
        == 20
    )


def test_motor_parameters_are_passed_to_reports(spark, example, tmp_path):
    files_before = snapshot_files(example.folder), snapshot_files(example.target)
    staging = read_staging(spark, example.folder)
    loaded_df = read_roles(spark, example.target)
    params = MotorParameters(case_id=15, hire_roles=["attorney"])

    pack = run_motor_audit(staging, loaded_df, str(tmp_path), params)

    [detail] = pack.report("motor_case_detail").collect()
    assert (detail.case_id, detail.gap) == (15, "no_exposure")
    assert pack.report("motor_case_incident_check").isEmpty()
    assert pack.report("motor_hire_without_contact").isEmpty()
    non_hire_roles = {
        row.role for row in pack.report("motor_non_hire_on_hire_summary").collect()
    }
    assert non_hire_roles == {"claimant", "thirdparty_adm"}
    assert {
        path.name for path in Path(pack.location, "internal").iterdir()
    } == INTERNAL_REPORTS
    assert (
        snapshot_files(example.folder),
        snapshot_files(example.target),
    ) == files_before


def test_household_parameters_are_passed_to_reports(spark, example, tmp_path):
    staging = read_staging(spark, example.folder)
    loaded_df = read_roles(spark, example.target)
    params = HouseholdParameters(role="recoveryagent", case_id=21, sample_rows=1)

    pack = run_household_audit(staging, loaded_df, str(tmp_path), params)

    row_counts = dict(pack.contents().collect())
    assert row_counts["hh_case_detail"] == row_counts["hh_incident_sample"] == 1
    assert row_counts["hh_vehicle_situation_summary"] == 1
    assert row_counts["hh_vehicle_situation_list"] == 0


def test_save_pack_replaces_previous_pack_atomically(spark, tmp_path, monkeypatch):
    def make_range_report(num_rows):
        return Report(lambda: spark.range(num_rows, numPartitions=1))

    monkeypatch.setitem(REPORT_ORDER, "kept", ["-id"])
    output_dir = str(tmp_path)
    save_pack(
        spark,
        "numbers",
        {"kept": make_range_report(1), "dropped": make_range_report(1)},
        output_dir,
    )
    with pytest.raises(Stopped):
        save_pack(
            spark,
            "numbers",
            {"kept": make_range_report(2), "broken": Report(stop)},
            output_dir,
        )
    assert dict(get_latest_pack(spark, output_dir).contents().collect()) == {
        "kept": 1,
        "dropped": 1,
    }

    save_pack(
        spark,
        "numbers",
        {"kept": make_range_report(3), "empty": make_range_report(0)},
        output_dir,
    )

    pack = get_latest_pack(spark, output_dir)
    assert dict(pack.contents().collect()) == {"kept": 3, "empty": 0}
    assert [row.id for row in pack.report("kept").collect()] == [2, 1, 0]
    assert pack.report("empty").columns == ["id"]


def test_jobs_refuse_to_overwrite_different_output_type(spark, example, tmp_path):
    staging = read_staging(spark, example.folder)
    loaded_df = read_roles(spark, example.target)
    reports_dir = str(tmp_path)
    save_pack(
        spark, MOTOR_REPORTS, {"any": Report(lambda: spark.range(1))}, reports_dir
    )
    files_before = snapshot_files(example.target), snapshot_files(reports_dir)

    with pytest.raises(SettingError, match="holds roles, not motor reports"):
        run_motor_audit(staging, loaded_df, example.target)
    with pytest.raises(
        SettingError, match="holds motor reports, not household reports"
    ):
        run_household_audit(staging, loaded_df, reports_dir)
    with pytest.raises(SettingError, match="holds motor reports, not roles"):
        load_roles(staging, reports_dir)
    with pytest.raises(SettingError, match="holds motor reports, not roles"):
        run_migration(staging, reports_dir, f"{reports_dir}/output")
    assert (snapshot_files(example.target), snapshot_files(reports_dir)) == files_before
