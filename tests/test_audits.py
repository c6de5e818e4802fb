"""Audit cases the SQL comparison cannot cover: parameters and errors the load never produces."""

import pytest
from pyspark.sql.functions import col, explode, lit, when

from claimroles.audits.household import incidents
from claimroles.audits.motor import first_party, vehicles
from claimroles.audits.tracing import decode_roles, trace_roles
from claimroles.domain import HOUSEHOLD, MOTOR
from claimroles.errors import SettingError
from claimroles.queries import household, motor
from claimroles.roles.target import read_roles
from claimroles.sources.staging import read_staging
from tests.helpers import bag, get_reference_rows


@pytest.fixture
def staging(spark, example):
    return read_staging(spark, example.folder)


@pytest.fixture
def corrupted(spark, example):
    """Return a function that reads the example's roles and overwrites one column of one role."""

    def overwrite(role_id: str, column: str, value: str | None):
        corrupted_col = when(col("role_id") == role_id, lit(value)).otherwise(
            col(column)
        )
        return read_roles(spark, example.target).withColumn(column, corrupted_col)

    return overwrite


@pytest.mark.parametrize(
    ("incident_id", "missing", "wrong"),
    [
        ("mig:motor_veh_tp14", 0, 0),
        (None, 1, 0),
        ("mig:motor_inj_tp14", 0, 1),
        ("mig:motor_veh_ad11", 0, 1),
    ],
)
def test_vehicle_check_detects_invalid_links(
    staging, corrupted, incident_id, missing, wrong
):
    loaded_df = corrupted("mig:motorccr141_thirdparty_adm", "incident_id", incident_id)

    result_df = vehicles.verify_vehicle_links(
        trace_roles(loaded_df, staging, MOTOR), staging
    )

    assert list(bag(result_df)) == [("thirdparty_adm", missing, wrong)]


@pytest.mark.parametrize(
    ("exposure_id", "blank", "other"),
    [
        ("mig:motor_ad11", 0, 0),
        (None, 1, 0),
        ("mig:motor_tp_inj14", 0, 1),
        ("unknown", 0, 1),
    ],
)
def test_first_party_check_detects_invalid_links(
    staging, corrupted, exposure_id, blank, other
):
    roles_df = decode_roles(
        corrupted("mig:motorccr111_repairshop", "exposure_id", exposure_id), MOTOR
    )

    result_df = first_party.verify_exposure_links(
        roles_df, first_party.get_expected_roles(staging), staging
    )

    assert list(bag(result_df)) == [("AD", "repairshop", 1, blank, other)]


def test_unknown_incident_is_counted_as_unexplained_orphan(staging, corrupted):
    loaded_df = corrupted(
        "mig:hhccr244_contractor_adm", "incident_id", "mig:HH_nowhere"
    )

    orphans_df = incidents.find_orphan_roles(
        decode_roles(loaded_df, HOUSEHOLD), staging
    )

    assert list(bag(incidents.count_inherited_orphans(orphans_df, staging))) == [(0, 1)]


def test_malformed_role_ids_decode_to_no_header(spark, example, staging):
    # These IDs are corrupted on purpose.
    expected = {
        "mig:motorccr141_a_b": ("motor", 141, True, 14),
        "mig:hhccr-7_x": ("household", -7, False, None),
        "mig:hhccr200": ("household", None, False, None),
        "mig:hhccr_x": ("household", None, False, None),
        "mig:motorccr1.5_x": ("motor", None, False, None),
        "mig:motorccr99999999999999999999_x": ("motor", None, False, None),
    }
    role_ids = lit([*expected, "MIG:MOTORCCR141_x", "other141_x", None])
    loaded_df = (
        read_roles(spark, example.target)
        .limit(1)
        .withColumn("role_id", explode(role_ids))
    )

    traced_rows = trace_roles(loaded_df, staging).collect()

    decoded = {
        r.role_id: (r.product, r.header_id, r.header_known, r.case_id)
        for r in traced_rows
    }
    assert decoded == expected


def test_case_detail_reports_filter_by_case_id(spark, example):
    assert motor.motor_case_detail(spark, example.folder, case_id=14).count() == 3
    assert (
        motor.motor_case_incident_check(spark, example.folder, case_id=14).count() == 3
    )
    assert household.hh_case_detail(spark, example.folder, case_id=23).count() == 1
    assert household.hh_case_detail(spark, example.folder, case_id=0).isEmpty()
    assert list(bag(motor.motor_case_detail(spark, example.folder, case_id=0))) == [
        (0, None, None, None, None, "no_exposure")
    ]


def test_gap_list_filters_by_problem_and_role(spark, sample):
    gaps = get_reference_rows(sample.folder, "motor_vehicle_gaps")
    expected = [row for row in gaps if row[-2:] == ("repairshop", "P1")]

    report_df = motor.motor_vehicle_gap_list(
        spark, sample.folder, problem="p1", role="RepairShop "
    )

    rows = report_df.collect()
    assert sum(row.contacts for row in rows) == len(expected) > 0
    assert {(row.problem, row.evidence) for row in rows} == {
        ("P1", "the case has no exposure")
    }


@pytest.mark.parametrize(
    ("query", "parameters", "column", "values"),
    [
        (
            motor.motor_first_party_missing_list,
            {"kind": "PA", "role": "doctor"},
            "role",
            {"doctor"},
        ),
        (motor.motor_first_party_ambiguous_list, {"kind": "PA"}, "kind", {"PA"}),
        (
            motor.motor_hire_contact_without_exposure,
            {"hire_roles": ["creditcarfirm", "attorney"]},
            "role",
            {"creditcarfirm", "attorney"},
        ),
    ],
)
def test_staging_reports_filter_by_parameters(
    spark, sample, query, parameters, column, values
):
    assert {
        row[column] for row in query(spark, sample.folder, **parameters).collect()
    } == values


@pytest.mark.parametrize(
    ("query", "parameters", "role"),
    [
        (motor.motor_shared_role_list, {"role": "claimant"}, "claimant"),
        (
            motor.motor_shared_incident_roles,
            {"single_roles": ["thirdparty_adm"]},
            "thirdparty_adm",
        ),
        (motor.motor_non_hire_on_hire_list, {"role": "attorney"}, "attorney"),
        (motor.motor_hire_role_mislinked, {"hire_roles": ["claimant"]}, "claimant"),
        (household.hh_shared_role_list, {"role": "claimant"}, "claimant"),
        (
            household.hh_vehicle_situation_list,
            {"role": "recoveryagent"},
            "recoveryagent",
        ),
    ],
)
def test_role_reports_filter_by_parameters(spark, sample, query, parameters, role):
    report_df = query(spark, sample.folder, target=sample.target, **parameters)

    assert {row.role for row in report_df.collect()} == {role}


def test_situation_list_includes_valid_roles_with_show_ok(spark, sample):
    report_df = household.hh_vehicle_situation_list(
        spark, sample.folder, target=sample.target, show_ok=True
    )

    assert {row.situation for row in report_df.collect()} == {"P1", "P2", "P3", "OK"}


def test_invalid_parameter_raises_instead_of_returning_empty_report(spark, example):
    with pytest.raises(SettingError, match="the kind must be one of AD, PA"):
        motor.motor_first_party_ambiguous_list(spark, example.folder, kind="TP")
