"""The household audit does not shuffle incidents that no household record references."""

from claimroles.audits.household import incidents
from claimroles.operators.skew import HOT_KEY_ROWS_KEY
from claimroles.plans.household_audit import (
    HouseholdParameters,
    build_household_reports,
)
from claimroles.roles.assembly import build_contact_roles
from claimroles.sources.scratch import keep, scratch_scope
from claimroles.sources.staging import read_staging
from tests.extracts import make_extract_with_default_rules
from tests.helpers import FIXED_PARTITIONS, bag, settings, get_shuffle_row_counts

UNRELATED_COUNT = 200


def test_household_audit_does_not_shuffle_motor_incidents(spark, tmp_path):
    extract = (
        make_extract_with_default_rules().claim(1, "household").contact(1, 131, case=11)
    )
    extract.exposure("tp11", 11, incident="inj11", staged=False).exposure(
        "b1", 1, incident="b1"
    )
    for i in range(UNRELATED_COUNT):
        extract.add(
            "incidents", incident_id=f"mig:motor_veh{i}", subtype="VehicleIncident"
        )
    staging = read_staging(spark, extract.write(tmp_path))
    loaded_df = keep(build_contact_roles(staging))
    unpruned_reports = {
        "hh_incident_shape_profile": incidents.profile_incident_id_patterns(staging),
        "hh_orphan_exposure_summary": incidents.summarize_orphan_exposures(staging),
        "hh_orphan_exposure_list": incidents.list_orphan_exposures(staging),
        "hh_orphan_prefix_profile": incidents.profile_orphan_prefixes(staging),
    }

    with settings(spark, FIXED_PARTITIONS | {HOT_KEY_ROWS_KEY: "20"}), scratch_scope(
        spark
    ) as scratch:
        reports = build_household_reports(
            staging, loaded_df, HouseholdParameters(), scratch
        )
        for name, expected_df in unpruned_reports.items():
            actual_df = reports[name].build()

            assert max(get_shuffle_row_counts(actual_df)) < UNRELATED_COUNT / 10
            assert bag(actual_df) == bag(expected_df)
        assert bag(reports["hh_orphan_role_summary"].build()) == {
            ("contractor_adm", 1, 1): 1
        }
