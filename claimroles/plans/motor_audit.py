"""Run the motor audit: 26 reports on one snapshot of the staging tables and loaded roles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimroles.audits.motor import exposures, first_party, hire, shared, vehicles
from claimroles.audits.sharing import prefilter_shared_roles
from claimroles.audits.tracing import (
    ROLE_DETAIL_COLUMNS,
    decode_roles,
    trace_role_subset,
)
from claimroles.domain import (
    HIRE_COMPANY,
    MOTOR,
    NO_VEHICLE_INCIDENT,
    ONCE_PER_INCIDENT_ROLES,
    ORIGINS_OF_FIRST_PARTY_KIND,
    OWN_DAMAGE,
    VEHICLE_PROBLEMS,
)
from claimroles.functions.codes import is_code, validate_code
from claimroles.operators.joins import materialise_if_joined
from claimroles.plans.packs import Report, SavedPack, save_pack
from claimroles.sources.publishing import Publication
from claimroles.sources.schemas import CONTACT_ROLES, check_schema
from claimroles.sources.scratch import Scratch, scratch_scope
from claimroles.sources.staging import Staging

MOTOR_REPORTS = "motor reports"

_TABLES = (
    "claims",
    "contacts",
    "claim_contacts",
    "headers",
    "exposures_motor",
    "incidents",
    "case_records",
    "role_rules",
    "code_lists",
)


@dataclass(frozen=True)
class MotorParameters:
    """Filters and options for the motor reports."""

    role: str | None = None
    """Filters the vehicle-gap, non-hire and missing first-party lists to one role."""
    case_id: int | None = None
    """Filters the two case reports to one case."""
    problem: str = NO_VEHICLE_INCIDENT
    kind: str = OWN_DAMAGE
    shared_role: str = HIRE_COMPANY
    single_roles: Sequence[str] = ONCE_PER_INCIDENT_ROLES
    hire_roles: Sequence[str] = hire.HIRE_ROLES

    def __post_init__(self) -> None:
        validate_code("the problem", self.problem, VEHICLE_PROBLEMS)
        validate_code("the kind", self.kind, ORIGINS_OF_FIRST_PARTY_KIND)


def run_motor_audit(
    staging: Staging,
    loaded: DataFrame,
    output: str,
    parameters: MotorParameters = MotorParameters(),
    run: str | None = None,
) -> SavedPack:
    """Save all motor reports to ``output`` without modifying the staging tables or roles."""
    Publication(staging.spark, output).version_to_replace(MOTOR_REPORTS)
    with scratch_scope(staging.spark) as scratch:
        reports = build_motor_reports(staging, loaded, parameters, scratch)
        return save_pack(staging.spark, MOTOR_REPORTS, reports, output, run)


def build_motor_reports(
    staging: Staging, loaded: DataFrame, parameters: MotorParameters, scratch: Scratch
) -> dict[str, Report]:
    """Return the motor reports by name, computing shared intermediate results once.

    A role is traced to its source case only if a report needs that case.
    """
    check_schema("loaded roles", loaded.schema, CONTACT_ROLES)
    staging.open(*_TABLES)
    roles_df = materialise_if_joined(decode_roles(loaded, MOTOR))
    vehicle_and_hire_roles_df = roles_df.where(
        is_code("role", *MOTOR.vehicle_roles, *parameters.hire_roles)
    )
    (
        traced_roles_df,
        hire_linked_df,
        shared_candidates_df,
        gaps_df,
        expected_roles_df,
    ) = scratch.keep_built(
        lambda: trace_role_subset(vehicle_and_hire_roles_df, staging).select(
            *ROLE_DETAIL_COLUMNS
        ),
        lambda: trace_role_subset(
            hire.find_hire_linked_roles(roles_df, staging), staging
        ),
        lambda: prefilter_shared_roles(roles_df).drop(
            "role_id", "policy_id", "incident_id"
        ),
        lambda: vehicles.gaps(staging),
        lambda: first_party.get_expected_roles(staging),
    )

    return {
        "motor_incident_type_profile": Report(
            lambda: exposures.profile_incident_types(staging.exposures_motor)
        ),
        "motor_untyped_incidents": Report(
            lambda: exposures.untyped_incidents(staging.exposures_motor)
        ),
        "motor_vehicle_gap_summary": Report(lambda: vehicles.summarize_gaps(gaps_df)),
        "motor_vehicle_gap_list": Report(
            lambda: vehicles.list_gaps(
                gaps_df, staging, parameters.problem, parameters.role
            )
        ),
        "motor_case_detail": Report(
            lambda: exposures.get_case_details(staging, parameters.case_id)
        ),
        "motor_shared_role_summary": Report(
            lambda: shared.summarize_shared_roles(shared_candidates_df)
        ),
        "motor_shared_role_list": Report(
            lambda: shared.role_list(
                shared_candidates_df, staging, parameters.shared_role
            )
        ),
        "motor_shared_incident_roles": Report(
            lambda: shared.list_shared_incidents(
                roles_df, staging, parameters.single_roles
            )
        ),
        "motor_non_hire_on_hire_summary": Report(
            lambda: hire.summarize_non_hire_roles(hire_linked_df, parameters.hire_roles)
        ),
        "motor_non_hire_on_hire_list": Report(
            lambda: hire.list_non_hire_roles(
                hire_linked_df, staging, parameters.hire_roles, parameters.role
            )
        ),
        "motor_hire_role_mislinked": Report(
            lambda: hire.find_mislinked_roles(
                traced_roles_df, staging, parameters.hire_roles
            )
        ),
        "motor_hire_without_contact": Report(
            lambda: hire.find_exposures_without_contact(staging, parameters.hire_roles)
        ),
        "motor_hire_contact_without_exposure": Report(
            lambda: hire.find_contacts_without_exposure(staging, parameters.hire_roles)
        ),
        "motor_vehicle_role_on_hire_incident": Report(
            lambda: hire.find_vehicle_roles_on_hire_incident(traced_roles_df, staging)
        ),
        "motor_lost_case_funnel": Report(
            lambda: vehicles.build_lost_case_funnel(gaps_df, staging), internal=True
        ),
        "motor_orphan_incident_summary": Report(
            lambda: exposures.summarize_orphan_incidents(staging), internal=True
        ),
        "motor_case_incident_check": Report(
            lambda: exposures.case_incident_check(staging, parameters.case_id),
            internal=True,
        ),
        "motor_exposure_rule_listing": Report(
            lambda: exposures.list_exposure_rules(staging.code_lists)
        ),
        "motor_first_party_missing_summary": Report(
            lambda: first_party.summarize_missing_exposures(expected_roles_df, staging)
        ),
        "motor_first_party_missing_list": Report(
            lambda: first_party.list_missing_exposures(
                expected_roles_df, staging, parameters.kind, parameters.role
            )
        ),
        "motor_first_party_ambiguous_summary": Report(
            lambda: first_party.summarize_ambiguous_exposures(
                expected_roles_df, staging
            )
        ),
        "motor_first_party_ambiguous_list": Report(
            lambda: first_party.list_ambiguous_exposures(
                expected_roles_df, staging, parameters.kind
            )
        ),
        "motor_first_party_link_proof": Report(
            lambda: first_party.verify_exposure_links(
                roles_df, expected_roles_df, staging
            )
        ),
        "motor_first_party_incident_rules": Report(
            lambda: first_party.find_unsatisfiable_incident_rules(staging)
        ),
        "motor_first_party_shared_roles": Report(
            lambda: shared.summarize_shared_first_party_roles(
                shared_candidates_df, staging
            )
        ),
        "motor_vehicle_link_proof": Report(
            lambda: vehicles.verify_vehicle_links(traced_roles_df, staging)
        ),
    }
