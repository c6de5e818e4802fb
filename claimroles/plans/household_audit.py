"""Run the household audit: 15 reports on one snapshot of the staging tables and loaded roles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimroles.audits.household import cases, incidents, shared
from claimroles.audits.references import filter_by_case
from claimroles.audits.sharing import prefilter_shared_roles
from claimroles.audits.tracing import decode_roles, trace_role_subset
from claimroles.domain import HOUSEHOLD
from claimroles.functions.codes import is_code
from claimroles.operators.joins import materialise_if_joined
from claimroles.plans.packs import Report, SavedPack, save_pack
from claimroles.sources.publishing import Publication
from claimroles.sources.schemas import CONTACT_ROLES, check_schema
from claimroles.sources.scratch import Scratch, scratch_scope
from claimroles.sources.staging import Staging

HOUSEHOLD_REPORTS = "household reports"

_TABLES = (
    "claims",
    "claim_contacts",
    "headers",
    "exposures_household",
    "incidents",
    "case_records",
)


@dataclass(frozen=True)
class HouseholdParameters:
    """Filters and display options for the household reports."""

    role: str | None = None
    """Filters the vehicle-situation and shared-role lists to one role."""
    case_id: int | None = None
    """Filters the case detail report to one case."""
    show_ok: bool = False
    """Whether the vehicle-situation list also includes roles without a problem."""
    sample_rows: int = incidents.SAMPLE_ROWS


def run_household_audit(
    staging: Staging,
    loaded: DataFrame,
    output: str,
    parameters: HouseholdParameters = HouseholdParameters(),
    run: str | None = None,
) -> SavedPack:
    """Save all household reports to ``output`` without modifying the staging tables or roles."""
    Publication(staging.spark, output).version_to_replace(HOUSEHOLD_REPORTS)
    with scratch_scope(staging.spark) as scratch:
        reports = build_household_reports(staging, loaded, parameters, scratch)
        return save_pack(staging.spark, HOUSEHOLD_REPORTS, reports, output, run)


def build_household_reports(
    staging: Staging,
    loaded: DataFrame,
    parameters: HouseholdParameters,
    scratch: Scratch,
) -> dict[str, Report]:
    """Return the household reports by name, computing shared intermediate results once.

    A role is traced to its source case only if a report needs that case, and the exposure reports
    shuffle only the incidents that the exposures reference.
    """
    check_schema("loaded roles", loaded.schema, CONTACT_ROLES)
    staging.open(*_TABLES)
    roles_df = materialise_if_joined(
        decode_roles(loaded, HOUSEHOLD).drop("role_id", "policy_id")
    )
    filtered_staging = incidents.prefilter_referenced_incidents(staging)
    case_details_df = scratch.keep(cases.get_case_details(filtered_staging))
    vehicle_roles_df = roles_df.where(is_code("role", *HOUSEHOLD.vehicle_roles))
    orphan_roles_df, vehicle_statuses_df, shared_candidates_df = scratch.keep_built(
        lambda: trace_role_subset(
            incidents.find_orphan_roles(roles_df, staging), staging
        ),
        lambda: cases.classify_vehicle_roles(
            trace_role_subset(vehicle_roles_df, staging), case_details_df, staging
        ),
        lambda: trace_role_subset(
            prefilter_shared_roles(roles_df).drop("incident_id"), staging
        ),
    )

    return {
        "hh_incident_shape_profile": Report(
            lambda: incidents.profile_incident_id_patterns(filtered_staging)
        ),
        "hh_incident_completeness": Report(
            lambda: incidents.summarize_exposure_completeness(
                staging.exposures_household
            )
        ),
        "hh_orphan_exposure_summary": Report(
            lambda: incidents.summarize_orphan_exposures(filtered_staging)
        ),
        "hh_orphan_exposure_list": Report(
            lambda: incidents.list_orphan_exposures(filtered_staging)
        ),
        "hh_orphan_prefix_profile": Report(
            lambda: incidents.profile_orphan_prefixes(filtered_staging)
        ),
        "hh_incident_sample": Report(
            lambda: incidents.sample(staging.incidents, parameters.sample_rows)
        ),
        "hh_orphan_role_summary": Report(
            lambda: incidents.summarize_orphan_roles(orphan_roles_df)
        ),
        "hh_orphan_propagation": Report(
            lambda: incidents.count_inherited_orphans(orphan_roles_df, staging)
        ),
        "hh_orphan_role_list": Report(
            lambda: incidents.list_orphan_roles(orphan_roles_df, staging)
        ),
        "hh_cases_without_exposure": Report(
            lambda: cases.cases_without_exposure(staging)
        ),
        "hh_vehicle_situation_summary": Report(
            lambda: cases.summarize_vehicle_statuses(vehicle_statuses_df)
        ),
        "hh_vehicle_situation_list": Report(
            lambda: cases.list_vehicle_statuses(
                vehicle_statuses_df,
                case_details_df,
                staging,
                parameters.role,
                parameters.show_ok,
            )
        ),
        "hh_case_detail": Report(
            lambda: filter_by_case(case_details_df, parameters.case_id)
        ),
        "hh_shared_role_summary": Report(
            lambda: shared.summarize_shared_roles(shared_candidates_df)
        ),
        "hh_shared_role_list": Report(
            lambda: shared.list_shared_roles(
                shared_candidates_df, staging, parameters.role
            )
        ),
    }
