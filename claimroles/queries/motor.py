"""Entry points for individual motor reports and their underlying datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimroles.audits.motor import exposures, first_party, hire, shared, vehicles
from claimroles.audits.motor.hire import HIRE_ROLES
from claimroles.audits.tracing import decode_roles, trace_roles
from claimroles.domain import (
    HIRE_COMPANY,
    MOTOR,
    NO_VEHICLE_INCIDENT,
    ONCE_PER_INCIDENT_ROLES,
    OWN_DAMAGE,
)
from claimroles.functions.codes import is_code
from claimroles.queries.inputs import (
    get_decoded_roles,
    get_loaded_roles,
    get_roles_for_links,
    get_traced_roles,
)
from claimroles.sources.scratch import keep
from claimroles.sources.staging import read_staging


def motor_incident_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile incident types by origin, including how often the incident is missing."""
    return exposures.profile_incident_types(read_staging(spark, folder).exposures_motor)


def motor_untyped_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exposures that reference an incident but have no incident type, per origin."""
    return exposures.untyped_incidents(read_staging(spark, folder).exposures_motor)


def motor_case_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list each third-party case's own exposures and incidents."""
    return exposures.case_profile(read_staging(spark, folder).exposures_motor)


def motor_case_detail(
    spark: SparkSession, folder: str, *, case_id: int | None = None
) -> DataFrame:
    """Return one row per exposure on each third-party case, or a single row if the case has none."""
    return exposures.get_case_details(read_staging(spark, folder), case_id)


def motor_case_incident_check(
    spark: SparkSession, folder: str, *, case_id: int | None = None
) -> DataFrame:
    """Label each third-party exposure by whether its incident exists in the incident table."""
    return exposures.case_incident_check(read_staging(spark, folder), case_id)


def motor_orphan_incident_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count dangling incident references per origin."""
    return exposures.summarize_orphan_incidents(read_staging(spark, folder))


def motor_exposure_rule_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the incident type assigned by each third-party exposure rule."""
    return exposures.list_exposure_rules(read_staging(spark, folder).code_lists)


def motor_incident_pick_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find cases where the earlier policies pair an exposure with another exposure's incident."""
    return exposures.find_incident_pick_conflicts(
        read_staging(spark, folder).exposures_motor
    )


def motor_expected_vehicle_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contacts whose rule requires a link to a vehicle incident."""
    return vehicles.expected_roles(read_staging(spark, folder))


def motor_vehicle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the contacts whose own case lacks a required vehicle incident, with the cause."""
    return vehicles.gaps(read_staging(spark, folder))


def motor_vehicle_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count vehicle incident gaps by role and cause."""
    return vehicles.summarize_gaps(vehicles.gaps(read_staging(spark, folder)))


def motor_vehicle_gap_list(
    spark: SparkSession,
    folder: str,
    *,
    problem: str = NO_VEHICLE_INCIDENT,
    role: str | None = None,
) -> DataFrame:
    """List vehicle incident gaps for one cause by claim, case and role, with the case's exposures."""
    staging = read_staging(spark, folder)
    return vehicles.list_gaps(keep(vehicles.gaps(staging)), staging, problem, role)


def motor_lost_case_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count third-party cases without an exposure, grouped by the first missing upstream row."""
    staging = read_staging(spark, folder)
    return vehicles.build_lost_case_funnel(vehicles.gaps(staging), staging)


def motor_vehicle_link_proof(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Count loaded rows not linked to a vehicle incident on their own case, per vehicle role."""
    staging = read_staging(spark, folder)
    return vehicles.verify_vehicle_links(
        get_traced_roles(staging, target, MOTOR), staging
    )


def motor_shared_role_summary(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Count the exposures on which multiple claim contacts hold the same role, per role."""
    return shared.summarize_shared_roles(
        get_decoded_roles(read_staging(spark, folder), target, MOTOR)
    )


def motor_shared_role_members(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Return one row for each claim contact that shares a role on an exposure."""
    staging = read_staging(spark, folder)
    return shared.members(keep(get_decoded_roles(staging, target, MOTOR)), staging)


def motor_shared_role_list(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    role: str = HIRE_COMPANY,
) -> DataFrame:
    """List the exposures where ``role`` is shared, with the contacts involved and their headers."""
    staging = read_staging(spark, folder)
    roles = keep(get_decoded_roles(staging, target, MOTOR).where(is_code("role", role)))
    return shared.role_list(roles, staging, role)


def motor_shared_incident_roles(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    single_roles: Sequence[str] = ONCE_PER_INCIDENT_ROLES,
) -> DataFrame:
    """List the incidents where multiple claim contacts hold a role that is allowed only once."""
    staging = read_staging(spark, folder)
    roles = keep(
        get_decoded_roles(staging, target, MOTOR).where(is_code("role", *single_roles))
    )
    return shared.list_shared_incidents(roles, staging, single_roles)


def motor_hire_linked_roles(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Find the loaded roles linked to a hire exposure or a hire incident."""
    staging = read_staging(spark, folder)
    roles = get_roles_for_links(staging, target, hire.get_hire_exposures(staging))
    return hire.find_hire_linked_roles(decode_roles(roles, MOTOR), staging)


def motor_non_hire_on_hire_summary(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    hire_roles: Sequence[str] = HIRE_ROLES,
) -> DataFrame:
    """Count the rows linked to a hire exposure or incident, per non-hire role."""
    staging = read_staging(spark, folder)
    roles = get_roles_for_links(
        staging, target, hire.get_hire_exposures(staging), ignored=hire_roles
    )
    return hire.summarize_non_hire_roles(
        hire.find_hire_linked_roles(decode_roles(roles, MOTOR), staging), hire_roles
    )


def motor_non_hire_on_hire_list(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    hire_roles: Sequence[str] = HIRE_ROLES,
    role: str | None = None,
) -> DataFrame:
    """List the non-hire roles linked to a hire exposure or incident, with claim and own case."""
    staging = read_staging(spark, folder)
    candidate_roles = hire.prefilter_hire_linked_roles(
        get_loaded_roles(staging, target), staging
    )
    linked_roles = hire.find_hire_linked_roles(
        trace_roles(candidate_roles, staging, MOTOR), staging
    )
    return hire.list_non_hire_roles(linked_roles, staging, hire_roles, role)


def motor_hire_role_mislinked(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    hire_roles: Sequence[str] = HIRE_ROLES,
) -> DataFrame:
    """Find the hire-company roles that are not linked to any hire exposure on their own case."""
    staging = read_staging(spark, folder)
    return hire.find_mislinked_roles(
        get_traced_roles(staging, target, MOTOR), staging, hire_roles
    )


def motor_hire_without_contact(
    spark: SparkSession, folder: str, *, hire_roles: Sequence[str] = HIRE_ROLES
) -> DataFrame:
    """Find the hire exposures whose case has no hire company."""
    return hire.find_exposures_without_contact(read_staging(spark, folder), hire_roles)


def motor_hire_contact_without_exposure(
    spark: SparkSession, folder: str, *, hire_roles: Sequence[str] = HIRE_ROLES
) -> DataFrame:
    """Find the hire companies on third-party cases that have no hire exposure."""
    return hire.find_contacts_without_exposure(read_staging(spark, folder), hire_roles)


def motor_vehicle_role_on_hire_incident(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Find non-hire vehicle roles on a hire incident although their case has a vehicle exposure."""
    staging = read_staging(spark, folder)
    return hire.find_vehicle_roles_on_hire_incident(
        get_traced_roles(staging, target, MOTOR), staging
    )


def motor_first_party_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each claim's own-damage and own-injury exposures, and which a claim-level link uses."""
    return first_party.profile_first_party_exposures(
        read_staging(spark, folder).exposures_motor
    )


def motor_expected_first_party_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contacts whose rule requires an own-damage or own-injury exposure."""
    return first_party.get_expected_roles(read_staging(spark, folder))


def motor_first_party_missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the roles whose claim lacks a required first-party exposure, by kind and role."""
    staging = read_staging(spark, folder)
    return first_party.summarize_missing_exposures(
        first_party.get_expected_roles(staging), staging
    )


def motor_first_party_missing_list(
    spark: SparkSession, folder: str, *, kind: str = OWN_DAMAGE, role: str | None = None
) -> DataFrame:
    """List the claims and roles that lack a required first-party exposure of the given kind."""
    staging = read_staging(spark, folder)
    return first_party.list_missing_exposures(
        keep(first_party.get_expected_roles(staging)), staging, kind, role
    )


def motor_first_party_ambiguous_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the claims with multiple candidate first-party exposures for a role, per kind."""
    staging = read_staging(spark, folder)
    return first_party.summarize_ambiguous_exposures(
        first_party.get_expected_roles(staging), staging
    )


def motor_first_party_ambiguous_list(
    spark: SparkSession, folder: str, *, kind: str = OWN_DAMAGE
) -> DataFrame:
    """List claims with multiple exposures of ``kind``, the one selected and the affected roles."""
    staging = read_staging(spark, folder)
    return first_party.list_ambiguous_exposures(
        first_party.get_expected_roles(staging), staging, kind
    )


def motor_first_party_link_proof(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Count the loaded first-party links that are blank or of the wrong kind, by kind and role."""
    staging = read_staging(spark, folder)
    roles = get_decoded_roles(staging, target, MOTOR)
    return first_party.verify_exposure_links(
        roles, first_party.get_expected_roles(staging), staging
    )


def motor_first_party_incident_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find the rules that require an incident link which the own-case load never populates."""
    return first_party.find_unsatisfiable_incident_rules(read_staging(spark, folder))


def motor_first_party_shared_roles(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Count the first-party exposures on which a role is shared, by origin and role."""
    staging = read_staging(spark, folder)
    return shared.summarize_shared_first_party_roles(
        get_decoded_roles(staging, target, MOTOR), staging
    )
