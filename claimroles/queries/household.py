"""Entry points for individual household reports and their underlying datasets."""

from pyspark.sql import DataFrame, SparkSession

from claimroles.audits.household import cases, incidents, shared
from claimroles.domain import HOUSEHOLD
from claimroles.queries.inputs import get_decoded_roles, get_traced_roles
from claimroles.sources.scratch import keep
from claimroles.sources.staging import read_staging


def hh_incident_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile incident subtypes by incident ID pattern."""
    return incidents.profile_incident_id_patterns(read_staging(spark, folder))


def hh_incident_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count all exposures and those without an incident reference."""
    return incidents.summarize_exposure_completeness(
        read_staging(spark, folder).exposures_household
    )


def hh_incident_sample(
    spark: SparkSession, folder: str, *, sample_rows: int = incidents.SAMPLE_ROWS
) -> DataFrame:
    """Return the first household incident IDs, to compare their spelling with the missing IDs."""
    return incidents.sample(read_staging(spark, folder).incidents, sample_rows)


def hh_orphan_exposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched and unmatched references to the incident table per loss party."""
    return incidents.summarize_orphan_exposures(read_staging(spark, folder))


def hh_orphan_exposure_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the exposures whose incident is missing from the incident table, with their claim."""
    return incidents.list_orphan_exposures(read_staging(spark, folder))


def hh_orphan_prefix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing incident IDs by prefix to reveal misspellings and unstaged incident types."""
    return incidents.profile_orphan_prefixes(read_staging(spark, folder))


def hh_orphan_roles(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Find the loaded roles that reference a missing incident, by role ID."""
    staging = read_staging(spark, folder)
    return incidents.find_orphan_roles(
        get_decoded_roles(staging, target, HOUSEHOLD), staging
    )


def hh_orphan_role_summary(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Count the loaded rows that reference a missing incident, per role."""
    return incidents.summarize_orphan_roles(
        hh_orphan_roles(spark, folder, target=target)
    )


def hh_orphan_propagation(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Check whether all dangling incident references on roles are inherited from exposures."""
    staging = read_staging(spark, folder)
    orphan_roles = incidents.find_orphan_roles(
        get_decoded_roles(staging, target, HOUSEHOLD), staging
    )
    return incidents.count_inherited_orphans(orphan_roles, staging)


def hh_orphan_role_list(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """List the loaded roles that reference a missing incident, with claim, own case and contact."""
    staging = read_staging(spark, folder)
    orphan_roles = incidents.find_orphan_roles(
        get_traced_roles(staging, target, HOUSEHOLD), staging
    )
    return incidents.list_orphan_roles(orphan_roles, staging)


def hh_cases_without_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Find the third-party cases that have no exposure, whether or not that is expected."""
    return cases.cases_without_exposure(read_staging(spark, folder))


def hh_case_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the third-party cases whose number collides with a buildings or contents case."""
    return cases.find_case_number_collisions(read_staging(spark, folder))


def hh_case_detail(
    spark: SparkSession, folder: str, *, case_id: int | None = None
) -> DataFrame:
    """Return each case's own exposures with their incidents and subtypes."""
    return cases.get_case_details(read_staging(spark, folder), case_id)


def hh_case_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list each case's own exposures, incidents and vehicle incidents."""
    return cases.profile_cases(hh_case_detail(spark, folder))


def hh_vehicle_situations(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Classify each loaded vehicle role by whether its own case has a vehicle incident."""
    staging = read_staging(spark, folder)
    roles = get_traced_roles(staging, target, HOUSEHOLD)
    return cases.classify_vehicle_roles(roles, cases.get_case_details(staging), staging)


def hh_vehicle_situation_summary(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Count vehicle roles and their cases, grouped by ``role`` and ``situation``."""
    return cases.summarize_vehicle_statuses(
        hh_vehicle_situations(spark, folder, target=target)
    )


def hh_vehicle_situation_list(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    role: str | None = None,
    show_ok: bool = False,
) -> DataFrame:
    """List vehicle roles whose own case lacks a vehicle incident, with evidence and current links."""
    staging = read_staging(spark, folder)
    roles = get_traced_roles(staging, target, HOUSEHOLD)
    case_details = cases.get_case_details(staging)
    vehicle_statuses = keep(cases.classify_vehicle_roles(roles, case_details, staging))
    return cases.list_vehicle_statuses(
        vehicle_statuses, case_details, staging, role, show_ok
    )


def hh_shared_role_summary(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Summarize, per role, the exposures where it is shared and the claim contacts sharing it."""
    return shared.summarize_shared_roles(
        get_decoded_roles(read_staging(spark, folder), target, HOUSEHOLD)
    )


def hh_shared_role_list(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """List the exposures on which a role is shared, with the contacts involved and their cases."""
    staging = read_staging(spark, folder)
    return shared.list_shared_roles(
        keep(get_traced_roles(staging, target, HOUSEHOLD)), staging, role
    )
