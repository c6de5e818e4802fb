"""Data quality checks and estimates that cover both products."""

from pyspark.sql import DataFrame, SparkSession

from claimroles.assessment import (
    claim_groups,
    coverage,
    misspellings,
    readiness,
    volumes,
)
from claimroles.assessment.policy_comparison import compare_policies
from claimroles.assessment.subtypes import predict_subtypes
from claimroles.assessment.unfilled_links import find_unfilled_links
from claimroles.audits import intake
from claimroles.audits.sharing import find_shared_groups
from claimroles.operators.joins import materialise_if_joined
from claimroles.queries.inputs import (
    get_decoded_roles,
    get_loaded_roles,
    get_materialised_roles,
    get_traced_roles,
)
from claimroles.sources.staging import read_staging


def staging_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every staging table's schema and count the nulls and blanks in each column."""
    return intake.profile_column_completeness(read_staging(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in staging and flag those that block the own-case load."""
    return intake.duplicate_keys(read_staging(spark, folder))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orphan rows for each foreign key between staging tables."""
    return intake.count_dangling_references(read_staging(spark, folder))


def contact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count all source contact rows by outcome: assigned a role, or the step that drops them."""
    return coverage.reconcile_contacts(read_staging(spark, folder))


def role_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report rule coverage by contact type: unmapped, missing a default, unused or mapped."""
    return coverage.compute_rule_coverage(read_staging(spark, folder))


def unfilled_role_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find the links that a rule requires but the own-case load leaves blank, with the cause."""
    return find_unfilled_links(read_staging(spark, folder))


def linking_policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each earlier linking policy's load with the own-case load, per role."""
    return compare_policies(read_staging(spark, folder))


def approx_role_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of claims, contacts and cases for each role."""
    return volumes.compute_role_volumes(read_staging(spark, folder))


def predict_incident_subtype(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a subtype for each incident that an exposure references, using the known subtypes."""
    return predict_subtypes(read_staging(spark, folder))


def decode_role_headers(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Trace each loaded role back to its product, legacy header and own case."""
    return get_traced_roles(read_staging(spark, folder), target)


def shared_role_groups(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Find the exposures on which multiple claim contacts hold the same role."""
    return find_shared_groups(get_decoded_roles(read_staging(spark, folder), target))


def role_id_defects(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Find the loaded roles whose ID is missing, duplicated or at the length limit."""
    return readiness.find_invalid_role_ids(
        get_materialised_roles(read_staging(spark, folder), target)
    )


def claim_readiness(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Check whether each claim has its mandatory roles and whether its links resolve."""
    staging = read_staging(spark, folder)
    roles = materialise_if_joined(
        get_loaded_roles(staging, target).select(*readiness.VALIDATED_COLUMNS)
    )
    return readiness.claim_readiness(roles, staging)


def linked_claim_groups(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Find groups of claims connected by roles, each of which must be migrated as one unit."""
    staging = read_staging(spark, folder)
    return claim_groups.find_linked_claim_groups(
        get_loaded_roles(staging, target), staging
    )


def approx_claim_size_quantiles(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Estimate quantiles of the role count per claim reference, for sizing downstream batches."""
    return volumes.compute_claim_size_quantiles(
        get_loaded_roles(read_staging(spark, folder), target)
    )


def match_misspelt_incidents(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Match each missing incident ID to a staged incident that differs only in spelling, if any."""
    staging = read_staging(spark, folder)
    return misspellings.match_misspelt_incidents(
        get_loaded_roles(staging, target), staging
    )
