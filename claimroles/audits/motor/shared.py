"""Audits of motor exposures and incidents on which multiple claim contacts have the same role."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from claimroles.audits.sharing import join_shared_groups, find_shared_groups
from claimroles.audits.tracing import CLAIM_KEYS, add_claim_ids, add_claim_keys
from claimroles.domain import HIRE_COMPANY, ONCE_PER_INCIDENT_ROLES
from claimroles.functions.classify import classify_first_party_kind
from claimroles.functions.codes import is_code
from claimroles.functions.evidence import build_id_list
from claimroles.operators.joins import (
    left_join_skewed_right,
    spread_join,
    prefilter_for_join,
)
from claimroles.operators.lists import aggregate_with_lists
from claimroles.operators.skew import expand_duplicates
from claimroles.roles.contacts import hot_claims
from claimroles.sources.staging import Staging

_GROUP_COLUMNS = ("exposure_id", "role", "claim_contacts")


def summarize_shared_roles(roles: DataFrame) -> DataFrame:
    """Count the exposures on which each role is shared.

    A role has one group per exposure, so the group and exposure counts are equal.
    """
    return (
        find_shared_groups(roles)
        .groupBy("role")
        .agg(count("*").alias("shared_groups"), count("*").alias("exposures"))
    )


def members(roles: DataFrame, staging: Staging) -> DataFrame:
    """Return the distinct claim contacts, headers and claims for each shared exposure and role."""
    return (
        add_claim_ids(join_shared_groups(roles), staging, distinct=True)
        .select(*_GROUP_COLUMNS, "claim_contact_id", "header_id", "claim_id")
        .distinct()
    )


def role_list(
    roles: DataFrame, staging: Staging, role: str = HIRE_COMPANY
) -> DataFrame:
    """List the exposures on which ``role`` is shared, with the claim contacts that share it.

    Each group is reported under its lowest claim ID.
    """
    groups = aggregate_with_lists(
        members(roles.where(is_code("role", role)), staging),
        _GROUP_COLUMNS,
        [F.min("claim_id").alias("claim_id")],
        build_id_list("claim_contact_id"),
        build_id_list("header_id"),
    )
    exposures = staging.exposures_motor.select(
        "exposure_id", "origin", "case_id", "incident_id"
    )
    groups = add_claim_keys(groups, staging, hot_claims(staging))
    groups, exposures = prefilter_for_join(groups, exposures, "exposure_id")
    exposures = staging.counted("exposures_motor", exposures)
    return expand_duplicates(
        left_join_skewed_right(groups, exposures, "exposure_id")
    ).select(
        *CLAIM_KEYS,
        "origin",
        "case_id",
        "exposure_id",
        "incident_id",
        "role",
        "claim_contacts",
        "claim_contact_ids",
        "header_ids",
    )


def list_shared_incidents(
    roles: DataFrame,
    staging: Staging,
    unique_roles: Sequence[str] = ONCE_PER_INCIDENT_ROLES,
) -> DataFrame:
    """List the incidents on which multiple claim contacts have a role that must be unique."""
    role_assignments = (
        roles.where(is_code("role", *unique_roles))
        .select("product", "incident_id", "role", "claim_contact_id")
        .distinct()
    )
    groups = aggregate_with_lists(
        expand_duplicates(
            add_claim_ids(join_shared_groups(role_assignments, "incident_id"), staging)
        ),
        ["incident_id", "role", "claim_contacts"],
        [F.min("claim_id").alias("claim_id")],
        build_id_list("claim_contact_id"),
    )
    groups, exposures = prefilter_for_join(
        groups, staging.exposures_motor, "incident_id"
    )
    incident_types = exposures.groupBy("incident_id").agg(
        F.min("incident_type").alias("incident_type")
    )
    groups = spread_join(groups, incident_types, "incident_id", "left")
    return expand_duplicates(
        add_claim_keys(groups, staging, hot_claims(staging))
    ).select(
        *CLAIM_KEYS,
        "incident_id",
        "incident_type",
        "role",
        "claim_contacts",
        "claim_contact_ids",
    )


def summarize_shared_first_party_roles(roles: DataFrame, staging: Staging) -> DataFrame:
    """Count shared groups on first-party exposures by origin and role, once per exposure row."""
    exposure_counts = (
        staging.exposures_motor.where(classify_first_party_kind().isNotNull())
        .groupBy("exposure_id", "origin")
        .agg(count("*").alias("copies"))
    )
    return (
        spread_join(find_shared_groups(roles), exposure_counts, "exposure_id")
        .groupBy("origin", "role")
        .agg(F.sum("copies").alias("shared_groups"))
    )
