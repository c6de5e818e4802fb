"""Validate roles against the target system's rules and decide which units of work to release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    when,
)

from claimroles.domain import MOTOR, ONCE_PER_INCIDENT_ROLES
from claimroles.functions.classify import has_vehicle_subtype
from claimroles.functions.codes import normalize_code, is_code
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import with_sparse_match_flag, spread_join
from claimroles.operators.skew import find_hot_keys, sample_hot_keys
from claimroles.sources.schemas import CONTACT_ROLES

RELEASED = "released"
HELD = "held"
REJECTED = "rejected"


def add_fault_column(loaded_roles: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``fault`` to materialized roles: the first target system rule that each row violates."""
    hot_role_ids, hot_incident_ids = sample_hot_keys(
        loaded_roles, ["role_id", "incident_id"]
    )
    duplicate_ids = loaded_roles.groupBy("role_id").count().where(col("count") > 1)
    roles = with_sparse_match_flag(
        loaded_roles, duplicate_ids, "role_id", "id_repeats", hot_role_ids
    )
    has_incident = isnotnull("incident_id")
    incident_summary = _summarize_incidents(loaded_roles, incidents)
    linked_roles = spread_join(
        roles.where(has_incident),
        incident_summary,
        "incident_id",
        "left",
        hot_incident_ids,
    )
    roles = union_by_name([linked_roles, roles.where(~has_incident)])
    fault = (
        when(isnull("claim_ref"), "no_unit")
        .when(isnull("role_id") | col("id_repeats"), "bad_id")
        .when(isnotnull("incident_id") & isnull("is_vehicle"), "incident_not_found")
        .when(
            is_code("role", *MOTOR.vehicle_roles) & ~col("is_vehicle"),
            "not_vehicle_incident",
        )
        .when(
            array_contains("shared_roles", normalize_code("role")),
            "shared_incident_role",
        )
    )
    return roles.select(*CONTACT_ROLES.names, fault.alias("fault"))


def add_acceptance_status(validated_roles: DataFrame) -> DataFrame:
    """Add ``status`` to the materialized output of ``add_fault_column``.

    Release is all-or-nothing per ``claim_ref``: one rejected role holds back all the others.
    """
    invalid_roles = validated_roles.where(isnotnull("fault"))
    hot_claim_refs = find_hot_keys(validated_roles, "claim_ref")
    roles = with_sparse_match_flag(
        validated_roles, invalid_roles, "claim_ref", "unit_failed", hot_claim_refs
    )
    status = when(isnotnull("fault"), REJECTED).when(col("unit_failed"), HELD)
    return roles.select(
        *validated_roles.columns, status.otherwise(RELEASED).alias("status")
    )


def _summarize_incidents(loaded_roles: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return ``is_vehicle`` and ``shared_roles`` for each incident.

    ``is_vehicle`` is null if the incident is not staged. ``shared_roles`` lists the
    once-per-incident roles that are held by more than one claim contact.
    """
    shared_roles = (
        loaded_roles.where(
            is_code("role", *ONCE_PER_INCIDENT_ROLES) & isnotnull("incident_id")
        )
        .groupBy("incident_id", normalize_code("role").alias("role"))
        .agg(
            (F.min("claim_contact_id") != F.max("claim_contact_id")).alias("by_several")
        )
        .where("by_several")
    )
    staged_incidents = incidents.withColumn(
        "is_vehicle", coalesce(has_vehicle_subtype(), lit(False))
    )
    return (
        union_by_name([staged_incidents, shared_roles])
        .groupBy("incident_id")
        .agg(
            F.max("is_vehicle").alias("is_vehicle"),
            collect_set("role").alias("shared_roles"),
        )
    )
