"""Select the single exposure and incident that the roles on a case or claim link to.

When there are several candidates, the lexicographically smallest ID is selected, so the result
does not depend on input order or duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, when

from claimroles.domain import (
    FIRST_PARTY_LOSS,
    HOUSEHOLD_INCIDENT_PREFIX,
    OWN_DAMAGE,
    OWN_INJURY,
    THIRD_PARTY_ORIGINS,
    THIRD_PARTY_VEHICLE,
)
from claimroles.functions.classify import (
    classify_first_party_kind,
    has_vehicle_subtype,
    is_household_third_party_exposure,
    is_motor_third_party_exposure,
    is_on_vehicle_incident,
)
from claimroles.functions.codes import is_code
from claimroles.operators.groups import min_struct
from claimroles.operators.joins import spread_join
from claimroles.operators.skew import count_duplicates_if
from claimroles.sources.staging import Staging

CANDIDATE_KEY = ("case_id", "incident_id")
CANDIDATE_EXPOSURES = (
    "tp_exposure_id",
    "tp_veh_exposure_id",
    "ad_exposure_id",
    "pa_exposure_id",
)


def build_motor_case_links(exposures: DataFrame) -> DataFrame:
    """Return the third-party, vehicle, own-damage and own-injury links for each motor case."""
    return choose_motor_links(merge_motor_candidates(build_motor_candidates(exposures)))


def build_motor_candidates(exposures: DataFrame) -> DataFrame:
    """Return each linkable motor exposure, with its ID in every link column it is eligible for."""
    is_third_party = is_motor_third_party_exposure()
    exposure_id = col("exposure_id")
    is_linkable = is_code("origin", *THIRD_PARTY_ORIGINS, OWN_DAMAGE, OWN_INJURY)
    return exposures.where(isnotnull("case_id") & is_linkable).select(
        "case_id",
        when(is_third_party, col("incident_id")).alias("incident_id"),
        when(is_third_party & is_on_vehicle_incident(), True)
        .otherwise(False)
        .alias("is_vehicle"),
        when(is_third_party, exposure_id).alias("tp_exposure_id"),
        when(is_code("origin", THIRD_PARTY_VEHICLE), exposure_id).alias(
            "tp_veh_exposure_id"
        ),
        when(is_code("origin", OWN_DAMAGE), exposure_id).alias("ad_exposure_id"),
        when(is_code("origin", OWN_INJURY), exposure_id).alias("pa_exposure_id"),
    )


def merge_motor_candidates(candidates: DataFrame) -> DataFrame:
    """Aggregate the best candidates per case and incident. The output can be merged with new rows.

    The incident is part of the grouping key because all of its exposures become eligible for the
    vehicle link as soon as one of them classifies it as vehicle damage.
    """
    return candidates.groupBy(*CANDIDATE_KEY).agg(
        bool_or("is_vehicle").alias("is_vehicle"),
        *(F.min(column).alias(column) for column in CANDIDATE_EXPOSURES),
    )


def choose_motor_links(
    candidates: DataFrame, independent_incident: bool = False
) -> DataFrame:
    """Reduce merged candidates to one row of links per case.

    ``tp_incident_id`` is the incident of the selected exposure. With ``independent_incident`` it
    is the smallest incident ID on the case instead, which may belong to another exposure.
    """
    third_party_link = min_struct("tp_exposure_id", "incident_id")
    vehicle_link = min_struct(
        "incident_id", "best_exposure_id", where=col("is_vehicle")
    )
    tp_incident_id = (
        F.min("incident_id")
        if independent_incident
        else third_party_link["incident_id"]
    )
    best_exposure_id = coalesce("tp_veh_exposure_id", "tp_exposure_id")
    return (
        candidates.withColumn("best_exposure_id", best_exposure_id)
        .groupBy("case_id")
        .agg(
            third_party_link["tp_exposure_id"].alias("tp_exposure_id"),
            tp_incident_id.alias("tp_incident_id"),
            vehicle_link["best_exposure_id"].alias("vehicle_exposure_id"),
            vehicle_link["incident_id"].alias("vehicle_incident_id"),
            F.min("ad_exposure_id").alias("ad_exposure_id"),
            F.min("pa_exposure_id").alias("pa_exposure_id"),
        )
    )


def build_motor_independent_links(exposures: DataFrame) -> DataFrame:
    """Return legacy-policy links per motor third-party case, choosing incidents independently."""
    candidates = build_motor_candidates(
        exposures.where(is_motor_third_party_exposure())
    )
    links = choose_motor_links(
        merge_motor_candidates(candidates), independent_incident=True
    )
    return links.drop("ad_exposure_id", "pa_exposure_id")


def build_motor_claim_links(exposures: DataFrame) -> DataFrame:
    """Return the own-damage and own-injury exposures per motor claim, for the legacy policies."""
    kind = col("kind")
    exposure_id = col("exposure_id")
    return (
        exposures.withColumn("kind", classify_first_party_kind())
        .where(kind.isNotNull())
        .groupBy("claim_id")
        .agg(
            F.min(when(kind == OWN_DAMAGE, exposure_id)).alias("ad_exposure_id"),
            F.min(when(kind == OWN_INJURY, exposure_id)).alias("pa_exposure_id"),
        )
    )


def household_third_party_links(staging: Staging) -> DataFrame:
    """Return the links per household third-party case, plus ``exposure_rows`` (expected: 1)."""
    exposures = staging.exposures_household.where(is_household_third_party_exposure())
    selected_link = min_struct("exposure_id", "incident_id")
    return (
        _build_household_candidates(exposures, staging)
        .groupBy("case_id")
        .agg(
            F.sum("exposure_rows").alias("exposure_rows"),
            selected_link["exposure_id"].alias("exposure_id"),
            selected_link["incident_id"].alias("incident_id"),
            *_household_vehicle_link_aggs(),
        )
    )


def household_case_links(staging: Staging) -> DataFrame:
    """Return legacy-policy links per household case ID, considering exposures of every kind."""
    return (
        _build_household_candidates(staging.exposures_household, staging)
        .groupBy("case_id")
        .agg(*_independent_link_aggs(), *_household_vehicle_link_aggs())
    )


def build_household_claim_links(exposures: DataFrame) -> DataFrame:
    """Return the first-party links per household claim, used as the legacy policies' fallback."""
    first_party_exposures = exposures.where(is_code("loss_party", FIRST_PARTY_LOSS))
    return first_party_exposures.groupBy("claim_id").agg(*_independent_link_aggs())


def _build_household_candidates(exposures: DataFrame, staging: Staging) -> DataFrame:
    vehicle_incidents = staging.incidents.where(
        col("incident_id").startswith(HOUSEHOLD_INCIDENT_PREFIX) & has_vehicle_subtype()
    )
    case_exposures = exposures.where(isnotnull("case_id"))
    candidates = case_exposures.select("case_id", "exposure_id", "incident_id")
    return spread_join(
        count_duplicates_if(
            staging.has_many_copies("exposures_household"), candidates, "exposure_rows"
        ),
        vehicle_incidents.select("incident_id", lit(True).alias("is_vehicle")),
        "incident_id",
        "left",
        staging.hot_keys("exposures_household", "incident_id"),
        distinct=True,
    )


def _independent_link_aggs() -> list[Column]:
    return [F.min(column).alias(column) for column in ("exposure_id", "incident_id")]


def _household_vehicle_link_aggs() -> list[Column]:
    vehicle_link = min_struct("incident_id", "exposure_id", where=col("is_vehicle"))
    return [
        vehicle_link[column].alias(f"vehicle_{column}")
        for column in ("exposure_id", "incident_id")
    ]
