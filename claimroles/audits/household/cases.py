"""Audit each household case's exposures and incidents, and their effect on its vehicle roles.

These reports include exposures of every kind, so a buildings or contents case is reported under
a third-party case with the same number, matching the behaviour of the legacy policies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from claimroles.audits.references import get_case_records_by_kind, filter_by_case
from claimroles.audits.tracing import CLAIM_KEYS
from claimroles.domain import (
    HAS_VEHICLE_INCIDENT,
    HOUSEHOLD,
    HOUSEHOLD_THIRD_PARTY_CASE,
)
from claimroles.functions.classify import (
    has_vehicle_subtype,
    is_household_third_party_exposure,
    classify_vehicle_status,
)
from claimroles.functions.codes import is_code, is_code_if_given
from claimroles.functions.evidence import ListColumn, describe_incident, evidence
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import (
    anti_join,
    left_join_skewed_right,
    spread_join,
    prepare_skew_join,
)
from claimroles.operators.lists import aggregate_with_lists, with_list_column
from claimroles.operators.skew import (
    expand_duplicates,
    duplicate_count_columns,
    join_with_collapsed_duplicates,
)
from claimroles.roles.contacts import hot_cases, filter_by_product
from claimroles.sources.staging import Staging


def get_case_details(staging: Staging, case_id: int | None = None) -> DataFrame:
    """Return the distinct exposures, incidents and subtypes of one case, or of all cases."""
    columns = ("case_id", "exposure_id", "incident_id")
    exposures = (
        filter_by_case(staging.exposures_household, case_id).select(*columns).distinct()
    )
    hot_keys = staging.hot_keys("exposures_household", "incident_id")
    return spread_join(
        exposures, staging.incidents.distinct(), "incident_id", "left", hot_keys
    ).select(*columns, "subtype")


def profile_cases(case_details: DataFrame) -> DataFrame:
    """Count and list the distinct exposures and incidents per case in ``get_case_details``."""
    count_aggs = [agg.alias(name) for name, agg in _build_case_count_aggs().items()]
    return aggregate_with_lists(
        case_details, ["case_id"], count_aggs, _build_case_evidence()
    )


def cases_without_exposure(staging: Staging) -> DataFrame:
    """Return the third-party cases with no exposure, which is by design for recovery cases."""
    claims = staging.counted(
        "claims", filter_by_product(staging.claims, HOUSEHOLD).select(*CLAIM_KEYS)
    )
    hot_keys = staging.hot_keys("case_records", "root_case_id")
    reason = when(is_code("case_type", "REC"), "by_design").otherwise("not_created")

    def join_unmatched_to_claims(cases: DataFrame, *_: str) -> DataFrame:
        cases = anti_join(cases, staging.exposures_household, "case_id")
        return spread_join(cases, claims, "root_case_id", hot=hot_keys)

    has_many_duplicates = staging.has_many_copies("case_records")
    return join_with_collapsed_duplicates(
        has_many_duplicates, _get_third_party_cases(staging), join_unmatched_to_claims
    ).select(*CLAIM_KEYS, "case_id", "case_type", reason.alias("reason"))


def find_case_number_collisions(staging: Staging) -> DataFrame:
    """Return the third-party cases whose number is also used by a buildings or contents case.

    The legacy policies can link such a case's roles to the other case's exposures. The collision
    also hides it from ``cases_without_exposure`` even when it has no ``own_exposures``.
    """
    is_third_party = is_household_third_party_exposure()
    registered_cases = _get_third_party_cases(staging).select(
        "case_id", lit(True).alias("registered")
    )
    exposures = staging.exposures_household.select("case_id", "exposure_id")
    return (
        filter_by_case(union_by_name([exposures, registered_cases]), None)
        .groupBy("case_id")
        .agg(
            bool_or("registered").alias("registered"),
            count_if(is_third_party).alias("own_exposures"),
            count_if(~is_third_party).alias("other_exposures"),
            F.min(when(~is_third_party, col("exposure_id"))).alias(
                "lowest_other_exposure_id"
            ),
        )
        .where(col("registered") & (col("other_exposures") > 0))
        .drop("registered")
    )


def classify_vehicle_roles(
    roles: DataFrame, case_details: DataFrame, staging: Staging
) -> DataFrame:
    """Classify traced vehicle roles with a known header by own-case exposures and incidents."""
    columns = (
        "role",
        "claim_contact_id",
        "header_id",
        "exposure_id",
        "incident_id",
        "case_id",
    )
    vehicle_roles = roles.where(
        col("header_known") & is_code("role", *HOUSEHOLD.vehicle_roles)
    )
    count_aggs = _build_case_count_aggs()
    case_counts = case_details.groupBy("case_id").agg(
        *(count_aggs[name].alias(name) for name in count_aggs)
    )

    hot_keys = hot_cases(staging)
    vehicle_roles = spread_join(
        vehicle_roles.select(*columns), case_counts, "case_id", "left", hot_keys
    )
    registered_cases = staging.counted("case_records", _get_third_party_cases(staging))
    return (
        expand_duplicates(
            left_join_skewed_right(vehicle_roles, registered_cases, "case_id", hot_keys)
        )
        .fillna(0, list(count_aggs))
        .select(*columns, "root_case_id", "case_type", *count_aggs)
        .withColumn("situation", classify_vehicle_status(*count_aggs))
    )


def summarize_vehicle_statuses(classified_roles: DataFrame) -> DataFrame:
    """Count ``classify_vehicle_roles`` rows and distinct cases per role and ``situation``."""
    return classified_roles.groupBy("role", "situation").agg(
        count("*").alias("role_rows"), count_distinct("case_id").alias("cases")
    )


def list_vehicle_statuses(
    classified_roles: DataFrame,
    case_details: DataFrame,
    staging: Staging,
    role: str | None = None,
    show_ok: bool = False,
) -> DataFrame:
    """List the problem rows from ``classify_vehicle_roles`` with case evidence and current links.

    The claim is resolved only through a household third-party case, so it is null for other cases.
    """
    report = classified_roles.where(is_code_if_given("role", role))
    if not show_ok:
        report = report.where(col("situation") != HAS_VEHICLE_INCIDENT)
    claims = filter_by_product(staging.claims, HOUSEHOLD).select(
        *CLAIM_KEYS, col("root_case_id").alias("claim_root")
    )
    claims = staging.counted("claims", claims)
    # The classified roles have one row per duplicate of a case record.
    report, hot_root_cases = prepare_skew_join(
        staging.counted("case_records", report), "root_case_id"
    )
    report = left_join_skewed_right(report, claims, "root_case_id", hot_root_cases)
    report = report.select(
        "claim_ref",
        col("claim_root").alias("root_case_id"),
        "case_id",
        "case_type",
        "role",
        "claim_contact_id",
        "situation",
        "exposure_id",
        "incident_id",
        *duplicate_count_columns(report),
    )
    hot_case_ids = staging.hot_keys("exposures_household", "case_id")
    return expand_duplicates(
        with_list_column(
            report, case_details, "case_id", _build_case_evidence(), hot_case_ids
        )
    )


def _build_case_evidence() -> ListColumn:
    return evidence("exposure_id", describe_incident("subtype"))


def _build_case_count_aggs() -> dict[str, Column]:
    return {
        "exposures": count_distinct("exposure_id"),
        "incidents": count_distinct("incident_id"),
        "vehicle_incidents": count_distinct(
            when(has_vehicle_subtype(), col("incident_id"))
        ),
    }


def _get_third_party_cases(staging: Staging) -> DataFrame:
    records = get_case_records_by_kind(staging, HOUSEHOLD_THIRD_PARTY_CASE)
    return records.select("case_id", "root_case_id", "case_type")
