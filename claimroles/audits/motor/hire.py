"""Audits of replacement-vehicle hire exposures and the roles linked to them.

Hire incidents are also typed as vehicle damage, so one can be selected as a case's vehicle
incident. These reports show where that happens, and where a hire exposure has no hire company or
vice versa. Use ``hire_roles`` to configure which roles count as hire companies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull

from claimroles.audits.motor.expectations import (
    join_contacts_to_rules,
    filter_motor_rules,
)
from claimroles.audits.references import get_case_records_by_kind, filter_by_case
from claimroles.audits.tracing import (
    CLAIM_KEYS,
    ROLE_DETAIL_COLUMNS,
    add_claim_keys,
    add_claim_keys_by_contact,
)
from claimroles.domain import (
    HIRE_COMPANY,
    MOTOR,
    MOTOR_THIRD_PARTY_CASE,
    THIRD_PARTY_HIRE,
    THIRD_PARTY_VEHICLE,
)
from claimroles.functions.codes import is_code, is_code_if_given
from claimroles.functions.evidence import (
    ListColumn,
    describe_incident,
    evidence,
    build_id_list,
)
from claimroles.operators.joins import (
    with_match_flag,
    semi_join,
    anti_join,
    bloom_prefilter,
    spread_join,
    prepare_skew_join,
    prefilter_for_join,
)
from claimroles.operators.lists import with_list_column
from claimroles.operators.skew import (
    expand_duplicates,
    duplicate_count_columns,
    find_hot_keys,
    join_with_collapsed_duplicates,
)
from claimroles.roles.contacts import (
    TYPE_CODES,
    hot_cases,
    find_hot_headers,
    find_hot_root_cases,
    filter_by_product,
    with_headers,
)
from claimroles.sources.staging import Staging

HIRE_ROLES = (HIRE_COMPANY,)


def get_hire_exposures(staging: Staging) -> DataFrame:
    """Return the case, exposure and incident IDs of each hire exposure."""
    return _get_exposures_by_origin(staging, THIRD_PARTY_HIRE)


def prefilter_hire_linked_roles(roles: DataFrame, staging: Staging) -> DataFrame:
    """Bloom-filter to hire-linked roles before any shuffle. False positives may remain."""
    hire_exposures = _get_exposures_by_origin(staging, THIRD_PARTY_HIRE)
    return bloom_prefilter(roles, hire_exposures, "exposure_id", "incident_id")


def find_hire_linked_roles(roles: DataFrame, staging: Staging) -> DataFrame:
    """Return the distinct roles linked to a hire exposure or hire incident of any case."""
    hire_exposures = _get_exposures_by_origin(staging, THIRD_PARTY_HIRE)
    roles = roles.where(isnotnull(coalesce("exposure_id", "incident_id"))).drop(
        "policy_id"
    )
    # Detect skew on the roles: those on a hot case all link to the same IDs, even if these IDs
    # are rare in the exposures table.
    roles, hot_exposures = prepare_skew_join(
        prefilter_hire_linked_roles(roles, staging), "exposure_id"
    )
    hot_incidents = find_hot_keys(roles, "incident_id")
    roles = with_match_flag(
        roles, hire_exposures, "exposure_id", "on_hire_exposure", hot_exposures
    )
    roles = with_match_flag(
        roles, hire_exposures, "incident_id", "on_hire_incident", hot_incidents
    )
    return roles.where(col("on_hire_exposure") | col("on_hire_incident")).distinct()


def summarize_non_hire_roles(
    linked_roles: DataFrame, hire_roles: Sequence[str] = HIRE_ROLES
) -> DataFrame:
    """Count ``find_hire_linked_roles`` rows by role and link type, excluding hire companies."""
    return (
        linked_roles.where(~is_code("role", *hire_roles))
        .groupBy("role")
        .agg(
            count("*").alias("role_rows"),
            count_if("on_hire_exposure").alias("on_hire_exposure"),
            count_if("on_hire_incident").alias("on_hire_incident"),
        )
    )


def list_non_hire_roles(
    linked_roles: DataFrame,
    staging: Staging,
    hire_roles: Sequence[str] = HIRE_ROLES,
    role: str | None = None,
) -> DataFrame:
    """List traced ``find_hire_linked_roles`` rows with claim keys, excluding hire companies."""
    non_hire_roles = linked_roles.where(
        ~is_code("role", *hire_roles) & is_code_if_given("role", role)
    )
    return expand_duplicates(add_claim_keys_by_contact(non_hire_roles, staging)).select(
        *CLAIM_KEYS, *ROLE_DETAIL_COLUMNS
    )


def find_mislinked_roles(
    roles: DataFrame, staging: Staging, hire_roles: Sequence[str] = HIRE_ROLES
) -> DataFrame:
    """Find traced hire-company roles that link to none of their own case's hire exposures."""
    hire_exposures = filter_by_case(
        _get_exposures_by_origin(staging, THIRD_PARTY_HIRE), None
    )
    company_roles = roles.where(is_code("role", *hire_roles)).select(
        *ROLE_DETAIL_COLUMNS
    )
    for link_column in ("exposure_id", "incident_id"):
        company_roles = anti_join(
            company_roles, hire_exposures, ["case_id", link_column], hot_cases(staging)
        )
    candidate_list = evidence("exposure_id", describe_incident())
    return _join_own_case_exposures(
        company_roles, hire_exposures, candidate_list, staging
    )


def find_exposures_without_contact(
    staging: Staging, hire_roles: Sequence[str] = HIRE_ROLES
) -> DataFrame:
    """Find hire exposures whose case has no contact that matches a hire-company rule."""
    hire_types = (
        filter_motor_rules(staging, is_code("role", *hire_roles))
        .select(*TYPE_CODES)
        .distinct()
    )
    company_contacts = join_contacts_to_rules(staging, hire_types)
    company_headers = semi_join(
        _prefilter_header_cases(company_contacts, staging),
        company_contacts,
        "header_id",
    )
    unmatched = anti_join(
        _get_exposures_by_origin(staging, THIRD_PARTY_HIRE).distinct(),
        company_headers,
        "case_id",
        staging.hot_keys("exposures_motor", "case_id"),
    )
    claim_ids = staging.exposures_motor.select("exposure_id", "claim_id")
    unmatched, claim_ids = prefilter_for_join(unmatched, claim_ids, "exposure_id")
    report = add_claim_keys(
        spread_join(
            unmatched, staging.counted("exposures_motor", claim_ids), "exposure_id"
        ),
        staging,
        staging.hot_keys("exposures_motor", "claim_id"),
    )
    return expand_duplicates(report).select(
        *CLAIM_KEYS, "case_id", "exposure_id", "incident_id"
    )


def find_contacts_without_exposure(
    staging: Staging, hire_roles: Sequence[str] = HIRE_ROLES
) -> DataFrame:
    """Find hire-company contacts on third-party cases that have no hire exposure."""
    rules = filter_motor_rules(staging, is_code("role", *hire_roles)).select(
        *TYPE_CODES, "role"
    )
    registered_cases = get_case_records_by_kind(staging, MOTOR_THIRD_PARTY_CASE).select(
        "case_id"
    )
    cases_without_hire = anti_join(
        staging.counted("case_records", registered_cases),
        _get_exposures_by_origin(staging, THIRD_PARTY_HIRE),
        "case_id",
    )
    claims = staging.counted(
        "claims", filter_by_product(staging.claims, MOTOR).select(*CLAIM_KEYS)
    )
    company_contacts = join_contacts_to_rules(staging, rules)
    header_cases = _prefilter_header_cases(company_contacts, staging)

    def join_cases_and_claims(contacts: DataFrame, *_: str) -> DataFrame:
        contacts = with_headers(contacts, header_cases, find_hot_headers(staging))
        contacts = spread_join(
            contacts, cases_without_hire, "case_id", hot=hot_cases(staging)
        )
        return spread_join(
            contacts, claims, "root_case_id", hot=find_hot_root_cases(staging)
        )

    return join_with_collapsed_duplicates(
        staging.has_many_copies("contacts"), company_contacts, join_cases_and_claims
    ).select(*CLAIM_KEYS, "case_id", "role", "header_id", "contact_id")


def find_vehicle_roles_on_hire_incident(
    roles: DataFrame, staging: Staging
) -> DataFrame:
    """Find traced vehicle roles on a hire incident even though their case has a vehicle exposure.

    Hire-company roles are excluded.
    """
    non_hire_roles = [role for role in MOTOR.vehicle_roles if role != HIRE_COMPANY]
    columns = ("case_id", "role", "claim_contact_id", "incident_id")
    vehicle_roles, hot_keys = prepare_skew_join(
        roles.where(is_code("role", *non_hire_roles)).select(*columns), "incident_id"
    )
    vehicle_roles = semi_join(
        vehicle_roles,
        _get_exposures_by_origin(staging, THIRD_PARTY_HIRE),
        "incident_id",
        hot_keys,
    )
    vehicle_exposures = filter_by_case(
        _get_exposures_by_origin(staging, THIRD_PARTY_VEHICLE), None
    )
    candidate_list = build_id_list("incident_id", "vehicle_incident_ids")
    return _join_own_case_exposures(
        vehicle_roles, vehicle_exposures, candidate_list, staging
    )


def _join_own_case_exposures(
    roles: DataFrame, exposures: DataFrame, list_column: ListColumn, staging: Staging
) -> DataFrame:
    """Keep roles whose case appears in ``exposures``, adding claim keys and ``list_column``."""
    matched_roles = semi_join(roles, exposures, "case_id", hot_cases(staging))
    report = add_claim_keys_by_contact(matched_roles, staging)
    report = report.select(
        *CLAIM_KEYS, *roles.columns, *duplicate_count_columns(report)
    )
    hot_keys = staging.hot_keys("exposures_motor", "case_id")
    return expand_duplicates(
        with_list_column(report, exposures.distinct(), "case_id", list_column, hot_keys)
    )


def _prefilter_header_cases(contacts: DataFrame, staging: Staging) -> DataFrame:
    """Bloom-filter the header-to-case mapping by ``contacts``. False positives may remain."""
    return bloom_prefilter(
        staging.headers.select("header_id", "case_id"), contacts, "header_id"
    )


def _get_exposures_by_origin(staging: Staging, origin: str) -> DataFrame:
    exposures = staging.exposures_motor.where(is_code("origin", origin))
    return exposures.select("case_id", "exposure_id", "incident_id")
