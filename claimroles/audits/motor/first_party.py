"""Audits of motor roles linked to the policyholder's own damage (``AD``) or own injury (``PA``).

These reports work at claim level, like the earlier linking policies. The own-case load links at
case level, so it may correctly leave a link null that these reports count as blank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from claimroles.audits.motor.expectations import (
    filter_motor_rules,
    join_motor_claims,
    join_reduced_contacts_to_rules,
)
from claimroles.audits.tracing import CLAIM_KEYS
from claimroles.domain import (
    MOTOR,
    ORIGINS_OF_FIRST_PARTY_KIND,
    OWN_DAMAGE,
    OWN_DAMAGE_HINT,
    OWN_INJURY,
    OWN_INJURY_HINT,
    THIRD_PARTY_HINT,
)
from claimroles.functions.classify import classify_first_party_kind
from claimroles.functions.codes import (
    is_code,
    is_code_if_given,
    is_yes,
    validate_code,
    contains_keyword,
)
from claimroles.functions.evidence import (
    describe_exposure,
    evidence,
    build_id_list,
    concat_sorted,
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
from claimroles.operators.lists import aggregate_with_lists, with_list_column
from claimroles.operators.skew import is_large
from claimroles.roles.contacts import TYPE_CODES, hot_claims
from claimroles.sources.scratch import keep
from claimroles.sources.staging import Staging

_CLAIM_COLUMNS = ("claim_id", *CLAIM_KEYS)
_CLAIM_KIND_KEYS = ("claim_id", "kind")


def profile_first_party_exposures(exposures: DataFrame) -> DataFrame:
    """Summarize exposures by claim and kind, including the one a claim-level link selects."""
    return aggregate_with_lists(
        _filter_first_party(exposures),
        _CLAIM_KIND_KEYS,
        _build_candidate_aggs(),
        evidence(describe_exposure()),
    )


def get_expected_roles(staging: Staging) -> DataFrame:
    """Return the distinct contacts whose rule requires a first-party exposure, with its ``kind``.

    Vehicle roles link through their incident instead, so they are excluded unless the rule
    explicitly disables the incident link. A null ``link_incident`` does not count as disabled.
    """
    kind = when(contains_keyword("exposure_hint", OWN_INJURY_HINT), OWN_INJURY).when(
        contains_keyword("exposure_hint", OWN_DAMAGE_HINT), OWN_DAMAGE
    )
    is_first_party_rule = (
        is_yes("link_exposure")
        & kind.isNotNull()
        & ~contains_keyword("exposure_hint", THIRD_PARTY_HINT)
        & (~is_yes("link_incident") | ~is_code("role", *MOTOR.vehicle_roles))
    )
    rules = filter_motor_rules(staging, is_first_party_rule).select(
        *TYPE_CODES, "role", kind.alias("kind")
    )
    return (
        join_motor_claims(join_reduced_contacts_to_rules(staging, rules), staging)
        .select(*_CLAIM_COLUMNS, "header_id", "contact_id", "role", "kind")
        .distinct()
    )


def summarize_missing_exposures(expected: DataFrame, staging: Staging) -> DataFrame:
    """Count expected roles whose claim has no exposure of the required kind, by kind and role."""
    return (
        _find_roles_missing_exposure(expected, staging)
        .groupBy("kind", "role")
        .agg(count("*").alias("role_rows"), count_distinct("claim_ref").alias("claims"))
    )


def list_missing_exposures(
    expected: DataFrame,
    staging: Staging,
    kind: str = OWN_DAMAGE,
    role: str | None = None,
) -> DataFrame:
    """List each claim and role with no ``kind`` exposure, and the claim's first-party exposures."""
    unmatched = _find_roles_missing_exposure(
        _filter_by_kind(expected, kind).where(is_code_if_given("role", role)), staging
    )
    groups = aggregate_with_lists(
        unmatched,
        [*_CLAIM_COLUMNS, "kind", "role"],
        [count("*").alias("contacts")],
        build_id_list("header_id"),
    )
    report = _add_evidence(
        groups, _filter_first_party(staging.exposures_motor), staging
    )
    return report.fillna({"evidence": "the claim has no first-party exposure"})


def summarize_ambiguous_exposures(expected: DataFrame, staging: Staging) -> DataFrame:
    """Count the claims that require an exposure of a kind and have more than one, by kind."""
    ambiguous = (
        _filter_first_party(staging.exposures_motor)
        .groupBy(*_CLAIM_KIND_KEYS)
        .count()
        .where(col("count") > 1)
    )
    affected_claims = semi_join(ambiguous, expected, _CLAIM_KIND_KEYS)
    return affected_claims.groupBy("kind").agg(count("*").alias("claims"))


def list_ambiguous_exposures(
    expected: DataFrame, staging: Staging, kind: str = OWN_DAMAGE
) -> DataFrame:
    """List the claims that require a ``kind`` exposure and have more than one.

    Each row shows the candidate exposures, the one selected and the affected roles.
    """
    roles_by_claim = (
        _filter_by_kind(expected, kind)
        .select(*_CLAIM_COLUMNS, "kind", "role")
        .distinct()
        .groupBy(*_CLAIM_COLUMNS, "kind")
        .agg(count("*").alias("role_count"), concat_sorted("role").alias("roles"))
    )
    exposures = _filter_by_kind(
        _filter_first_party(staging.exposures_motor), kind
    ).where(isnotnull("claim_id"))
    candidates = exposures.groupBy("claim_id").agg(*_build_candidate_aggs())
    ambiguous = spread_join(
        roles_by_claim, candidates.where(col("exposures") > 1), "claim_id"
    ).select(
        *_CLAIM_COLUMNS,
        "kind",
        "exposures",
        "lowest_exposure_id",
        "role_count",
        "roles"
    )
    return _add_evidence(ambiguous, exposures, staging)


def verify_exposure_links(
    roles: DataFrame, expected: DataFrame, staging: Staging
) -> DataFrame:
    """Count loaded exposure links that are null or point to the wrong kind, by kind and role.

    A role is counted once per matching pair of expected row and exposure row. Both sides are
    pre-aggregated and their counts multiplied, so duplicate rows never fan out in a join. Roles
    are also aggregated per exposure before the join to exposures.
    """
    expected_counts = (
        with_match_flag(
            expected,
            _filter_first_party(staging.exposures_motor),
            _CLAIM_KIND_KEYS,
            "available",
            hot_claims(staging),
        )
        .groupBy("header_id", "role", "kind")
        .agg(count("*").alias("expected"), count_if("available").alias("available"))
    )
    loaded_roles = roles.select("header_id", "role", "claim_contact_id", "exposure_id")
    if is_large(expected):
        expected_counts = keep(expected_counts)
        loaded_roles = bloom_prefilter(
            loaded_roles, expected_counts, ["header_id", "role"]
        )
    loaded_roles, hot_headers = prepare_skew_join(loaded_roles, "header_id")
    link_counts = (
        spread_join(
            loaded_roles, expected_counts, ["header_id", "role"], hot=hot_headers
        )
        .groupBy("kind", "role", "exposure_id")
        .agg(*(F.sum(name).alias(name) for name in ("expected", "available")))
    )
    link_counts, exposures = prefilter_for_join(
        link_counts, staging.exposures_motor, "exposure_id"
    )
    exposure_counts = exposures.groupBy("exposure_id").agg(
        count("*").alias("all_rows"),
        count_if(classify_first_party_kind() == OWN_DAMAGE).alias("ad_rows"),
        count_if(classify_first_party_kind() == OWN_INJURY).alias("pa_rows"),
    )
    joined = spread_join(link_counts, exposure_counts, "exposure_id", "left").fillna(
        {"all_rows": 1, "ad_rows": 0, "pa_rows": 0}
    )

    is_unlinked = isnull("exposure_id")
    same_kind_count = when(col("kind") == OWN_DAMAGE, col("ad_rows")).otherwise(
        col("pa_rows")
    )
    other_kind_count = when(is_unlinked, 0).otherwise(col("all_rows") - same_kind_count)
    return joined.groupBy("kind", "role").agg(
        F.sum(col("expected") * col("all_rows")).alias("loaded_rows"),
        F.sum(when(is_unlinked, col("available")).otherwise(0)).alias("blank_links"),
        F.sum(col("expected") * other_kind_count).alias("other_kind_links"),
    )


def find_unsatisfiable_incident_rules(staging: Staging) -> DataFrame:
    """Find rules that require an incident but have no third-party hint, so never resolve one."""
    is_third_party = coalesce(
        contains_keyword("exposure_hint", THIRD_PARTY_HINT), lit(False)
    )
    return filter_motor_rules(
        staging, is_yes("link_incident") & ~is_third_party
    ).select("exposure_hint", "role", "link_incident", "link_exposure")


def _filter_first_party(exposures: DataFrame) -> DataFrame:
    classified = exposures.select(
        "claim_id", classify_first_party_kind().alias("kind"), "exposure_id", "origin"
    )
    return classified.where(isnotnull("kind"))


def _filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.where(
        col("kind") == validate_code("the kind", kind, ORIGINS_OF_FIRST_PARTY_KIND)
    )


def _find_roles_missing_exposure(expected: DataFrame, staging: Staging) -> DataFrame:
    exposures = _filter_first_party(staging.exposures_motor)
    return anti_join(expected, exposures, _CLAIM_KIND_KEYS, hot_claims(staging))


def _build_candidate_aggs() -> list[Column]:
    return [
        count("*").alias("exposures"),
        F.min("exposure_id").alias("lowest_exposure_id"),
    ]


def _add_evidence(df: DataFrame, exposures: DataFrame, staging: Staging) -> DataFrame:
    hot_keys = staging.hot_keys("exposures_motor", "claim_id")
    return with_list_column(
        df, exposures, "claim_id", evidence(describe_exposure()), hot_keys
    )
