"""Roles required by the target system: insured, reporter, and a claimant per exposure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_append, coalesce, col, lit, when

from claimroles.domain import (
    CLAIMANT,
    FIRST_PARTY_LOSS,
    HOUSEHOLD,
    INSURED,
    MOTOR,
    PRODUCTS,
    REPORTER,
    THIRD_PARTY_LOSS,
    Product,
)
from claimroles.functions.classify import (
    is_household_third_party_exposure,
    is_policyholder,
    is_third_party,
)
from claimroles.functions.codes import is_code
from claimroles.operators.groups import distinct_if, union_by_name
from claimroles.operators.joins import spread_join
from claimroles.operators.skew import find_hot_keys, join_with_collapsed_duplicates
from claimroles.roles.contacts import build_claim_parties, with_own_case
from claimroles.roles.linking import (
    ROLE_HOLDER_COLUMNS,
    LinkTargets,
    LinkField,
    LinkScope,
    build_grant,
    explode_grants,
    find_hot_join_keys,
    build_exposure_targets,
)
from claimroles.roles.policies import OWN_CASE, LinkingPolicy
from claimroles.sources.crowding import FIRST_PARTY_CLAIM, THIRD_PARTY_CASE
from claimroles.sources.staging import Staging

_EXPOSURE_TABLES = ("exposures_motor", "exposures_household")
_EXPOSURE_COLUMNS = ("product", "scope", "claim_id", "case_id", "exposure_id")
_PARTY_COLUMNS = ("claim_contact_id", "contact_id", "header_id")


def build_mandatory_grants() -> Column:
    """Build the array of grants that a contact gets regardless of whether any rule matches."""
    policyholder_grants = array(
        *_build_policyholder_grants(), _build_claimant_grant(LinkScope.CLAIM_LOSSES)
    )
    third_party_grants = array(_build_claimant_grant(LinkScope.CASE_LOSSES))
    return (
        when(is_policyholder(), policyholder_grants)
        .when(is_third_party(), third_party_grants)
        .otherwise(array())
    )


def may_have_mandatory_grants() -> Column:
    """Return whether a contact's header type has mandatory grants in any product; never null."""
    type_codes = [
        code for p in PRODUCTS for code in (p.policyholder_type, p.third_party_type)
    ]
    return coalesce(col("header_type_code").isin(type_codes), lit(False))


def get_grant_scopes() -> Column:
    """Return the array of scopes in which a contact can have rule-derived or mandatory grants."""
    return array_append(build_mandatory_grants()["scope"], lit(LinkScope.CASE_PICKS))


def build_claimant_targets(staging: Staging, policy: LinkingPolicy) -> LinkTargets:
    """Build the link targets for claimant grants from the distinct exposures."""
    key_by_scope = {
        LinkScope.CLAIM_LOSSES: FIRST_PARTY_CLAIM,
        LinkScope.CASE_LOSSES: THIRD_PARTY_CASE,
    }
    hot_exposure_keys = find_hot_join_keys(
        (scope, staging.hot_keys(table, key))
        for table in _EXPOSURE_TABLES
        for scope, key in key_by_scope.items()
    )
    exposures = _union_exposures_with_claim_ref(
        *_get_scoped_exposures(staging, policy), staging, distinct=True
    )
    return LinkTargets(build_exposure_targets(exposures), hot_losses=hot_exposure_keys)


def build_policyholder_roles(staging: Staging) -> DataFrame:
    """Build the insured and reporter roles for each distinct policyholder."""
    policyholders = (
        build_claim_parties(staging)
        .where(is_policyholder())
        .select(*ROLE_HOLDER_COLUMNS)
        .distinct()
    )
    roles = explode_grants(policyholders, array(*_build_policyholder_grants()))
    return roles.select(*ROLE_HOLDER_COLUMNS, "role", "policy_id")


def build_first_party_claimants(staging: Staging) -> DataFrame:
    """Build a claimant role per distinct policyholder and first-party exposure row of the claim."""
    parties = build_claim_parties(staging).where(is_policyholder())
    parties = parties.select("product", "claim_id", *_PARTY_COLUMNS).distinct()
    return _build_claimant_roles(parties, LinkScope.CLAIM_LOSSES, staging, OWN_CASE)


def third_party_claimants(
    staging: Staging, policy: LinkingPolicy = OWN_CASE
) -> DataFrame:
    """Build a claimant role per distinct third party and third-party exposure row of its own case.

    ``claim_id`` is not part of the join key, so a case moved to another claim keeps its claimant.
    """
    parties = (
        build_claim_parties(staging)
        .where(is_third_party())
        .select("product", *_PARTY_COLUMNS)
        .distinct()
    )
    return _build_claimant_roles(
        with_own_case(parties, staging), LinkScope.CASE_LOSSES, staging, policy
    )


def _build_policyholder_grants() -> list[Column]:
    return [build_grant(INSURED, links_policy=True), build_grant(REPORTER)]


def _build_claimant_grant(scope: LinkScope) -> Column:
    return build_grant(CLAIMANT, exposure=LinkField.EXPOSURE, scope=scope)


def _build_claimant_roles(
    parties: DataFrame, scope: LinkScope, staging: Staging, policy: LinkingPolicy
) -> DataFrame:
    scoped_exposures = [
        df.where(col("scope") == scope) for df in _get_scoped_exposures(staging, policy)
    ]
    hot_keys = find_hot_keys(union_by_name(scoped_exposures), scope.owner)
    exposures = _union_exposures_with_claim_ref(*scoped_exposures, staging)
    joined = join_with_collapsed_duplicates(
        any(map(staging.has_many_copies, (*_EXPOSURE_TABLES, "claims"))),
        exposures,
        lambda df, *_: spread_join(df, parties, [scope.owner, "product"], hot=hot_keys),
    )
    return joined.select(
        "product",
        "claim_id",
        *_PARTY_COLUMNS,
        "claim_ref",
        lit(CLAIMANT).alias("role"),
        "exposure_id"
    )


def _get_scoped_exposures(
    staging: Staging, policy: LinkingPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the motor and household exposures, with the ``scope`` used to match their claimants."""

    def with_scope(
        exposures: DataFrame, product: Product, is_case_scoped: Column | bool
    ) -> DataFrame:
        scope = when(
            is_code("loss_party", FIRST_PARTY_LOSS), LinkScope.CLAIM_LOSSES
        ).when(
            is_code("loss_party", THIRD_PARTY_LOSS) & is_case_scoped,
            LinkScope.CASE_LOSSES,
        )
        return exposures.withColumns({"product": lit(product.name), "scope": scope})

    household_condition = (
        is_household_third_party_exposure()
        if policy.tells_household_cases_apart
        else True
    )
    return (
        with_scope(staging.exposures_motor, MOTOR, True).select(
            *_EXPOSURE_COLUMNS, "claim_ref"
        ),
        with_scope(staging.exposures_household, HOUSEHOLD, household_condition).select(
            *_EXPOSURE_COLUMNS
        ),
    )


def _union_exposures_with_claim_ref(
    motor: DataFrame, household: DataFrame, staging: Staging, distinct: bool = False
) -> DataFrame:
    """Union the results of ``_get_scoped_exposures``, with the ``claim_ref`` their claimants inherit.

    Household exposures have no ``claim_ref`` of their own, so those with no matching claim are
    dropped.
    """
    claim_refs = staging.claims.select("claim_id", "claim_ref")
    claim_refs = claim_refs if distinct else staging.counted("claims", claim_refs)
    has_many_duplicates = staging.has_many_copies("exposures_household")
    hot_keys = staging.hot_keys("exposures_household", "claim_id")

    def with_claim_ref(df: DataFrame, *_: str) -> DataFrame:
        return spread_join(df, claim_refs, "claim_id", hot=hot_keys, distinct=distinct)

    if distinct:
        return motor.unionByName(
            with_claim_ref(distinct_if(has_many_duplicates, household))
        ).distinct()
    return motor.unionByName(
        join_with_collapsed_duplicates(has_many_duplicates, household, with_claim_ref)
    )
