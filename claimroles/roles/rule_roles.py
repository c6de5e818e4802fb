"""Derive roles from the rule table and link them according to a linking policy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from claimroles.functions.codes import is_yes
from claimroles.operators.groups import union_by_name
from claimroles.roles.contacts import (
    CONTACT_KEY,
    hot_cases,
    hot_claims,
    filter_by_product,
    build_parties_by_risk,
    with_own_case,
)
from claimroles.roles.linking import (
    LinkTargets,
    build_case_targets,
    build_claim_targets,
    build_grant,
    explode_grants,
    link_roles,
)
from claimroles.roles.policies import LinkingStrategy
from claimroles.roles.rules import with_matching_rules
from claimroles.sources.staging import Staging


def build_rule_grants(rules: DataFrame, *strategies: LinkingStrategy) -> DataFrame:
    """Return the rule table with each rule encoded in a ``grant`` column.

    Hints and flags are evaluated here, once per rule, rather than once per contact.
    """
    exposure_fields, incident_fields = [], []
    for strategy in strategies:
        matches_product = col("product") == strategy.product.name
        exposure_field, incident_field = strategy.route(strategy.product)
        exposure_fields.append(when(matches_product, exposure_field))
        incident_fields.append(when(matches_product, incident_field))
    grant = build_grant(
        col("role"),
        links_policy=is_yes("link_policy"),
        exposure=when(is_yes("link_exposure"), coalesce(*exposure_fields)),
        incident=when(is_yes("link_incident"), coalesce(*incident_fields)),
    )
    return filter_by_product(rules).withColumn("grant", grant)


def build_rule_link_targets(
    staging: Staging, *strategies: LinkingStrategy
) -> LinkTargets:
    """Build case-level link targets, plus claim-level ones for strategies with a claim fallback."""
    case_targets, claim_targets = [], []
    for strategy in strategies:
        product = lit(strategy.product.name)
        case_targets.append(
            build_case_targets(strategy.by_case(staging).withColumn("product", product))
        )
        if strategy.by_claim is not None:
            claim_links = strategy.by_claim(staging).withColumn("product", product)
            claim_targets.append(build_claim_targets(claim_links))
    if not claim_targets:
        return LinkTargets(union_by_name(case_targets), hot_cases=hot_cases(staging))
    return LinkTargets(
        union_by_name(case_targets),
        union_by_name(claim_targets),
        hot_cases(staging),
        hot_claims(staging),
    )


def linked_rule_roles(staging: Staging, linking: LinkingStrategy) -> DataFrame:
    """Return one product's rule-derived roles, including duplicates and contacts without a role."""
    rules = build_rule_grants(staging.role_rules, linking)
    link_targets = build_rule_link_targets(staging, linking)

    def build_linked_roles(parties: DataFrame, *passthrough_cols: str) -> DataFrame:
        parties = with_matching_rules(
            with_own_case(parties.drop(*CONTACT_KEY), staging), rules, "grant"
        )
        return link_roles(
            explode_grants(parties, col("matches")), link_targets, *passthrough_cols
        )

    return build_parties_by_risk(staging, build_linked_roles, linking.product)
