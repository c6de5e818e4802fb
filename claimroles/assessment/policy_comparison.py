"""Compare the role assignments produced by different linking policies."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from claimroles.domain import HOUSEHOLD, MOTOR, Product
from claimroles.operators.groups import union_by_name
from claimroles.roles.assembly import (
    ASSIGNMENT_COLUMNS,
    ASSIGNMENT_KEY,
    LOAD_TABLES,
    RoleLookups,
    place,
    build_role_lookups,
    build_party_roles,
)
from claimroles.roles.contacts import hot_claims, filter_by_product
from claimroles.roles.linking import assign_slot, combine_link_slots
from claimroles.roles.mandatory import build_claimant_targets
from claimroles.roles.policies import LEGACY_POLICIES, OWN_CASE, POLICIES, LinkingPolicy
from claimroles.roles.rule_roles import build_rule_link_targets, build_rule_grants
from claimroles.sources.staging import Staging

_POLICY_BITS = {
    policy: 1 << position for position, policy in enumerate(POLICIES.values())
}
_ALL_POLICIES_MASK = sum(_POLICY_BITS.values())
_POLICY_MASK_COLUMNS = ("granted_by", "offered_by")


def compare_policies(staging: Staging) -> DataFrame:
    """Count assignments that match or differ from the own-case load, per legacy policy and role."""

    def build_comparison(policy: LinkingPolicy) -> Column:
        in_own_case, in_policy = (
            col("policies").bitwiseAND(_POLICY_BITS[p]) > 0 for p in (OWN_CASE, policy)
        )
        return struct(
            lit(policy.name).alias("linking_policy"),
            "role",
            count_if(in_own_case & in_policy).alias("in_both"),
            count_if(in_own_case & ~in_policy).alias("only_own_case"),
            count_if(~in_own_case & in_policy).alias("only_policy"),
        )

    return (
        _build_policy_assignments(staging)
        .groupBy("role")
        .agg(array(*map(build_comparison, LEGACY_POLICIES)).alias("comparisons"))
        .select(inline("comparisons"))
        .where(greatest("in_both", "only_own_case", "only_policy") > 0)
    )


def _build_policy_assignments(staging: Staging) -> DataFrame:
    """Return every assignment, with a ``policies`` bitmask of the policies that produce it.

    The lookups of all policies are combined, so the contacts go through each join only once.
    """
    staging.open(*LOAD_TABLES)
    lookups = _build_combined_lookups(staging)
    roles = build_party_roles(
        place(staging.contacts, lookups), lookups, *_POLICY_MASK_COLUMNS
    )
    rule_mask, target_mask = (
        coalesce(column, lit(_ALL_POLICIES_MASK)) for column in _POLICY_MASK_COLUMNS
    )
    roles = roles.withColumn("policies", rule_mask.bitwiseAND(target_mask))
    assignments = roles.selectExpr(*ASSIGNMENT_KEY, "policies").groupBy(
        *ASSIGNMENT_COLUMNS
    )
    return assignments.agg(bit_or("policies").alias("policies"))


def _build_combined_lookups(staging: Staging) -> RoleLookups:
    """Combine the lookups of all policies.

    Rules carry their policy bitmask in ``granted_by``, and claimant targets in ``offered_by``.
    """
    own_case_lookups = build_role_lookups(staging, OWN_CASE)
    rules, case_targets, claim_targets = [], [], []
    for product in ("motor", "household"):
        for slot, (policy, mask) in enumerate(_group_policies_by_setting(product)):
            linking = getattr(policy, product)
            grants = filter_by_product(
                build_rule_grants(staging.role_rules, linking), linking.product
            )
            rules.append(
                grants.withColumn("grant", assign_slot(col("grant"), slot, mask))
            )
            link_targets = build_rule_link_targets(staging, linking)
            case_targets.append((slot, link_targets.anchored))
            if link_targets.fallback is not None:
                claim_targets.append((slot, link_targets.fallback))

    def build_masked_targets(
        policy: LinkingPolicy, product: Product, mask: int
    ) -> DataFrame:
        claimant_targets = build_claimant_targets(staging, policy).anchored.where(
            col("product") == product.name
        )
        return claimant_targets.withColumn("offered_by", lit(mask))

    anchored = [
        combine_link_slots(case_targets, "anchor", "offer"),
        build_masked_targets(OWN_CASE, MOTOR, _ALL_POLICIES_MASK),
    ]
    for policy, mask in _group_policies_by_setting("tells_household_cases_apart"):
        anchored.append(build_masked_targets(policy, HOUSEHOLD, mask))
    combined_targets = replace(
        own_case_lookups.offers,
        anchored=union_by_name(anchored),
        fallback=combine_link_slots(claim_targets, "claim_id", "fallback"),
        hot_claims=hot_claims(staging),
    )
    return replace(
        own_case_lookups, rules=union_by_name(rules), offers=combined_targets
    )


def _group_policies_by_setting(setting: str) -> list[tuple[LinkingPolicy, int]]:
    """Group policies by a setting, returning one representative policy and a bitmask per group."""
    groups = defaultdict(list)
    for policy in _POLICY_BITS:
        groups[getattr(policy, setting)].append(policy)
    return [(group[0], sum(map(_POLICY_BITS.get, group))) for group in groups.values()]
