"""Build the target rows from the staging tables: derive roles, deduplicate and generate IDs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    expr,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from claimroles.functions.classify import is_policyholder
from claimroles.functions.codes import is_yes
from claimroles.functions.ids import build_role_id
from claimroles.operators.groups import first_row_per_key, union_by_name
from claimroles.operators.joins import fits_broadcast
from claimroles.roles.contacts import (
    attached_contacts,
    join_claims_with_risks,
    resolve_contacts,
    with_headers,
)
from claimroles.roles.linking import (
    LinkTargets,
    grant_and_link,
    explode_grants,
    get_usable_fallback,
    with_fallback,
)
from claimroles.roles.mandatory import (
    build_claimant_targets,
    get_grant_scopes,
    build_mandatory_grants,
    may_have_mandatory_grants,
)
from claimroles.roles.policies import OWN_CASE, LinkingPolicy
from claimroles.roles.rule_roles import build_rule_link_targets, build_rule_grants
from claimroles.roles.rules import (
    may_match_rules,
    get_linking_rules,
    with_matching_rules,
)
from claimroles.session import run_concurrently
from claimroles.sources.crowding import profile_key_skew
from claimroles.sources.schemas import CONTACT_ROLES, STORED_ROLES
from claimroles.sources.staging import Staging

LINK_COLUMNS = ("policy_id", "exposure_id", "incident_id")
ASSIGNMENT_COLUMNS = ("claim_contact_id", "role", *LINK_COLUMNS)
# Unique key of a target row: the same columns, with null and empty links treated as equal.
ASSIGNMENT_KEY = (
    "claim_contact_id",
    "role",
    *(f"ifnull({name}, '') AS {name}" for name in LINK_COLUMNS),
)
TIEBREAK_COLUMNS = ("header_id", "claim_ref", "product")

LOOKUP_TABLES = (
    "claims",
    "claim_contacts",
    "headers",
    "exposures_motor",
    "exposures_household",
    "incidents",
    "selected_risks",
    "risk_units",
    "role_rules",
)
LOAD_TABLES = ("contacts", *LOOKUP_TABLES)


@dataclass(frozen=True)
class RoleLookups:
    """The lookup tables that contacts are joined to, for one linking policy.

    Only ``claim_contacts`` may contain duplicates; its join removes them in the same shuffle.
    """

    claims: DataFrame
    claim_contacts: DataFrame
    headers: DataFrame
    rules: DataFrame
    offers: LinkTargets


def build_assignment_key() -> Column:
    """Return ``ASSIGNMENT_KEY`` as a single struct column."""
    return struct(*map(expr, ASSIGNMENT_KEY))


def build_contact_roles(
    staging: Staging, policy: LinkingPolicy = OWN_CASE
) -> DataFrame:
    """Lazily build the target table's rows, without checking for duplicate keys."""
    return build_stored_roles(staging, policy).select(*CONTACT_ROLES.names)


def build_stored_roles(staging: Staging, policy: LinkingPolicy) -> DataFrame:
    """Build the rows of ``build_contact_roles`` with each row's source header and product."""
    staging.open(*LOAD_TABLES)
    lookups = build_role_lookups(staging, policy)
    if fits_broadcast(staging.contacts):
        return target_rows(build_candidate_roles(staging.contacts, lookups))
    return target_rows(build_roles_with_join_pruning(staging, lookups))


def build_role_lookups(staging: Staging, policy: LinkingPolicy) -> RoleLookups:
    """Build the lookups, the part of the load that does not depend on the contacts.

    They are planned concurrently, since each may open tables and sample them for hot keys.
    """
    product_linkings = (policy.motor, policy.household)
    claims, rules, rule_targets, claimant_targets = run_concurrently(
        staging.spark,
        [
            lambda: join_claims_with_risks(staging, distinct=True),
            lambda: build_rule_grants(staging.role_rules, *product_linkings),
            lambda: build_rule_link_targets(staging, *product_linkings),
            lambda: build_claimant_targets(staging, policy),
        ],
    )
    keyed_targets = union_by_name([rule_targets.anchored, claimant_targets.anchored])
    return RoleLookups(
        claims=claims,
        claim_contacts=staging.claim_contacts,
        headers=staging.headers,
        rules=rules,
        offers=replace(
            rule_targets, anchored=keyed_targets, hot_losses=claimant_targets.hot_losses
        ),
    )


def build_candidate_roles(contacts: DataFrame, lookups: RoleLookups) -> DataFrame:
    """Build the rule-derived and mandatory roles for the given contacts, before deduplication."""
    return build_party_roles(place(contacts, lookups, for_roles=True), lookups)


def build_roles_with_join_pruning(staging: Staging, lookups: RoleLookups) -> DataFrame:
    """Build candidate roles for a large contacts table, skipping joins a contact does not need.

    Contacts that cannot link to an exposure or incident skip the header and link target joins,
    which saves two shuffles at the cost of a second scan of the contacts. The rest keep
    ``claim_id`` only if they can link to the policy or be a claimant on the claim's exposures.
    """
    contacts = staging.contacts
    hot_keys = profile_key_skew("contacts", staging.contacts)
    needs_targets = (
        may_match_rules(get_linking_rules(staging)) | may_have_mandatory_grants()
    )
    join_claims = partial(
        attached_contacts, claim_contacts=lookups.claim_contacts, hot=hot_keys
    )

    claims = with_fallback(lookups.claims, lookups.offers)
    prune_fallback = partial(_prune_unused_fallback, lookups=lookups, for_roles=True)
    parties = join_claims(contacts.where(needs_targets), claims, lighten=prune_fallback)
    needs_claim_id = (
        may_match_rules(staging.role_rules.where(is_yes("link_policy")))
        | is_policyholder()
    )
    parties = parties.withColumn("claim_id", when(needs_claim_id, col("claim_id")))
    header_cases = lookups.headers.select("header_id", "case_id")
    parties = with_headers(parties, header_cases, hot_keys["header_id"])

    unlinked_parties = join_claims(contacts.where(~needs_targets), lookups.claims)
    unlinked_parties = with_matching_rules(
        unlinked_parties, lookups.rules, "grant", distinct=True
    )
    unlinked_roles = explode_grants(unlinked_parties, col("matches")).where(
        isnotnull("role")
    )
    unlinked_roles = unlinked_roles.select(
        "claim_contact_id", "role", "policy_id", *TIEBREAK_COLUMNS
    )
    return union_by_name([build_party_roles(parties, lookups), unlinked_roles])


def place(
    contacts: DataFrame, lookups: RoleLookups, for_roles: bool = False
) -> DataFrame:
    """Join contacts to their claim, claim contact, risk types, own case and any fallback links.

    Fallback links are joined to the claims, which are far fewer than the roles, and then nulled
    for contacts that do not use them. That step also identifies contacts that get no role, so
    ``for_roles`` filters those out early.
    """
    prune_fallback = partial(
        _prune_unused_fallback, lookups=lookups, for_roles=for_roles
    )
    claims = with_fallback(lookups.claims, lookups.offers)
    return resolve_contacts(
        contacts, claims, lookups.claim_contacts, lookups.headers, prune_fallback
    )


def build_party_roles(
    parties: DataFrame, lookups: RoleLookups, *passthrough_columns: str
) -> DataFrame:
    """Derive and link the roles of resolved contacts, also keeping ``passthrough_columns``."""

    def with_grants(df: DataFrame) -> DataFrame:
        grants = concat(coalesce("matches", array()), build_mandatory_grants())
        matched = with_matching_rules(df, lookups.rules, "grant", distinct=True)
        return matched.withColumn("grants", grants)

    roles = grant_and_link(
        parties, get_grant_scopes(), with_grants, lookups.offers, *passthrough_columns
    )
    return roles.select(*ASSIGNMENT_COLUMNS, *TIEBREAK_COLUMNS, *passthrough_columns)


def deduplicate(roles: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one row per assignment, ordering by ``TIEBREAK_COLUMNS``, then empty before null links.

    The ordering is total, so deduplicating subsets and then their union gives the same result.
    ``within`` names columns that are determined by the assignment key; roles already partitioned
    by them are not shuffled again.
    """
    # A single bitmask sorts the same as one null flag per link, and keeps the rows narrower.
    null_bits = {
        name: 1 << position for position, name in enumerate(reversed(LINK_COLUMNS))
    }
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {bit}, 0)" for name, bit in null_bits.items()
    )
    normalized = roles.selectExpr(
        *within, *ASSIGNMENT_KEY, *TIEBREAK_COLUMNS, f"{null_mask_sql} AS nulls"
    )
    # Groups are sorted by key, and rows with the same role are similar and compress well.
    group_keys = (*within, "role", "claim_contact_id", *LINK_COLUMNS)
    deduplicated = first_row_per_key(
        normalized, group_keys, [*TIEBREAK_COLUMNS, "nulls"]
    )
    link_exprs = (
        f"if((nulls & {null_bits[name]}) > 0, NULL, {name}) AS {name}"
        for name in LINK_COLUMNS
    )
    return deduplicated.selectExpr(
        "claim_contact_id", "role", *link_exprs, *TIEBREAK_COLUMNS
    )


def target_rows(roles: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate roles, add ``role_id`` and ``active``, and select the stored columns."""
    deduplicated = deduplicate(roles, within)
    roles_with_ids = deduplicated.withColumns(
        {"role_id": build_role_id(), "active": lit(1)}
    )
    return roles_with_ids.select(*STORED_ROLES.names)


def _prune_unused_fallback(
    on_claim: DataFrame, lookups: RoleLookups, for_roles: bool
) -> DataFrame:
    if lookups.offers.fallback is None:
        return on_claim
    matched = with_matching_rules(on_claim, lookups.rules, "grant", distinct=True)
    if for_roles:
        has_rule_role = exists("matches", lambda grant: grant["role"].isNotNull())
        matched = matched.where(has_rule_role | (size(build_mandatory_grants()) > 0))
    return matched.withColumn("fallback", get_usable_fallback("matches")).drop(
        "matches"
    )
