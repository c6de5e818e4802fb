"""Lookups for incrementally loading small batches of contacts against large staging tables."""

from dataclasses import replace

from pyspark.sql import DataFrame

from claimroles.domain import Product
from claimroles.functions.classify import has_claim_scope
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import (
    bloom_prefilter_all,
    semi_join_stored,
    bloom_prefilter,
    salted_join,
)
from claimroles.operators.sizing import bucket_columns, max_input_bytes
from claimroles.operators.skew import distinct_if_large, is_large, deduplicate_if_skewed
from claimroles.roles.assembly import LOAD_TABLES, RoleLookups
from claimroles.roles.contacts import CONTACT_KEY, select_product_claims
from claimroles.roles.linking import filter_link_targets
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import Staging

SMALL_SHARE = 0.05


def materialize_lookups(lookups: RoleLookups, scratch: Scratch) -> RoleLookups:
    """Materialize the derived lookups once, for reuse across batches of contacts."""
    targets = lookups.offers
    claims, claim_contacts, keyed_targets = scratch.keep_all(
        lookups.claims, lookups.claim_contacts, targets.anchored
    )
    fallback = None if targets.fallback is None else scratch.keep(targets.fallback)
    targets = replace(targets, anchored=keyed_targets, fallback=fallback)
    return replace(
        lookups, claims=claims, claim_contacts=claim_contacts, offers=targets
    )


def should_narrow_lookups(contacts: DataFrame, claim_contacts: DataFrame) -> bool:
    """Return whether the batch of contacts is small enough to justify narrowing the lookups."""
    return max_input_bytes(contacts) <= SMALL_SHARE * max_input_bytes(claim_contacts)


def prune_lookups(
    contacts: DataFrame, lookups: RoleLookups, scratch: Scratch
) -> RoleLookups:
    """Apply ``narrow_lookups`` for a small batch of contacts, otherwise ``prefilter_lookups``."""
    if should_narrow_lookups(contacts, lookups.claim_contacts):
        return narrow_lookups(contacts, lookups, scratch)
    return prefilter_lookups(contacts, lookups)


def prefilter_lookups(contacts: DataFrame, lookups: RoleLookups) -> RoleLookups:
    """Use Bloom filters to drop most headers and claim contacts these contacts do not reference.

    Otherwise every batch would shuffle both tables in full. Bucketed tables are left unfiltered
    because they are not shuffled anyway.
    """

    def prefilter(table: DataFrame, key: str) -> DataFrame:
        return table if bucket_columns(table) else bloom_prefilter(table, contacts, key)

    return replace(
        lookups,
        headers=prefilter(lookups.headers, "header_id"),
        claim_contacts=prefilter(lookups.claim_contacts, "contact_id"),
    )


def narrow_lookups(
    contacts: DataFrame, lookups: RoleLookups, scratch: Scratch
) -> RoleLookups:
    """Filter the result of ``materialize_lookups`` to the rows these contacts can join to.

    A left outer join cannot broadcast its left side, so even one contact would shuffle all headers
    and link targets. A semi join can broadcast the contacts' keys and only scan those tables.
    """
    claims, headers = scratch.keep_all(
        semi_join_stored(lookups.claims, contacts, "root_case_id"),
        semi_join_stored(lookups.headers, contacts, "header_id"),
    )
    return replace(
        lookups,
        claims=claims,
        claim_contacts=find_claim_contacts(
            contacts, claims, lookups.claim_contacts, scratch
        ),
        headers=headers,
        offers=filter_link_targets(lookups.offers, cases=headers, claims=claims),
    )


def find_claim_contacts(
    contacts: DataFrame, claims: DataFrame, claim_contacts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the claim contacts that link these contacts to their own claims.

    A panel supplier appears on very many claims, so ``contact_id`` alone would be a skewed join
    key. The composite key with ``claim_id`` is not.
    """
    claim_keys = claims.select("root_case_id", "claim_id").distinct()
    contact_keys = deduplicate_if_skewed(contacts.select(*CONTACT_KEY), CONTACT_KEY)
    key_pairs = salted_join(contact_keys, claim_keys, "root_case_id")
    return semi_join_stored(
        claim_contacts, scratch.keep(key_pairs), ["contact_id", "claim_id"]
    )


def filter_staging_by_product(staging: Staging, product: Product) -> Staging:
    """Drop most staging rows of the other product without changing the roles for ``product``.

    Roles of different products can have the same assignment key if they share a claim contact, so
    any claim contact on one of this product's claims is kept with all its claims and contacts.
    """
    staging.open(*LOAD_TABLES)
    if not is_large(staging.contacts):
        return staging
    product_claim_contacts = bloom_prefilter(
        staging.claim_contacts, select_product_claims(staging, product), "claim_id"
    )
    claim_contacts = bloom_prefilter(
        staging.claim_contacts, product_claim_contacts, "claim_contact_id"
    )
    claims = bloom_prefilter(staging.claims, claim_contacts, "claim_id")
    contacts = bloom_prefilter(staging.contacts, claims, "root_case_id")
    staging = prefilter_staging(staging, contacts, claims)
    return staging.replace(contacts=contacts, claim_contacts=claim_contacts)


def prefilter_staging(
    staging: Staging, contacts: DataFrame, claims: DataFrame
) -> Staging:
    """Use Bloom filters to drop most headers and exposures that these contacts cannot join to.

    Unlike ``narrow_staging``, this does not shuffle or materialize rows, so it is worthwhile even
    for a large share of the contacts. ``claims`` must include all claims of ``contacts``, and
    both must be cheap to rescan.
    """
    headers = bloom_prefilter(staging.headers, contacts, "header_id")
    parent_keys = union_by_name([headers.select("case_id"), claims.select("claim_id")])
    table_names = ("exposures_motor", "exposures_household")
    exposures = bloom_prefilter_all(
        list(map(staging.table, table_names)), parent_keys, *parent_keys.columns
    )
    return staging.replace(headers=headers, **dict(zip(table_names, exposures)))


def narrow_staging(
    staging: Staging, contacts: DataFrame, claim_contacts: DataFrame, scratch: Scratch
) -> Staging:
    """Filter staging to the rows that determine these contacts' roles on their claim contacts.

    ``contacts`` must be materialized. Each table is scanned and filtered first, so link IDs,
    exposures and risks are aggregated only for the relevant cases and claims.
    """
    headers, selected_risks = scratch.keep_all(
        semi_join_stored(staging.headers, contacts, "header_id"),
        semi_join_stored(staging.selected_risks, contacts, "root_case_id"),
    )

    def filter_exposures(exposures: DataFrame) -> DataFrame:
        """Keep exposures that match by case or claim. The load ignores duplicates if both match."""
        claim_scoped = exposures.where(has_claim_scope(exposures))
        claim_matches = semi_join_stored(claim_scoped, claim_contacts, "claim_id")
        return distinct_if_large(
            semi_join_stored(exposures, headers, "case_id").unionByName(claim_matches)
        )

    motor, household, risk_units = scratch.keep_all(
        filter_exposures(staging.exposures_motor),
        filter_exposures(staging.exposures_household),
        semi_join_stored(staging.risk_units, selected_risks, ["policy_key", "risk_id"]),
    )
    # A household exposure gets claim_ref from its own claim, which may differ from the contact's.
    claims, incidents = scratch.keep_all(
        semi_join_stored(
            staging.claims, union_by_name([claim_contacts, household]), "claim_id"
        ),
        semi_join_stored(staging.incidents, household, "incident_id"),
    )
    return staging.replace(
        claims=claims,
        headers=headers,
        exposures_motor=motor,
        exposures_household=household,
        incidents=incidents,
        selected_risks=selected_risks,
        risk_units=risk_units,
    )
