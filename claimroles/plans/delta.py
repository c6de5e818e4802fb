"""Incrementally update a target with the contacts and exposures created since it was loaded.

A role depends only on its claim contact's own contact rows, cases and claim. The merge therefore
finds the claim contacts affected by new rows, recomputes their roles, and writes only the rows
that differ from the target. Each step materialises its keys, so that as long as the key set is
small, the next step only filters a table during the scan and no large table is shuffled.

Only inserted rows can be detected by their creation date. Run a full load after any other change
to the extract, such as a corrected rule.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from claimroles.functions.classify import has_claim_scope
from claimroles.operators.changes import diff_rows
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import semi_join_stored, salted_join
from claimroles.operators.sizing import row_count
from claimroles.operators.skew import distinct_if_large
from claimroles.roles.assembly import (
    LOAD_TABLES,
    build_candidate_roles,
    build_assignment_key,
    build_role_lookups,
    build_stored_roles,
    target_rows,
)
from claimroles.roles.contacts import CONTACT_KEY
from claimroles.roles.increments import (
    should_narrow_lookups,
    find_claim_contacts,
    narrow_staging,
    prefilter_staging,
)
from claimroles.roles.policies import OWN_CASE, LinkingPolicy
from claimroles.roles.target import open_target
from claimroles.session import freeing_shuffles
from claimroles.sources.keyed import DELETED
from claimroles.sources.schemas import CONTACT_ROLES
from claimroles.sources.scratch import Scratch, keep
from claimroles.sources.staging import Staging, created_since

log = logging.getLogger(__name__)


def load_as_of(
    staging: Staging, target: str, cut_off: datetime, policy: LinkingPolicy = OWN_CASE
) -> None:
    """Overwrite the target with the roles as of ``cut_off``, as a baseline for ``merge_delta``.

    Neither function checks for duplicate keys. If a case has several exposures, the lowest is used.
    """
    table = open_target(staging.spark, target, policy)
    snapshot = staging.as_of(cut_off)
    snapshot.open(*LOAD_TABLES)
    lookups = build_role_lookups(snapshot, policy)
    roles_df = build_candidate_roles(snapshot.contacts, lookups)
    # A claim contact can fan out into very many roles through its losses, contact rows or claims.
    has_many_duplicates = any(
        map(snapshot.has_many_copies, ("contacts", "claim_contacts"))
    )
    with freeing_shuffles(staging.spark):
        if has_many_duplicates or lookups.offers.hot_losses is not None:
            table.replace(target_rows(roles_df), for_merges=True)
        else:
            table.fill_evenly(roles_df)


def merge_delta(
    staging: Staging, target: str, since: datetime, policy: LinkingPolicy = OWN_CASE
) -> DataFrame:
    """Update a target loaded as of ``since`` to match a full load, and return the changes.

    ``target`` is a folder or ``catalog:<table>``. Each returned row has ``change`` (insert, update
    or delete) and the new role, or the old one for a delete. The merge is atomic and idempotent:
    an interrupted run leaves the target unchanged, and a repeated run is a no-op.
    """
    staging.open(*LOAD_TABLES)
    table = open_target(staging.spark, target, policy)
    table.check_mergeable()

    with Scratch(staging.spark) as scratch:
        affected_df = _find_affected_claim_contacts(staging, since, scratch)
        recomputed_roles_df = build_stored_roles(
            _build_delta_extract(affected_df, staging, scratch), policy
        )
        existing_roles_df = semi_join_stored(
            table.roles_near(affected_df), affected_df, "claim_contact_id"
        )
        diff_df = keep(
            diff_rows(existing_roles_df, recomputed_roles_df, build_assignment_key())
        )

    changes_df = diff_df.withColumn("row", coalesce("new", "old"))
    if n_changes := row_count(diff_df):
        table.merge(changes_df.select("row.*", isnull("new").alias(DELETED)))
    log.info("merged %d changes into %s", n_changes, target)
    return _filter_published_changes(changes_df)


def _find_affected_claim_contacts(
    staging: Staging, since: datetime, scratch: Scratch
) -> DataFrame:
    """Return all distinct rows of claim contacts that new contacts or exposures may affect."""
    is_new = created_since(since)
    claim_contacts = staging.claim_contacts
    new_exposures_df = staging.all_exposures("*").where(is_new)
    # Only first-party exposures affect roles outside their own case, so a block claim is not
    # recomputed each time it gains a third-party case.
    affected_claim_id = when(has_claim_scope(new_exposures_df), col("claim_id")).alias(
        "claim_id"
    )
    changed_keys_df = scratch.keep(
        distinct_if_large(new_exposures_df.select("case_id", affected_claim_id))
    )

    header_ids_df = scratch.keep(
        semi_join_stored(staging.headers, changed_keys_df, "case_id").select(
            "header_id"
        )
    )
    contacts_df = staging.contacts.select(*CONTACT_KEY, "header_id", "created_at")
    contacts_df = union_by_name(
        [
            contacts_df.where(is_new),
            semi_join_stored(contacts_df, header_ids_df, "header_id"),
        ]
    )
    contacts_df = scratch.keep(distinct_if_large(contacts_df.select(*CONTACT_KEY)))

    claims_df = semi_join_stored(staging.claims, contacts_df, "root_case_id")
    affected_by_contact_df = find_claim_contacts(
        contacts_df, claims_df, claim_contacts, scratch
    )
    affected_df = union_by_name(
        [
            affected_by_contact_df,
            semi_join_stored(claim_contacts, changed_keys_df, "claim_id"),
        ]
    )
    affected_df = scratch.keep(affected_df.select("claim_contact_id"))
    return scratch.keep(
        semi_join_stored(claim_contacts, affected_df, "claim_contact_id").distinct()
    )


def _build_delta_extract(
    claim_contacts: DataFrame, staging: Staging, scratch: Scratch
) -> Staging:
    """Restrict the extract to the given claim contacts and their contact rows, both old and new."""
    claims_df = staging.claims.select("claim_id", "root_case_id")
    root_cases_df = semi_join_stored(claims_df, claim_contacts, "claim_id").distinct()
    contact_keys_df = scratch.keep(
        salted_join(claim_contacts, root_cases_df, "claim_id").select(*CONTACT_KEY)
    )
    contacts_df = staging.contacts.drop("link_id", "created_at")
    contacts_df = scratch.keep(
        distinct_if_large(semi_join_stored(contacts_df, contact_keys_df, CONTACT_KEY))
    )
    if should_narrow_lookups(contacts_df, staging.claim_contacts):
        staging = narrow_staging(staging, contacts_df, claim_contacts, scratch)
    else:
        staging = prefilter_staging(staging, contacts_df, claim_contacts)
    return staging.replace(contacts=contacts_df, claim_contacts=claim_contacts)


def _filter_published_changes(changes_df: DataFrame) -> DataFrame:
    """Return the changes to the target's published columns, excluding metadata-only changes."""
    old, new = (
        struct(*(f"{side}.{c}" for c in CONTACT_ROLES.names)) for side in ("old", "new")
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return changes_df.where(old != new).select(
        change_type.alias("change"),
        *(f"row.{column}" for column in CONTACT_ROLES.names),
    )
