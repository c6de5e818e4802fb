"""Prune a staging extract to the data needed by a report that reads only some of the roles.

Roles are deduplicated only against others with the same name and links. A pruned extract therefore
produces the same row for a role as the full extract, provided it retains every contact that could
be assigned that role.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from claimroles.domain import CLAIMANT, FIRST_PARTY_LOSS, HOUSEHOLD, MOTOR
from claimroles.functions.codes import normalize_code, is_code
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import semi_join_stored, bloom_prefilter
from claimroles.operators.lookups import build_pushdown_filter
from claimroles.operators.sieves import Sieve
from claimroles.operators.skew import is_large
from claimroles.roles.assembly import LOAD_TABLES
from claimroles.roles.contacts import filter_by_product
from claimroles.roles.increments import prefilter_staging
from claimroles.roles.mandatory import may_have_mandatory_grants
from claimroles.roles.rules import may_match_rules, get_linking_rules
from claimroles.sources.scratch import keep
from claimroles.sources.staging import Staging


def is_linkable(staging: Staging) -> Column:
    """Return a predicate for ``role`` values that may be linked to an exposure or incident."""
    return is_code("role", CLAIMANT) | build_pushdown_filter(
        normalize_code("role"), get_linking_rules(staging)
    )


def prune_staging_for_roles(staging: Staging, role_filter: Column) -> Staging:
    """Prune the extract, preserving the roles that satisfy a predicate on ``role`` alone."""
    contact_filter = (
        may_match_rules(staging.role_rules.where(role_filter))
        | may_have_mandatory_grants()
    )
    return staging.replace(contacts=staging.contacts.where(contact_filter))


def prune_staging_for_links(staging: Staging, links: DataFrame) -> Staging:
    """Prune the extract, preserving own-case roles on the exposures and incidents in ``links``.

    A role's links come from an exposure row of its own case, or from a first-party exposure row of
    its claim. Contacts that join to no such row are dropped; all lookup rows needed by the
    remaining contacts are retained.
    """
    staging.open(*LOAD_TABLES)
    if not is_large(staging.contacts) or _has_empty_ids(staging):
        return staging
    id_cols = ("exposure_id", "incident_id")
    owner_cols = ("case_id", "claim_id", "loss_party")
    candidate_exposures = bloom_prefilter(
        staging.all_exposures(*id_cols, *owner_cols), links, *id_cols
    )
    exposures = keep(
        candidate_exposures.select(*owner_cols, expr("incident_id = '' AS emptied"))
    )
    first_party_exposures = exposures.where(is_code("loss_party", FIRST_PARTY_LOSS))
    key_dfs = [
        semi_join_stored(staging.headers, exposures, "case_id").select("header_id"),
        semi_join_stored(staging.claims, first_party_exposures, "claim_id").select(
            "root_case_id"
        ),
    ]
    if not (empty_incident_exposures := exposures.where("emptied")).isEmpty():
        # A role with an empty incident ID is deduplicated against the same role with a null one,
        # which can come from any case.
        key_dfs.append(_find_competing_root_cases(staging, empty_incident_exposures))
    filter_keys = keep(union_by_name(key_dfs))

    contacts = bloom_prefilter(staging.contacts, filter_keys, *filter_keys.columns)
    claims = keep(semi_join_stored(staging.claims, contacts, "root_case_id"))
    claim_contacts = bloom_prefilter(staging.claim_contacts, claims, "claim_id")
    return prefilter_staging(staging, contacts, claims).replace(
        contacts=contacts,
        claim_contacts=bloom_prefilter(claim_contacts, contacts, "contact_id"),
        selected_risks=bloom_prefilter(staging.selected_risks, claims, "root_case_id"),
    )


def prune_staging_for_decoding(staging: Staging) -> Staging:
    """Prune the extract, preserving own-case roles except for ``claim_ref``, which is not decoded.

    ``claim_ref`` is carried through every shuffle of the load, but affects other columns only as a
    tie-breaker within one header: between the two products, or between an empty and a null link.
    It is therefore set to null on nearly all contacts whose header can have neither kind of tie.
    """
    staging.open(*LOAD_TABLES)
    contacts = staging.contacts
    if not is_large(contacts) or _has_empty_ids(staging):
        return staging
    motor_contacts, household_contacts = (
        filter_by_product(contacts, product) for product in (MOTOR, HOUSEHOLD)
    )
    empty_incident_exposures = staging.all_exposures("case_id", "incident_id").where(
        "incident_id = ''"
    )
    tie_candidates = (
        bloom_prefilter(motor_contacts, household_contacts, "header_id"),
        bloom_prefilter(staging.headers, empty_incident_exposures, "case_id"),
    )
    tie_header_ids = union_by_name(
        df.select("header_id") for df in tie_candidates
    ).dropna()
    if (bloom_filter := Sieve.of(tie_header_ids)) is None:
        return staging
    flagged_contacts = bloom_filter.flag(contacts, "contested", "header_id")
    pruned_contacts = flagged_contacts.withColumn(
        "claim_ref", when(col("contested"), col("claim_ref"))
    )
    return staging.replace(contacts=pruned_contacts.drop("contested"))


def _has_empty_ids(staging: Staging) -> bool:
    """Check whether any claim or exposure has an empty ID, which can affect roles on any case."""
    exposures = staging.all_exposures("exposure_id").where("exposure_id = ''")
    return not union_by_name(
        [exposures, staging.claims.where("claim_id = ''")]
    ).isEmpty()


def _find_competing_root_cases(staging: Staging, cases: DataFrame) -> DataFrame:
    """Return root cases covering all contacts that share a claim contact with one on ``cases``."""
    headers = semi_join_stored(staging.headers, cases, "case_id")
    contacts = semi_join_stored(staging.contacts, headers, "header_id")
    claims = semi_join_stored(staging.claims, contacts, "root_case_id")
    claim_contacts = semi_join_stored(staging.claim_contacts, claims, "claim_id")
    shared_claim_contacts = semi_join_stored(
        staging.claim_contacts, claim_contacts, "claim_contact_id"
    )
    return semi_join_stored(staging.claims, shared_claim_contacts, "claim_id").select(
        "root_case_id"
    )
