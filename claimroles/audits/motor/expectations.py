"""Helpers to find the motor contacts that are expected to have a role under the role rules.

Unlike the load, the audits ignore a rule's coverable type: they consider every role that a
contact's type could require under any risk type.
"""

from pyspark.sql import Column, DataFrame

from claimroles.domain import MOTOR
from claimroles.operators.joins import (
    semi_join,
    lookup_join,
    spread_join,
    prefilter_for_join,
)
from claimroles.operators.skew import deduplicate_if_skewed
from claimroles.roles.contacts import (
    CONTACT_KEY,
    TYPE_CODES,
    find_hot_root_cases,
    filter_by_product,
)
from claimroles.sources.staging import Staging


def filter_motor_rules(staging: Staging, condition: Column) -> DataFrame:
    """Return the motor role rules that match ``condition``."""
    return filter_by_product(staging.role_rules, MOTOR).where(condition)


def join_contacts_to_rules(staging: Staging, rules: DataFrame) -> DataFrame:
    """Join motor contacts to ``rules`` on both type codes, returning one row per matching pair."""
    contacts = filter_by_product(staging.contacts, MOTOR).select(
        "contact_id", "header_id", "root_case_id", *TYPE_CODES
    )
    return lookup_join(contacts, rules, TYPE_CODES)


def join_reduced_contacts_to_rules(staging: Staging, rules: DataFrame) -> DataFrame:
    """Run ``join_contacts_to_rules``, dropping null contact keys and deduplicating if skewed.

    Only suitable for reports that ignore duplicate rows.
    """
    contacts = join_contacts_to_rules(staging, rules.distinct()).dropna(
        subset=CONTACT_KEY
    )
    return deduplicate_if_skewed(contacts, CONTACT_KEY)


def join_motor_claims(contacts: DataFrame, staging: Staging) -> DataFrame:
    """Return the contacts attached to a motor claim, adding the claim's ID and reference."""
    claims = filter_by_product(staging.claims, MOTOR).select(
        "root_case_id", "claim_id", "claim_ref"
    )
    joined = spread_join(
        contacts, claims.distinct(), "root_case_id", hot=find_hot_root_cases(staging)
    )
    join_keys = ["contact_id", "claim_id"]
    return semi_join(
        *prefilter_for_join(joined, staging.claim_contacts, join_keys), join_keys
    )
