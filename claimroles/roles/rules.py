"""Match contacts to the role rules that apply to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, inline_outer, struct

from claimroles.functions.codes import normalize_code, is_yes
from claimroles.operators.lookups import lookup_with_defaults, build_pushdown_filter
from claimroles.roles.contacts import (
    CONTACT_KEY,
    TYPE_CODES,
    filter_by_product,
    build_parties_by_risk,
    with_own_case,
)
from claimroles.sources.staging import Staging

RULE_KEY = ("product", *TYPE_CODES)


def with_matching_rules(
    contacts: DataFrame, rules: DataFrame, value_col: str, distinct: bool = False
) -> DataFrame:
    """Add ``matches``: the ``value_col`` of each rule matching a contact row, or null if none do.

    Rules for the row's ``coverable_type`` override the default rules, even when their role is
    null: that is how the rule table expresses "no role for this risk type".
    """
    return lookup_with_defaults(
        contacts, rules, RULE_KEY, "coverable_type", value_col, distinct
    )


def may_match_rules(rules: DataFrame) -> Column:
    """Return a predicate for contact rows whose product and type codes may match these rules."""
    type_codes = (col(name).cast("string") for name in TYPE_CODES)
    return build_pushdown_filter(
        concat_ws(":", normalize_code("product"), *type_codes), rules
    )


def get_linking_rules(staging: Staging) -> DataFrame:
    """Return the rules that link their role to an exposure or an incident."""
    return staging.role_rules.where(is_yes("link_exposure") | is_yes("link_incident"))


def build_rule_matches(staging: Staging) -> DataFrame:
    """Left join each resolved contact to its matching rules, keeping the raw flags and hint."""
    rule_struct = struct(
        "role", "link_policy", "link_exposure", "link_incident", "exposure_hint"
    )
    rules = filter_by_product(staging.role_rules).withColumn("rule", rule_struct)

    def add_own_case(parties: DataFrame, *_: str) -> DataFrame:
        return with_own_case(parties.drop(*CONTACT_KEY), staging)

    return with_matching_rules(
        build_parties_by_risk(staging, add_own_case), rules, "rule"
    ).select(
        "product",
        "claim_id",
        "claim_contact_id",
        "header_id",
        "claim_ref",
        "case_id",
        *TYPE_CODES,
        "coverable_type",
        inline_outer("matches"),
    )
