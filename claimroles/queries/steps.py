"""Intermediate results of the load, for debugging how a role was derived."""

from pyspark.sql import DataFrame, SparkSession

from claimroles.roles import assembly, contacts, mandatory, picks, policies
from claimroles.roles.rule_roles import linked_rule_roles
from claimroles.roles.rules import build_rule_matches
from claimroles.sources.staging import read_staging


def contact_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contact with its claim, claim contact, insured risks, own case and type labels."""
    return contacts.contact_base(read_staging(spark, folder))


def match_role_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Join each contact to its matching rules; risk-specific rules override the defaults."""
    return build_rule_matches(read_staging(spark, folder))


def pick_motor_case_links(spark: SparkSession, folder: str) -> DataFrame:
    """Select the exposures and incidents that roles on each motor case link to."""
    return picks.build_motor_case_links(read_staging(spark, folder).exposures_motor)


def pick_hh_tp_links(spark: SparkSession, folder: str) -> DataFrame:
    """Select the exposures and incidents that roles on each household third-party case link to."""
    return picks.household_third_party_links(read_staging(spark, folder))


def pick_motor_incident_independent(spark: SparkSession, folder: str) -> DataFrame:
    """Select the earlier policies' motor case links, choosing incident and exposure independently."""
    return picks.build_motor_independent_links(
        read_staging(spark, folder).exposures_motor
    )


def pick_motor_first_party_by_claim(spark: SparkSession, folder: str) -> DataFrame:
    """Select the earlier policies' own-damage and own-injury exposure for each motor claim."""
    return picks.build_motor_claim_links(read_staging(spark, folder).exposures_motor)


def pick_hh_by_case(spark: SparkSession, folder: str) -> DataFrame:
    """Select the earlier policies' links for each household case, from exposures of any kind."""
    return picks.household_case_links(read_staging(spark, folder))


def pick_hh_by_claim(spark: SparkSession, folder: str) -> DataFrame:
    """Select the earlier policies' first-party fallback links for each household claim."""
    return picks.build_household_claim_links(
        read_staging(spark, folder).exposures_household
    )


def link_roles_motor(spark: SparkSession, folder: str) -> DataFrame:
    """Link rule-derived motor roles within their own case, according to the rule's hint."""
    return linked_rule_roles(read_staging(spark, folder), policies.OWN_CASE.motor)


def link_roles_household(spark: SparkSession, folder: str) -> DataFrame:
    """Link rule-derived household roles within their own third-party case."""
    return linked_rule_roles(read_staging(spark, folder), policies.OWN_CASE.household)


def link_motor_role_first(spark: SparkSession, folder: str) -> DataFrame:
    """Link rule-derived motor roles using the earlier policies, which prioritise role over hint."""
    return linked_rule_roles(read_staging(spark, folder), policies.MOTOR_ROLE_FIRST)


def link_hh_claim_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Link rule-derived household roles using the ``claim_fallback`` policy."""
    return linked_rule_roles(
        read_staging(spark, folder), policies.CLAIM_FALLBACK.household
    )


def link_hh_vehicle_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Link rule-derived household roles using the ``vehicle_fallback`` policy."""
    return linked_rule_roles(
        read_staging(spark, folder), policies.VEHICLE_FALLBACK.household
    )


def link_hh_no_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Link rule-derived household roles using the ``no_fallback`` policy."""
    return linked_rule_roles(
        read_staging(spark, folder), policies.NO_FALLBACK.household
    )


def mandatory_policyholder_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the insured and reporter roles for every policyholder."""
    return mandatory.build_policyholder_roles(read_staging(spark, folder))


def claimant_first_party(spark: SparkSession, folder: str) -> DataFrame:
    """Build a claimant role for each policyholder on each first-party exposure of the claim."""
    return mandatory.build_first_party_claimants(read_staging(spark, folder))


def claimant_third_party(spark: SparkSession, folder: str) -> DataFrame:
    """Build a claimant role for each third party on each third-party exposure of its own case."""
    return mandatory.third_party_claimants(read_staging(spark, folder))


def claimant_third_party_any_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Build the earlier policies' third-party claimants, including on colliding household cases."""
    return mandatory.third_party_claimants(
        read_staging(spark, folder), policies.NO_FALLBACK
    )


def combine_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return all distinct candidate rows, to inspect the duplicates competing for a target row."""
    return _load_all_roles(spark, folder).distinct()


def dedup_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the candidate roles, keeping the header and product used to generate role IDs."""
    return assembly.deduplicate(_load_all_roles(spark, folder))


def _load_all_roles(spark: SparkSession, folder: str) -> DataFrame:
    staging = read_staging(spark, folder)
    staging.open(*assembly.LOAD_TABLES)
    return assembly.build_candidate_roles(
        staging.contacts, assembly.build_role_lookups(staging, policies.OWN_CASE)
    )
