"""Trace loaded roles back to their product, legacy header, own case and claim.

Audits rely only on data visible to the target system, so they parse the role ID instead of
reusing intermediate results from the load.

The claim joins return *counted* rows (duplicates collapsed into one row with a count), so that a
heavily duplicated claim or claim contact cannot overload a task. Reports restore the duplicates
with ``expand_duplicates`` after their last join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from claimroles.domain import PRODUCTS, Product
from claimroles.functions.ids import (
    parse_role_id_header,
    build_role_id,
    parse_role_id_product,
)
from claimroles.operators.joins import (
    salted_join,
    spread_join,
    prepare_skew_join,
    prefilter_for_join,
)
from claimroles.operators.skew import HotKeys
from claimroles.roles.assembly import ASSIGNMENT_COLUMNS
from claimroles.roles.contacts import hot_claims, with_headers
from claimroles.sources.staging import Staging

CLAIM_KEYS = ("claim_ref", "root_case_id")
ROLE_DETAIL_COLUMNS = (
    "case_id",
    "role",
    "claim_contact_id",
    "header_id",
    "exposure_id",
    "incident_id",
)


def decode_roles(loaded_roles: DataFrame, *products: Product) -> DataFrame:
    """Parse ``product`` and ``header_id`` from each role ID and filter to the given products."""
    return loaded_roles.select(
        parse_role_id_product().alias("product"),
        "role_id",
        *ASSIGNMENT_COLUMNS,
        parse_role_id_header().alias("header_id"),
    ).where(col("product").isin([product.name for product in products or PRODUCTS]))


def trace_roles(
    loaded_roles: DataFrame, staging: Staging, *products: Product
) -> DataFrame:
    """Apply ``decode_roles``, then add ``header_known`` and the header's ``case_id``.

    Role IDs that can be derived from the other columns are nulled for the join and rebuilt after.
    """
    role_id = col("role_id")
    non_derivable_id = when(~role_id.eqNullSafe(build_role_id()), role_id)
    decoded_roles = decode_roles(loaded_roles, *products).withColumn(
        "role_id", non_derivable_id
    )
    traced_roles = _join_header_cases(decoded_roles, staging.headers)
    return traced_roles.withColumn("role_id", coalesce(role_id, build_role_id()))


def trace_role_subset(decoded_roles: DataFrame, staging: Staging) -> DataFrame:
    """Like ``trace_roles`` for a subset of ``decode_roles``, shuffling only matching headers."""
    return _join_header_cases(
        *prefilter_for_join(decoded_roles, staging.headers, "header_id")
    )


def add_claim_ids(df: DataFrame, staging: Staging, distinct: bool = False) -> DataFrame:
    """Join ``claim_id`` from ``claim_contacts``, returning counted rows unless ``distinct``."""
    claim_ids = staging.claim_contacts.select("claim_contact_id", "claim_id")
    df, claim_ids = prefilter_for_join(df, claim_ids, "claim_contact_id")
    claim_ids = (
        claim_ids.distinct()
        if distinct
        else staging.counted("claim_contacts", claim_ids)
    )
    return salted_join(df, claim_ids, "claim_contact_id")


def add_claim_keys(df: DataFrame, staging: Staging, hot: HotKeys | None) -> DataFrame:
    """Join the analysts' lookup keys from ``claims`` on ``claim_id``, returning counted rows."""
    claims = staging.counted("claims", staging.claims.select("claim_id", *CLAIM_KEYS))
    return spread_join(df, claims, "claim_id", hot=hot)


def add_claim_keys_by_contact(df: DataFrame, staging: Staging) -> DataFrame:
    """Look up ``claim_id`` by ``claim_contact_id``, then apply ``add_claim_keys``."""
    return add_claim_keys(add_claim_ids(df, staging), staging, hot_claims(staging))


def _join_header_cases(decoded_roles: DataFrame, headers: DataFrame) -> DataFrame:
    # The join can be skewed: a claimant has one role per loss, all with the same header and contact.
    roles, hot_keys = prepare_skew_join(decoded_roles, "header_id")
    headers = headers.select("header_id", "case_id", lit(True).alias("header_known"))
    return with_headers(roles, headers, hot_keys).select(
        *roles.columns, isnotnull("header_known").alias("header_known"), "case_id"
    )
