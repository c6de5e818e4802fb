"""Find claims that must migrate together because a role on one links to an exposure on another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from claimroles.operators.components import connected_components
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import spread_join, prepare_skew_join
from claimroles.operators.skew import find_hot_keys
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import Staging


def find_linked_claim_groups(loaded_roles: DataFrame, staging: Staging) -> DataFrame:
    """Return each claim linked to another by a role, with its group's lowest claim ID and size."""
    claim_lookups = {
        "claim_contact_id": staging.claim_contacts.select(
            "claim_contact_id", "claim_id"
        ).dropna(),
        "exposure_id": staging.all_exposures("exposure_id", "claim_id").dropna(),
    }
    scratch = Scratch(staging.spark)
    cross_claim_roles = scratch.keep(
        _find_cross_claim_roles(loaded_roles, claim_lookups)
    )
    edges = union_by_name(
        _build_star_edges(cross_claim_roles, key, lookup)
        for key, lookup in claim_lookups.items()
    )
    return connected_components(edges, scratch).toDF(
        "claim_id", "group_id", "group_size"
    )


def _find_cross_claim_roles(
    loaded_roles: DataFrame, claim_lookups: dict[str, DataFrame]
) -> DataFrame:
    """Return the claim contact, exposure and lowest claim ID of roles that span several claims."""
    roles, hot_claim_contact_ids = prepare_skew_join(
        loaded_roles.select(*claim_lookups).dropna(), "claim_contact_id"
    )
    hot_keys = {
        "claim_contact_id": hot_claim_contact_ids,
        "exposure_id": find_hot_keys(roles, "exposure_id"),
    }
    for key, lookup in claim_lookups.items():
        claim_id_bounds = lookup.groupBy(key).agg(
            F.min("claim_id").alias(f"{key}_lowest"),
            F.max("claim_id").alias(f"{key}_highest"),
        )
        roles = spread_join(roles, claim_id_bounds, key, hot=hot_keys[key])
    min_claim_id = least(*(f"{key}_lowest" for key in claim_lookups))
    max_claim_id = greatest(*(f"{key}_highest" for key in claim_lookups))
    return (
        roles.where(min_claim_id != max_claim_id)
        .select(*claim_lookups, min_claim_id.alias("claim_id"))
        .distinct()
    )


def _build_star_edges(
    cross_claim_roles: DataFrame, join_key: str, claim_lookup: DataFrame
) -> DataFrame:
    """Build edges from one hub claim to all claims that share its ``join_key`` value.

    A claim contact or an exposure may belong to many claims. A star graph gives the same
    connected components as pairwise edges, with only one edge per claim.
    """
    hubs = cross_claim_roles.groupBy(join_key).agg(F.min("claim_id").alias("node"))
    spokes = union_by_name(
        [claim_lookup, cross_claim_roles.select(join_key, "claim_id")]
    )
    return spread_join(spokes, hubs, join_key).select(
        "node", col("claim_id").alias("neighbour")
    )
