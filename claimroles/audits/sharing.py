"""Helpers to find roles shared by multiple claim contacts on the same exposure or incident."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, xxhash64

from claimroles.operators.groups import find_shared_keys
from claimroles.operators.joins import bloom_prefilter, spread_join, prepare_skew_join
from claimroles.operators.skew import is_large
from claimroles.sources.scratch import keep


def prefilter_shared_roles(
    stored_roles: DataFrame, link_column: str = "exposure_id"
) -> DataFrame:
    """Prefilter stored roles to a superset of the rows in the ``find_shared_groups`` groups.

    Only a hash of the group key is shuffled to find groups with multiple rows. Hash collisions
    cause false positives, but each group is kept or dropped as a whole, so exact downstream steps
    return the same results.
    """
    linked_roles = stored_roles.where(isnotnull(link_column))
    if not is_large(linked_roles):
        return linked_roles
    hashed_roles = linked_roles.withColumn(
        "_group", xxhash64("product", link_column, "role")
    )
    duplicate_hashes = keep(
        hashed_roles.groupBy("_group").count().where("count > 1").select("_group")
    )
    return bloom_prefilter(hashed_roles, duplicate_hashes, "_group").drop("_group")


def find_shared_groups(roles: DataFrame, link_column: str = "exposure_id") -> DataFrame:
    """Return each (product, link, role) group with multiple distinct claim contacts, and the count.

    Does not check whether two claim contacts are the same person.
    """
    linked_roles = roles.where(isnotnull(link_column))
    return find_shared_keys(
        linked_roles,
        ["product", link_column, "role"],
        "claim_contact_id",
        "claim_contacts",
    )


def join_shared_groups(roles: DataFrame, link_column: str = "exposure_id") -> DataFrame:
    """Inner-join roles to ``find_shared_groups``, adding each group's ``claim_contacts`` count."""
    roles, hot_keys = prepare_skew_join(
        roles.where(isnotnull(link_column)), link_column
    )
    return spread_join(
        roles,
        find_shared_groups(roles, link_column),
        [link_column, "role", "product"],
        hot=hot_keys,
    )
