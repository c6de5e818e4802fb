"""Find household exposures on which several claim contacts hold the same role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from claimroles.audits.sharing import join_shared_groups, find_shared_groups
from claimroles.audits.tracing import CLAIM_KEYS, add_claim_ids, add_claim_keys
from claimroles.functions.codes import is_code_if_given
from claimroles.functions.evidence import build_id_list
from claimroles.operators.lists import aggregate_with_lists
from claimroles.operators.skew import expand_duplicates
from claimroles.roles.contacts import hot_claims
from claimroles.sources.staging import Staging


def summarize_shared_roles(roles: DataFrame) -> DataFrame:
    """Count the exposures on which each role is shared and the claim contacts involved."""
    return (
        find_shared_groups(roles)
        .groupBy("role")
        .agg(
            count("*").alias("shared_groups"),
            F.sum("claim_contacts").alias("claim_contacts"),
        )
    )


def list_shared_roles(
    roles: DataFrame, staging: Staging, role: str | None = None
) -> DataFrame:
    """List the traced claim contacts and their own cases per claim, exposure and shared role.

    ``claim_contacts`` counts the whole group, even where it spans several claims.
    """
    group_columns = ("exposure_id", "role", "claim_contacts")
    shared_roles = join_shared_groups(roles.where(is_code_if_given("role", role)))
    members = (
        add_claim_ids(shared_roles, staging, distinct=True)
        .select(*group_columns, "claim_contact_id", "case_id", "claim_id")
        .distinct()
    )
    members_with_claims = expand_duplicates(
        add_claim_keys(members, staging, hot_claims(staging))
    )
    return aggregate_with_lists(
        members_with_claims,
        [*CLAIM_KEYS, *group_columns],
        [],
        build_id_list("claim_contact_id"),
        build_id_list("case_id"),
    )
