"""Incrementally update the target role table from a stream of contacts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimroles.roles.assembly import (
    LOOKUP_TABLES,
    build_candidate_roles,
    build_role_lookups,
    target_rows,
)
from claimroles.roles.increments import materialize_lookups, prune_lookups
from claimroles.roles.policies import OWN_CASE, LinkingPolicy
from claimroles.roles.target import role_table
from claimroles.sources.scratch import Scratch, scratch_scope
from claimroles.sources.staging import Staging
from claimroles.streaming.arrivals import start_upserts


def maintain_contact_roles(
    contacts: DataFrame,
    staging: Staging,
    target: str,
    policy: LinkingPolicy = OWN_CASE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the roles for a stream of contacts into a target, which may hold an earlier load.

    The other staging tables are read once, at startup. Conflicts between incoming and existing
    roles are resolved with the batch load's tie-breaking order, so the result matches a full load
    regardless of arrival order. The target, a folder or ``catalog:<view>``, is the only state.
    """
    staging.open(*LOOKUP_TABLES)
    table = role_table(staging.spark, target, policy)
    table.file_in_buckets()
    table.update_views()
    lookups = materialize_lookups(
        build_role_lookups(staging, policy), Scratch(staging.spark)
    )

    def upsert(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(staging.spark) as scratch:
            roles_df = build_candidate_roles(
                batch_df, prune_lookups(batch_df, lookups, scratch)
            )
            table.absorb(scratch.keep(target_rows(roles_df)), combine=target_rows)

    return start_upserts(contacts, upsert, table.location, every)
