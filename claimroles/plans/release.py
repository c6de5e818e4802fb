"""Release valid units of work to the downstream system, and quarantine the others in full."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimroles.assessment.acceptance import (
    RELEASED,
    add_fault_column,
    add_acceptance_status,
)
from claimroles.errors import ReconciliationError
from claimroles.operators.groups import union_by_name
from claimroles.plans.packs import Report, SavedPack, save_pack
from claimroles.sources.publishing import Publication
from claimroles.sources.schemas import CONTACT_ROLES, check_schema
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import Staging

HANDOVER, QUARANTINE = "handover", "quarantine"

_OUTPUT_KIND = "released roles"


def release_roles(staging: Staging, loaded: DataFrame, output: str) -> SavedPack:
    """Split the loaded roles into the ``handover`` and ``quarantine`` tables in ``output``.

    Both tables replace the previous output atomically, and only if their combined row count matches
    the loaded row count. The staging tables and loaded roles are not modified.
    """
    check_schema("loaded roles", loaded.schema, CONTACT_ROLES)
    Publication(staging.spark, output).version_to_replace(_OUTPUT_KIND)

    def reconcile_row_counts(pack: SavedPack) -> None:
        written_counts = {
            name: pack.report(name).count() for name in (HANDOVER, QUARANTINE)
        }
        if sum(written_counts.values()) != (expected_count := loaded.count()):
            raise ReconciliationError(
                f"{expected_count} roles were loaded, but {written_counts} were written"
            )

    with Scratch(staging.spark) as scratch:
        roles_df = scratch.keep(
            add_acceptance_status(
                scratch.keep(add_fault_column(loaded, staging.incidents))
            )
        )
        is_released = col("status") == RELEASED
        tables = {
            HANDOVER: Report(
                lambda: roles_df.where(is_released).select(*CONTACT_ROLES.names)
            ),
            QUARANTINE: Report(lambda: roles_df.where(~is_released)),
        }
        return save_pack(
            staging.spark, _OUTPUT_KIND, tables, output, verify=reconcile_row_counts
        )


def union_release_tables(release: SavedPack) -> DataFrame:
    """Union the handover and quarantine tables, with each row's ``fault`` and ``status``."""
    handover_df = release.report(HANDOVER).withColumn("status", lit(RELEASED))
    return union_by_name([release.report(QUARANTINE), handover_df])
