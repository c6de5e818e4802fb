"""Entry points for the load, delta merge, audit pack, full migration, release and export jobs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimroles.assessment.acceptance import add_fault_column, add_acceptance_status
from claimroles.audits.intake import BLOCKING_KEYS, duplicate_keys
from claimroles.domain import HOUSEHOLD, MOTOR
from claimroles.errors import DuplicateKeysError
from claimroles.operators.joins import materialise_if_joined
from claimroles.plans.cleaning import VERSIONS, clean_exposures
from claimroles.plans.databases import bucket_extract
from claimroles.plans.delta import load_as_of, merge_delta
from claimroles.plans.export import (
    export_reports,
    build_sort_index,
    read_overflow_entries,
)
from claimroles.plans.household_audit import run_household_audit
from claimroles.plans.load import load_or_preview, load_roles
from claimroles.plans.migration import run_migration
from claimroles.plans.motor_audit import run_motor_audit
from claimroles.plans.release import union_release_tables, release_roles
from claimroles.queries.inputs import (
    get_audited_roles,
    set_up_trial_databases,
    location_or_scratch,
    get_materialised_roles,
    create_scratch_database,
)
from claimroles.roles.policies import (
    CLAIM_FALLBACK,
    NO_FALLBACK,
    OWN_CASE,
    VEHICLE_FALLBACK,
)
from claimroles.sources.reading import CATALOG_PREFIX
from claimroles.sources.scratch import keep, scratch_scope
from claimroles.sources.staging import read_staging

log = logging.getLogger(__name__)

DEFAULT_CUT_OFF = datetime(2024, 10, 1)
# Maximum column width that a spreadsheet can display, in characters.
DEFAULT_CELL_CHARS = 255


def load_contact_roles(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Load all contact roles with own-case links, or return a preview if duplicate keys block it."""
    return load_or_preview(
        read_staging(spark, folder), location_or_scratch(spark, target), OWN_CASE
    )


def load_claim_fallback(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Load roles with household links falling back from the contact's case to the claim."""
    return load_or_preview(
        read_staging(spark, folder), location_or_scratch(spark, target), CLAIM_FALLBACK
    )


def load_vehicle_fallback(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Load roles, linking household vehicle roles to vehicle incidents; other exposures fall back."""
    return load_or_preview(
        read_staging(spark, folder),
        location_or_scratch(spark, target),
        VEHICLE_FALLBACK,
    )


def load_no_fallback(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Load roles with household links from the own case only, using exposures of any kind."""
    return load_or_preview(
        read_staging(spark, folder), location_or_scratch(spark, target), NO_FALLBACK
    )


def load_from_bucketed_tables(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Bucket the extract by its join keys in a database, then load from it with fewer shuffles."""
    database = database or create_scratch_database(spark, "bucketed")
    bucketed_location = bucket_extract(read_staging(spark, folder), database)
    return load_contact_roles(spark, bucketed_location, target=target)


def refresh_catalog_target(spark: SparkSession, folder: str) -> DataFrame:
    """Trial the switch to own-case links across a raw and an intermediate database.

    Registers the extract in two new databases, then loads one catalog table with the earliest
    policy and reloads it with the current one. Returns the table as read by ``spark.table``: the
    own-case roles, or the earlier roles if duplicate keys block the second load.
    """
    staging, table = set_up_trial_databases(spark, folder)
    load_roles(staging, CATALOG_PREFIX + table, CLAIM_FALLBACK)
    try:
        load_roles(staging, CATALOG_PREFIX + table, OWN_CASE)
    except DuplicateKeysError as exc:
        log.warning("%s keeps its rows: %s", table, exc)
    return spark.table(table)


def merge_catalog_target(
    spark: SparkSession, folder: str, *, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Trial the cut-over across two databases: bulk load as of the cut-off, then merge the delta.

    Returns the catalog table as read by ``spark.table``, which matches a full own-case load.
    """
    staging, table = set_up_trial_databases(spark, folder)
    load_as_of(staging, CATALOG_PREFIX + table, cut_off)
    with scratch_scope(spark):
        merge_delta(staging, CATALOG_PREFIX + table, cut_off)
    return spark.table(table)


def quarantine_exposure_conflicts(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write exposure tables that pass the key check; return each row version and its outcome."""
    cleaned = clean_exposures(
        read_staging(spark, folder), location_or_scratch(spark, output)
    )
    return cleaned.table(VERSIONS).drop("created_at")


def merge_delta_roles(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Bulk load as of the cut-off, then merge the delta and return the changes it made."""
    staging = read_staging(spark, folder)
    target = location_or_scratch(spark, target)
    load_as_of(staging, target, cut_off)
    return merge_delta(staging, target, cut_off)


def motor_audit_pack(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the 26 motor reports and return the row count of each."""
    staging = read_staging(spark, folder)
    roles = get_audited_roles(staging, target, MOTOR)
    return run_motor_audit(
        staging, roles, location_or_scratch(spark, output)
    ).contents()


def household_audit_pack(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the 15 household reports and return the row count of each."""
    staging = read_staging(spark, folder)
    roles = get_audited_roles(staging, target, HOUSEHOLD)
    return run_household_audit(
        staging, roles, location_or_scratch(spark, output)
    ).contents()


def migration_run(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate, load and audit both products, and return the sign-off report."""
    staging = read_staging(spark, folder)
    return run_migration(
        staging, location_or_scratch(spark, target), location_or_scratch(spark, output)
    )


def release_contact_roles(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Release valid units of work and quarantine the rest; return a preview if the load is blocked."""
    staging = read_staging(spark, folder)
    if target is None and not duplicate_keys(staging, BLOCKING_KEYS).isEmpty():
        return add_acceptance_status(
            keep(
                add_fault_column(
                    get_materialised_roles(staging, None), staging.incidents
                )
            )
        )
    with scratch_scope(spark):
        roles = get_materialised_roles(staging, target)
        return union_release_tables(
            release_roles(staging, roles, location_or_scratch(spark, output))
        )


def export_ordered_reports(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export both audits in sorted order and return the position of each row in the list reports."""
    staging = read_staging(spark, folder)
    with scratch_scope(spark):
        roles = materialise_if_joined(get_audited_roles(staging, target))
        export = export_reports(staging, roles, location_or_scratch(spark, output))
    return build_sort_index(export)


def export_long_lists(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    output: str | None = None,
    cell_chars: int = DEFAULT_CELL_CHARS,
) -> DataFrame:
    """Export both audits with a cell length limit and return the entries of lists that overflow."""
    staging = read_staging(spark, folder)
    with scratch_scope(spark):
        roles = materialise_if_joined(get_audited_roles(staging, target))
        export = export_reports(
            staging, roles, location_or_scratch(spark, output), cell_chars=cell_chars
        )
    return read_overflow_entries(export)
