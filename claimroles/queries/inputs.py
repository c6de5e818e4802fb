"""Default inputs and locations for queries that are called without them."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimroles.audits.motor.hire import HIRE_ROLES
from claimroles.audits.tracing import decode_roles, trace_roles
from claimroles.domain import HOUSEHOLD, MOTOR, Product
from claimroles.functions.codes import is_code
from claimroles.plans.databases import register_tables
from claimroles.plans.reuse import get_cached_roles
from claimroles.roles.assembly import LOAD_TABLES, build_contact_roles
from claimroles.roles.increments import filter_staging_by_product
from claimroles.roles.selections import (
    is_linkable,
    prune_staging_for_decoding,
    prune_staging_for_links,
    prune_staging_for_roles,
)
from claimroles.roles.target import read_roles
from claimroles.sources.catalog import create_database
from claimroles.sources.locations import RAW_TABLES, Locations
from claimroles.sources.scratch import Scratch, keep
from claimroles.sources.staging import Staging, read_staging

# The audits check these roles even when no rule links them.
_AUDITED_ROLES = (*MOTOR.vehicle_roles, *HOUSEHOLD.vehicle_roles, *HIRE_ROLES)


def location_or_scratch(spark: SparkSession, location: str | None) -> str:
    """Return ``location`` if given, otherwise a new scratch directory for a trial run."""
    return location or Scratch(spark) / "output"


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a database in the scratch directory for a trial run and return its name."""
    name = f"{prefix}_{uuid4().hex[:12]}"
    create_database(spark, name, Scratch(spark) / name)
    return name


def set_up_trial_databases(spark: SparkSession, folder: str) -> tuple[Staging, str]:
    """Register an extract in new raw and intermediate databases; return staging and a target name."""
    raw_db, intermediate_db = (
        create_scratch_database(spark, name) for name in ("raw", "intermediate")
    )
    derived_tables = [table for table in LOAD_TABLES if table not in RAW_TABLES]
    locations = Locations(
        register_tables(spark, folder, intermediate_db, derived_tables)
    )
    locations = locations.with_tables(
        register_tables(spark, folder, raw_db, RAW_TABLES), *RAW_TABLES
    )
    return read_staging(spark, locations), f"{intermediate_db}.contact_roles"


def get_loaded_roles(staging: Staging, target: str | None) -> DataFrame:
    """Return the target's rows or, without a target, the rows the own-case load would produce."""
    return _read_stored_roles(staging, target) or build_contact_roles(staging)


def get_roles_for_links(
    staging: Staging, target: str | None, links: DataFrame, ignored: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the loaded roles on the exposures and incidents in ``links``.

    Any extra rows may differ from ``get_loaded_roles``, so the caller must follow with an exact
    join to ``links``. Roles listed in ``ignored`` may be omitted.
    """
    if stored_roles := _read_stored_roles(staging, target):
        return stored_roles
    role_filter = is_linkable(staging) & ~is_code("role", *ignored)
    return build_contact_roles(
        prune_staging_for_links(prune_staging_for_roles(staging, role_filter), links)
    ).where(role_filter)


def get_materialised_roles(staging: Staging, target: str | None) -> DataFrame:
    """Return the loaded roles, materialised for reports that read them more than once."""
    return _read_stored_roles(staging, target) or keep(build_contact_roles(staging))


def get_audited_roles(
    staging: Staging, target: str | None, product: Product | None = None
) -> DataFrame:
    """Return at least the loaded roles that the audits read with their default parameters.

    The result is intended for ``decode_roles``, and rows may be missing their ``claim_ref``. If
    ``product`` is given, the result is only valid for that product's audit.
    """
    if stored_roles := _read_stored_roles(staging, target):
        return stored_roles
    role_filter = is_linkable(staging) | is_code("role", *_AUDITED_ROLES)
    pruned_staging = prune_staging_for_roles(staging, role_filter)
    if product is not None:
        pruned_staging = filter_staging_by_product(pruned_staging, product)
    return build_contact_roles(prune_staging_for_decoding(pruned_staging)).where(
        role_filter
    )


def get_decoded_roles(
    staging: Staging, target: str | None, *products: Product
) -> DataFrame:
    """Return the loaded roles for the given products, with their headers."""
    return decode_roles(_get_roles_to_decode(staging, target), *products)


def get_traced_roles(
    staging: Staging, target: str | None, *products: Product
) -> DataFrame:
    """Return the loaded roles for the given products, with their headers and own cases."""
    return trace_roles(_get_roles_to_decode(staging, target), staging, *products)


def _get_roles_to_decode(staging: Staging, target: str | None) -> DataFrame:
    return _read_stored_roles(staging, target) or build_contact_roles(
        prune_staging_for_decoding(staging)
    )


def _read_stored_roles(staging: Staging, target: str | None) -> DataFrame | None:
    return read_roles(staging.spark, target) if target else get_cached_roles(staging)
