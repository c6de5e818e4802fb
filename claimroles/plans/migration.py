"""Run the end-to-end migration: check keys, load, audit both products and sign off."""

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from claimroles.audits.intake import BLOCKING_KEYS, duplicate_keys
from claimroles.domain import HOUSEHOLD_VEHICLE_INCIDENT_PREFIX
from claimroles.functions.classify import has_vehicle_subtype
from claimroles.operators.groups import union_by_name
from claimroles.plans.household_audit import HOUSEHOLD_REPORTS, run_household_audit
from claimroles.plans.load import replace_target
from claimroles.plans.motor_audit import MOTOR_REPORTS, run_motor_audit
from claimroles.plans.packs import Report, SavedPack, get_latest_pack, save_pack
from claimroles.roles.assembly import build_contact_roles
from claimroles.roles.target import open_target, read_roles
from claimroles.sources.publishing import Publication
from claimroles.sources.schemas import STAGING_SCHEMAS
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import Staging

log = logging.getLogger(__name__)

BLOCKING_CHECK = "duplicate_case_keys"

_SIGN_OFF_KIND = "sign-off sheet"


def run_migration(staging: Staging, target: str, output: str) -> DataFrame:
    """Migrate an extract and return the sign-off sheet.

    ``output`` receives three packs: ``motor``, ``household`` and ``sign_off``. If duplicate keys
    block the load, the target is unchanged and the audits describe what would have been loaded.

    Each step publishes its result atomically, tagged with the run ID. Rerunning an interrupted
    migration skips the completed steps, provided the extract's files have not changed.
    """
    spark = staging.spark
    staging.open(*STAGING_SCHEMAS)
    sign_off_output = f"{output}/sign_off"
    open_target(spark, target)
    for product, kind in (("motor", MOTOR_REPORTS), ("household", HOUSEHOLD_REPORTS)):
        Publication(spark, f"{output}/{product}").version_to_replace(kind)
    n_completed_runs = (
        Publication(spark, sign_off_output).version_to_replace(_SIGN_OFF_KIND).number
    )
    run = f"{n_completed_runs + 1}-{staging.fingerprint() or uuid4().hex}"

    def get_or_run_audit(
        product: str, run_audit: Callable[..., SavedPack], loaded: DataFrame
    ) -> SavedPack:
        if existing_pack := get_latest_pack(spark, f"{output}/{product}", run):
            log.info("the %s audit of run %s is already saved", product, run)
            return existing_pack
        return run_audit(staging, loaded, f"{output}/{product}", run=run)

    with Scratch(spark) as scratch:
        blocking_keys = scratch.keep(duplicate_keys(staging, BLOCKING_KEYS))
        if blocking_keys.isEmpty():
            loaded = _load_once(staging, target, run)
        else:
            log.warning(
                "duplicate keys block the load; %s will list them all", sign_off_output
            )
            loaded = scratch.keep(build_contact_roles(staging))

        motor = get_or_run_audit("motor", run_motor_audit, loaded)
        household = get_or_run_audit("household", run_household_audit, loaded)

        reports = {
            "sign_off": Report(
                lambda: build_sign_off_sheet(blocking_keys, motor, household)
            ),
            "blocking_keys": Report(lambda: blocking_keys),
        }
        return save_pack(spark, _SIGN_OFF_KIND, reports, sign_off_output, run).report(
            "sign_off"
        )


def build_sign_off_sheet(
    blocking_keys: DataFrame, motor: SavedPack, household: SavedPack
) -> DataFrame:
    """Count the violations of the nine sign-off checks from the saved reports; zero is a pass."""
    first_party_links_df = motor.report("motor_first_party_link_proof")
    vehicle_links_df = motor.report("motor_vehicle_link_proof")
    vehicle_id_patterns_df = household.report("hh_incident_shape_profile").where(
        col("id_shape").startswith(HOUSEHOLD_VEHICLE_INCIDENT_PREFIX)
    )
    one_per_row = lit(1)
    checks: dict[str, tuple[DataFrame, Column]] = {
        BLOCKING_CHECK: (blocking_keys, one_per_row),
        "untyped_incidents": (
            motor.report("motor_untyped_incidents"),
            col("exposures"),
        ),
        "vehicle_shape_subtype": (
            vehicle_id_patterns_df,
            when(has_vehicle_subtype(), 0).otherwise(col("exposures")),
        ),
        "first_party_incident_rules": (
            motor.report("motor_first_party_incident_rules"),
            one_per_row,
        ),
        "blank_links": (first_party_links_df, col("blank_links")),
        "other_kind_links": (first_party_links_df, col("other_kind_links")),
        "missing_incident": (vehicle_links_df, col("missing_incident")),
        "wrong_incident": (vehicle_links_df, col("wrong_incident")),
        "unexplained_orphan_roles": (
            household.report("hh_orphan_propagation"),
            col("orphan_rows") - col("explained_rows"),
        ),
    }
    violations_df = union_by_name(
        df.select(
            lit(name).alias("check_name"),
            coalesce(F.sum(violation_count), lit(0)).alias("violations"),
        )
        for name, (df, violation_count) in checks.items()
    )
    return violations_df.withColumn("passed", col("violations") == 0).coalesce(1)


def _load_once(staging: Staging, target: str, run: str) -> DataFrame:
    if open_target(staging.spark, target).is_from(run):
        log.info("the roles of run %s are already loaded", run)
        return read_roles(staging.spark, target)
    return replace_target(staging, target, run=run)
