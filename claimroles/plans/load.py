"""Run a full load: check for duplicate keys, compute all roles and overwrite the target."""

import logging

from pyspark.sql import DataFrame

from claimroles import __version__
from claimroles.audits.intake import BLOCKING_KEYS, duplicate_keys
from claimroles.errors import DuplicateKeysError
from claimroles.plans.packs import Report, save_pack
from claimroles.roles.assembly import (
    LOAD_TABLES,
    build_contact_roles,
    build_stored_roles,
)
from claimroles.roles.policies import OWN_CASE, LinkingPolicy
from claimroles.roles.target import open_target, read_roles
from claimroles.session import freeing_shuffles
from claimroles.sources.staging import Staging

log = logging.getLogger(__name__)

_MAX_KEYS_IN_MESSAGE = 20


def load_roles(
    staging: Staging,
    target: str,
    policy: LinkingPolicy = OWN_CASE,
    if_changed: bool = False,
) -> DataFrame:
    """Overwrite the target with the roles of this extract, and return the loaded rows.

    ``target`` is a folder or ``catalog:<table>``. Readers see the previous rows until the write is
    complete, so an interrupted load is safe to rerun. Raises ``DuplicateKeysError``, leaving the
    target unchanged, if the policy requires one exposure per case and a case has several.

    With ``if_changed``, the load is skipped if the target was last written by an ``if_changed``
    load with the same files and policy. Writes to the target by other programs are not detected.
    """
    table = open_target(staging.spark, target)
    staging.open(*LOAD_TABLES)
    run = compute_load_signature(staging, policy) if if_changed else None
    if run and table.is_from(run):
        log.info("%s already holds the roles of this extract", target)
        return read_roles(staging.spark, target)
    if policy.needs_one_exposure_per_case:
        check_no_duplicate_keys(staging, target)
    return replace_target(staging, target, policy, run)


def compute_load_signature(
    staging: Staging, policy: LinkingPolicy = OWN_CASE
) -> str | None:
    """Return a signature shared only by loads with identical output, or ``None`` if unknown."""
    fingerprint = staging.fingerprint(LOAD_TABLES)
    return fingerprint and f"{__version__}-{policy.name}-{fingerprint}"


def replace_target(
    staging: Staging,
    target: str,
    policy: LinkingPolicy = OWN_CASE,
    run: str | None = None,
) -> DataFrame:
    """Overwrite the target like ``load_roles``, but without checking for duplicate keys."""
    table = open_target(staging.spark, target, policy)
    roles_df = build_stored_roles(staging, policy)
    with freeing_shuffles(staging.spark):
        loaded = table.replace(roles_df, run)
    log.info("loaded %s under %s", target, policy.name)
    return loaded


def load_or_preview(
    staging: Staging, target: str, policy: LinkingPolicy = OWN_CASE
) -> DataFrame:
    """Run ``load_roles``; on duplicate keys, log them and return the roles without writing them."""
    try:
        return load_roles(staging, target, policy)
    except DuplicateKeysError as error:
        log.warning("nothing was loaded: %s", error)
        return build_contact_roles(staging, policy)


def check_no_duplicate_keys(staging: Staging, target: str) -> None:
    """Raise ``DuplicateKeysError`` if a case has several exposure rows where only one is allowed.

    All duplicate keys are first saved next to the target, as the ``blocking_keys`` report.
    """
    duplicate_keys_df = duplicate_keys(staging, BLOCKING_KEYS)
    if duplicate_keys_df.isEmpty():
        return
    output = open_target(staging.spark, target).blocked_keys_folder
    reports = {"blocking_keys": Report(lambda: duplicate_keys_df)}
    saved_keys_df = save_pack(staging.spark, "blocking keys", reports, output).report(
        "blocking_keys"
    )
    sample_keys = saved_keys_df.orderBy("check_name", "key_value").take(
        _MAX_KEYS_IN_MESSAGE
    )
    lines = [
        f"{saved_keys_df.count()} case(s) have more than one exposure row, among them:",
        *(
            f"  {key.check_name} {key.key_value}: {key.row_count} rows"
            for key in sample_keys
        ),
        f"all are saved; see: claimroles export-report blocking_keys --output {output}",
    ]
    raise DuplicateKeysError("\n".join(lines), saved_keys_df)
