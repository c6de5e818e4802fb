"""Cache an extract's loaded roles for reuse by reports that run without a target.

Analysts run each report as a separate job, and the load accounts for most of a report's cost. The
roles are therefore written to a cache directory, keyed by the fingerprint of the source files. Any
change to those files changes the fingerprint and triggers a new load.
"""

import logging
from contextlib import suppress

from pyspark.sql import DataFrame

from claimroles.errors import ConcurrentWriteError
from claimroles.plans.load import compute_load_signature, replace_target
from claimroles.roles.target import read_roles, role_table
from claimroles.session import ROLE_CACHE
from claimroles.sources.staging import Staging

log = logging.getLogger(__name__)


def get_cached_roles(staging: Staging) -> DataFrame | None:
    """Return an extract's own-case roles from the session's role cache, loading them on a miss.

    Returns ``None`` if no cache is configured, or if changes to the extract cannot be detected.
    """
    spark = staging.spark
    cache_dir = spark.conf.get(ROLE_CACHE, None)
    signature = cache_dir and compute_load_signature(staging)
    if not signature:
        return None
    cache_path = f"{cache_dir.rstrip('/')}/{signature}"
    if role_table(spark, cache_path).current().subfolders:
        log.info("reusing the roles in %s", cache_path)
    else:
        # A write conflict is safe to ignore: the concurrent job has loaded the same rows.
        with suppress(ConcurrentWriteError):
            replace_target(staging, cache_path)
    return read_roles(spark, cache_path)
