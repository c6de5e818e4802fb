"""A cut-over's bulk load cleans up its shuffle files so they use no disk during the merge."""

import time
from datetime import datetime

from claimroles.plans.delta import load_as_of
from claimroles.roles.assembly import build_contact_roles
from claimroles.sources.staging import read_staging


def test_bulk_load_cleans_up_shuffle_files(spark, example, database):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for path in disk_manager.getAllFiles().mkString("\n").split()
            if "/shuffle_" in path
        }

    staging = read_staging(spark, example.folder)
    # Build the plan once up front to run the size checks, which are not part of the load's write.
    build_contact_roles(staging)
    files_before = list_shuffle_files()

    load_as_of(staging, f"catalog:{database}.roles", datetime(2100, 1, 1))

    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
