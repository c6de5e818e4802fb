"""Tests for migration outputs: roles released to the downstream system and reports for analysts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from claimroles.plans import release
from claimroles.plans.packs import get_latest_pack
from claimroles.queries.jobs import (
    export_long_lists,
    export_ordered_reports,
    release_contact_roles,
)
from claimroles.sources.schemas import CONTACT_ROLES
from tests.helpers import bag, snapshot_files


def test_rejected_role_quarantines_entire_claim(spark, troubled, tmp_path):
    files_before = snapshot_files(troubled.target)
    output_dir = str(tmp_path)

    roles_df = release_contact_roles(
        spark, troubled.folder, target=troubled.target, output=output_dir
    )

    assert bag(roles_df.select("claim_ref", "status", "fault")) == {
        ("ref1", "rejected", "shared_incident_role"): 2,
        ("ref1", "held", None): 19,
        ("ref2", "rejected", "bad_id"): 2,
        ("ref2", "held", None): 6,
        ("ref3", "released", None): 6,
        ("ref4", "rejected", "shared_incident_role"): 2,
        ("ref4", "rejected", "incident_not_found"): 1,
        ("ref4", "held", None): 12,
    }
    saved_pack = get_latest_pack(spark, output_dir)
    assert dict(saved_pack.contents().collect()) == {
        release.HANDOVER: 6,
        release.QUARANTINE: 44,
    }
    assert saved_pack.report(release.HANDOVER).schema == CONTACT_ROLES
    assert snapshot_files(troubled.target) == files_before
