"""Lookups are pruned to the headers and claim contacts that a large contact batch references."""

from claimroles.operators.skew import HOT_KEY_ROWS_KEY
from claimroles.roles.assembly import build_candidate_roles, build_role_lookups
from claimroles.roles.increments import prune_lookups
from claimroles.roles.policies import OWN_CASE
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import read_staging
from tests.helpers import bag, settings


def test_large_batch_prunes_unreferenced_lookup_rows(spark, example):
    staging = read_staging(spark, example.folder)
    batch_df = staging.contacts.where("header_id % 3 = 0")
    full_lookups = build_role_lookups(staging, OWN_CASE)

    with settings(spark, {HOT_KEY_ROWS_KEY: "1"}):
        pruned_lookups = prune_lookups(batch_df, full_lookups, Scratch(spark))

    assert 0 < pruned_lookups.headers.count() < full_lookups.headers.count()
    assert (
        0 < pruned_lookups.claim_contacts.count() < full_lookups.claim_contacts.count()
    )
    assert bag(build_candidate_roles(batch_df, pruned_lookups)) == bag(
        build_candidate_roles(batch_df, full_lookups)
    )
