"""Contacts without a role are dropped after the claim join, even in a load with fallback links."""

import pytest

from claimroles.roles.assembly import build_contact_roles
from claimroles.roles.policies import CLAIM_FALLBACK, NO_FALLBACK, VEHICLE_FALLBACK
from claimroles.sources.staging import read_staging
from tests.extracts import make_extract_with_default_rules
from tests.helpers import NO_BROADCAST, settings, get_shuffle_row_counts


@pytest.mark.parametrize("policy", [NO_FALLBACK, CLAIM_FALLBACK, VEHICLE_FALLBACK])
def test_contacts_without_a_role_are_shuffled_once(spark, tmp_path, policy):
    extract = make_extract_with_default_rules().claim(1, "motor").contact(1, 44, case=1)
    roleless_count = 50
    for offset in range(roleless_count):
        extract.contact(100 + offset, 999, case=11)

    with settings(spark, NO_BROADCAST):
        roles = build_contact_roles(
            read_staging(spark, extract.write(tmp_path)), policy
        )

        # One shuffle each for contacts, claim contacts and headers.
        assert (
            sum(count >= roleless_count for count in get_shuffle_row_counts(roles)) == 3
        )
        assert {row.role for row in roles.collect()} == {
            "insured",
            "reporter",
            "coveredparty",
        }
