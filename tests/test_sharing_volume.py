"""Roles that do not share a link are filtered out before the sharing reports run."""

from claimroles.audits.sharing import prefilter_shared_roles, find_shared_groups
from claimroles.audits.tracing import decode_roles
from tests.helpers import FIXED_PARTITIONS, bag, settings
from tests.test_large_groups import ROWS, make_stored_roles


def test_prefilter_drops_unshared_roles_and_preserves_shared_groups(spark):
    roles = decode_roles(
        make_stored_roles(spark, exposure_id="'e' || if(id < 30, id div 3, id)")
    )

    with settings(spark, FIXED_PARTITIONS):
        candidates = prefilter_shared_roles(roles)

        assert 30 <= candidates.count() < ROWS / 20
        assert bag(find_shared_groups(candidates)) == bag(find_shared_groups(roles))
