"""Tests that filtering by product skips most of the other product's roles and keeps all its own."""

from claimroles.audits.tracing import decode_roles
from claimroles.domain import MOTOR
from claimroles.operators.skew import HOT_KEY_ROWS_KEY
from claimroles.roles.assembly import build_contact_roles
from claimroles.roles.increments import filter_staging_by_product
from claimroles.sources.staging import read_staging
from tests.extracts import make_extract_with_default_rules
from tests.helpers import bag, settings


def test_product_filter_keeps_all_rows_of_cross_product_claim_contact(spark, tmp_path):
    extract = make_extract_with_default_rules().claim(1, "motor").contact(9, 44, case=1)
    extract.claim(2, "household").contact(5, 113, case=2, attached=False)
    extract.add(
        "claim_contacts", claim_contact_id="cc9", contact_id="con5", claim_id="clm2"
    )
    for i in range(100, 130):
        extract.claim(i, "household").contact(i, 113, case=i)
    staging = read_staging(spark, extract.write(tmp_path))

    with settings(spark, {HOT_KEY_ROWS_KEY: "1"}):
        motor_staging = filter_staging_by_product(staging, MOTOR)
    roles_df = decode_roles(build_contact_roles(motor_staging), MOTOR)

    assert motor_staging.contacts.count() < 10
    # Both rows produce the reporter role; deduplication keeps the household one (lower header ID).
    assert {row.role for row in roles_df.collect()} == {"insured", "coveredparty"}
    assert bag(roles_df) == bag(decode_roles(build_contact_roles(staging), MOTOR))
