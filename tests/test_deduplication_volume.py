"""Deduplication shuffles narrow rows while still distinguishing null links from empty strings."""

from claimroles.roles.assembly import LINK_COLUMNS, deduplicate
from tests.helpers import bag, get_operator_metrics


def test_null_link_flags_are_shuffled_as_single_number(spark):
    roles_df = spark.range(2000).selectExpr(
        "string(id div 2) AS claim_contact_id",
        "'driver' AS role",
        "if(id % 2 = 0, NULL, '') AS policy_id",
        "if(id % 2 = 0, '', NULL) AS exposure_id",
        "string(NULL) AS incident_id",
        "id div 2 AS header_id",
        "'ref' || id div 2 AS claim_ref",
        "'motor' AS product",
    )
    deduplicated_df = deduplicate(roles_df)

    assert bag(deduplicated_df.select(*LINK_COLUMNS)) == {("", None, None): 1000}
    assert (
        sum(get_operator_metrics(deduplicated_df, "Exchange", "dataSize")) < 176 * 1000
    )
