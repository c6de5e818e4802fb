"""Tracing returns role IDs unchanged, shuffling only those not derivable from other columns."""

from claimroles.audits.tracing import decode_roles, trace_roles
from claimroles.sources.scratch import keep
from claimroles.sources.staging import read_staging
from tests.helpers import NO_BROADCAST, bag, settings, get_operator_metrics

ROLE_COUNT = 2000


def test_standard_ids_are_not_shuffled_in_header_join(spark, example):
    nonstandard_ids = "array('mig:hhccr007_driver', 'mig:motorccr_x', 'mig:hhccr3_other', 'mig:hhccr3')"
    loaded = spark.range(ROLE_COUNT).selectExpr(
        f"ifnull(get({nonstandard_ids}, int(id)), 'mig:motorccr' || id || '_driver') AS role_id",
        "'cc' AS claim_contact_id",
        "if(id = 4, NULL, 'driver') AS role",
        *(f"string(NULL) AS {link}_id" for link in ("policy", "exposure", "incident")),
    )
    decoded = decode_roles(loaded := keep(loaded))

    with settings(spark, NO_BROADCAST):
        traced = trace_roles(loaded, read_staging(spark, example.folder))

        assert (
            max(get_operator_metrics(traced, "Exchange", "dataSize")) < 112 * ROLE_COUNT
        )
    assert bag(traced.select(*decoded.columns)) == bag(decoded)
