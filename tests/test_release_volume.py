"""Validating loaded roles shuffles only the potentially invalid ones."""

from claimroles.assessment.acceptance import add_fault_column, add_acceptance_status
from claimroles.sources.scratch import keep
from claimroles.sources.staging import read_staging
from tests.helpers import FIXED_PARTITIONS, bag, settings, get_shuffle_row_counts
from tests.test_large_groups import ROWS, make_stored_roles


def test_valid_roles_are_not_shuffled(spark, example):
    loaded = make_stored_roles(
        spark,
        role_id="'mig:motorccr' || greatest(id, 1) || '_x'",
        claim_ref="if(id = 9, NULL, 'claim' || id div 4)",
        incident_id="if(id = 4, 'unknown', NULL)",
    )

    with settings(spark, FIXED_PARTITIONS):
        with_faults = add_fault_column(
            loaded, read_staging(spark, example.folder).incidents
        )
        with_status = add_acceptance_status(keep(with_faults))

        assert (
            max(
                get_shuffle_row_counts(with_faults)
                + get_shuffle_row_counts(with_status)
            )
            < ROWS / 20
        )
    assert bag(with_status.select("fault", "status")) == {
        ("bad_id", "rejected"): 2,
        ("incident_not_found", "rejected"): 1,
        ("no_unit", "rejected"): 1,
        (None, "held"): 5,
        (None, "released"): ROWS - 9,
    }
