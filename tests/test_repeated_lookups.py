"""Heavily duplicated lookup rows: reports preserve every duplicate without skewing a task."""

import pytest

from claimroles.operators.joins import spread_join
from claimroles.operators.skew import (
    HOT_KEY_ROWS_KEY,
    expand_duplicates,
    collapse_duplicates_if,
)
from tests.extracts import troubled_example
from tests.helpers import FIXED_PARTITIONS, Loaded, bag, settings

DUPLICATE_COUNT = 3200
LOW_HOT_KEY_THRESHOLD = FIXED_PARTITIONS | {HOT_KEY_ROWS_KEY: "100"}

# Maps each lookup table to reports that output one row per duplicate of its rows.
DUPLICATE_PRESERVING_QUERIES = {
    "claims": [
        "link_roles_motor",
        "claimant_third_party",
        "motor_shared_role_list",
        "motor_shared_incident_roles",
        "motor_hire_role_mislinked",
        "motor_hire_contact_without_exposure",
        "hh_orphan_exposure_list",
        "hh_cases_without_exposure",
        "hh_vehicle_situation_list",
    ],
    "claim_contacts": [
        "match_role_rules",
        "motor_non_hire_on_hire_list",
        "hh_orphan_role_list",
    ],
    "incidents": ["motor_case_incident_check"],
    "case_records": [
        "motor_hire_contact_without_exposure",
        "hh_vehicle_situation_list",
    ],
    "exposures_motor": ["motor_hire_without_contact"],
    "selected_risks": ["contact_base"],
    "risk_units": ["contact_base"],
}
CASES = [
    (table, name)
    for table, names in DUPLICATE_PRESERVING_QUERIES.items()
    for name in names
]


@pytest.fixture(scope="module")
def repeated(troubled, tmp_path_factory) -> dict[str, Loaded]:
    """One extract per lookup table, with that table's rows repeated ``DUPLICATE_COUNT`` times.

    The duplicates do not affect the roles.
    """
    extracts = {}
    for table in DUPLICATE_PRESERVING_QUERIES:
        extract = troubled_example()
        if table in ("selected_risks", "risk_units"):
            extract.claim(9, "motor", "Van").contact(90, 44, case=9)
        extract.rows[table] *= DUPLICATE_COUNT
        folder = extract.write(tmp_path_factory.mktemp(table))
        extracts[table] = Loaded(str(folder), troubled.target)
    return extracts


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joining_collapsed_tables_multiplies_duplicate_counts(spark, how):
    left = spark.createDataFrame(
        [(1, "a")] * 7 + [(2, None), (None, "b")] * 4, "key int, x string"
    )
    right = spark.createDataFrame(
        [(1, "c")] * 5 + [(1, None), (None, "d")], "key int, y string"
    )

    with settings(spark, {HOT_KEY_ROWS_KEY: "3"}):
        collapsed = collapse_duplicates_if(True, left, "left"), collapse_duplicates_if(
            True, right, "right"
        )
        joined = expand_duplicates(spread_join(*collapsed, "key", how))

    assert bag(joined) == bag(left.join(right, "key", how))
