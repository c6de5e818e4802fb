"""Tests that reports are globally sorted across evenly sized files, even with many ties."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimroles.operators.ordering import with_row_index
from claimroles.plans.packs import Report, save_pack
from tests.helpers import (
    FIXED_PARTITIONS,
    bag,
    counting_jobs,
    largest_task_share,
    settings,
)

ROWS = 60_000
MANY_FILES = FIXED_PARTITIONS | {"spark.sql.shuffle.partitions": "40"}
CLAIM_ORDERED_REPORT = "motor_hire_without_contact"


@pytest.mark.parametrize(
    "exposure", ["id", "if(id % 3 = 0, 0, id)"], ids=["ties", "exact copies"]
)
def test_hot_claim_ref_is_split_across_sorted_files(spark, tmp_path, exposure):
    df = spark.range(ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'ref5 block' WHEN id > 100 THEN 'ref' || id END AS claim_ref",
        f"{exposure} AS exposure_id",
    )

    with settings(spark, MANY_FILES):
        reports = {CLAIM_ORDERED_REPORT: Report(lambda: df)}
        pack = save_pack(spark, "reports", reports, str(tmp_path), across_files=True)
        assert largest_task_share(df.orderBy("claim_ref")) >= 1 / 3

    part_files = sorted(
        Path(pack.location, "reports", CLAIM_ORDERED_REPORT).glob("*.parquet")
    )
    refs_by_file = [
        pq.read_table(path)["claim_ref"].fill_null("").to_pylist()
        for path in part_files
    ]
    assert sum(refs_by_file, []) == sorted(sum(refs_by_file, []))
    assert max(map(len, refs_by_file)) < 2 * ROWS / 40
    assert sum("ref5 block" in claim_refs for claim_refs in refs_by_file) > 10
    assert bag(pack.report(CLAIM_ORDERED_REPORT)) == bag(df)
    assert dict(pack.contents().collect()) == {CLAIM_ORDERED_REPORT: ROWS}


@pytest.mark.parametrize("n_rows", [0, 5000])
def test_row_index_is_contiguous_across_partitions(spark, n_rows):
    df = spark.range(n_rows).selectExpr("nullif(if(id % 2 = 0, 7, id % 100), 1) AS key")

    with settings(spark, MANY_FILES):
        indexed_rows = with_row_index(df, "key").orderBy("position").collect()

    assert [row.position for row in indexed_rows] == list(range(n_rows))
    assert [row.key for row in indexed_rows] == [
        row.key for row in df.orderBy("key").collect()
    ]


def test_save_pack_runs_one_job_per_report_plus_one_for_contents(spark, tmp_path):
    reports = {f"report_{n}": Report(lambda n=n: spark.range(n)) for n in range(5)}

    with counting_jobs(spark) as get_job_count:
        pack = save_pack(spark, "reports", reports, str(tmp_path))

    assert get_job_count() == len(reports) + 1
    assert dict(pack.contents().collect()) == {f"report_{n}": n for n in range(5)}
