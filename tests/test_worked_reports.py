"""Check each report against expected rows calculated by hand, independently of the SQL definitions.

The files in ``expected`` contain one block per report, separated by blank lines. Each block lists the
report name with an optional filter condition, the columns to compare, and the expected rows. A dash
represents null, and IDs are written without their prefixes.
"""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from claimroles.cli import REPORTS

ID_PREFIX = re.compile("mig:(motor_?|HH_|hh(?!-))")


class ExpectedReport(NamedTuple):
    extract: str
    condition: str
    columns: list[str]
    rows: list[list[str]]


def read_expectations() -> dict[str, ExpectedReport]:
    expectations = {}
    for file in sorted(Path(__file__).with_name("expected").glob("*.txt")):
        for block in file.read_text().strip().split("\n\n"):
            header, *lines = block.splitlines()
            name, _, condition = header.partition(" where ")
            columns, *rows = (re.split(" {2,}", line) for line in lines)
            expectations[name] = ExpectedReport(
                file.stem, condition or "true", columns, rows
            )
    return expectations


EXPECTED = read_expectations()


@pytest.fixture(scope="module")
def results(spark, example, troubled):
    def run_report(name):
        expected, query = EXPECTED[name], REPORTS[name]
        extract = {"worked_example": example, "troubled_example": troubled}[
            expected.extract
        ]
        accepts_target = "target" in inspect.signature(query).parameters
        report_df = query(
            spark,
            extract.folder,
            **({"target": extract.target} if accepts_target else {})
        )
        return [
            ["-" if value is None else ID_PREFIX.sub("", str(value)) for value in row]
            for row in report_df.where(expected.condition)
            .select(*expected.columns)
            .collect()
        ]

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert sorted(results[name].result()) == sorted(EXPECTED[name].rows)
