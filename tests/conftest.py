"""Shared fixtures: the Spark session and the test extracts."""

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from claimroles.cli import main
from claimroles.roles import increments
from claimroles.session import DEFAULT_SETTINGS, ROLE_CACHE
from claimroles.sources.catalog import create_database
from tests.extracts import make_messy_extract, troubled_example, worked_example
from tests.helpers import Loaded


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=DEFAULT_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone far from UTC to expose any time zone shift in the legacy timestamps.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a CLI command and returns its exit code and captured output."""

    def run_command(command: str) -> tuple[int, str]:
        exit_code = main(command.split())
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    yield run_command
    spark.conf.unset(ROLE_CACHE)


@pytest.fixture
def database(spark, tmp_path):
    """Create a database whose location needs quoting, and return its name."""
    name = f"db_{uuid4().hex}"
    create_database(spark, name, str(tmp_path / "the team's data"))
    return name


@pytest.fixture(params=[0, float("inf")], ids=["whole lookups", "narrowed lookups"])
def with_and_without_narrowing(request, monkeypatch):
    """Run without and with lookup pruning, by treating every increment as large, then small."""
    monkeypatch.setattr(increments, "SMALL_SHARE", request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir, tmp_path_factory) -> Loaded:
    """A realistic extract and its loaded roles."""
    return Loaded.of(
        spark, data_dir / "sf0.01", tmp_path_factory.mktemp("sample_roles")
    )


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> Loaded:
    """An extract with many nulls, duplicates and key collisions, and the roles it would load."""
    folder = make_messy_extract().write(tmp_path_factory.mktemp("messy"))
    return Loaded.of(spark, folder, tmp_path_factory.mktemp("messy_roles"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> Loaded:
    """Two claims that are small enough to verify by hand, and their loaded roles."""
    folder = worked_example().write(tmp_path_factory.mktemp("example"))
    return Loaded.of(spark, folder, tmp_path_factory.mktemp("example_roles"))


@pytest.fixture(scope="session")
def troubled(spark, tmp_path_factory) -> Loaded:
    """Four claims covering each data quality issue the reports detect, and their loaded roles."""
    folder = troubled_example().write(tmp_path_factory.mktemp("troubled"))
    return Loaded.of(spark, folder, tmp_path_factory.mktemp("troubled_roles"))
