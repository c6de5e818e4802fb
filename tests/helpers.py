"""Helpers for comparing results, inspecting query plans and forcing large-data code paths."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from claimroles.definitions import build_standalone_sql
from claimroles.operators.skew import HOT_KEY_ROWS_KEY
from claimroles.roles.assembly import build_stored_roles
from claimroles.roles.policies import OWN_CASE
from claimroles.roles.target import role_table
from claimroles.sources.schemas import STAGING_SCHEMAS
from claimroles.sources.staging import DATED_TABLES, read_staging

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_TABLE_CONF = {**NO_BROADCAST, HOT_KEY_ROWS_KEY: "3"}
FIXED_PARTITIONS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.enabled": "false",
    HOT_KEY_ROWS_KEY: "1000",
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_args, **_kwargs):
    raise Stopped


@dataclass(frozen=True)
class Loaded:
    """An extract's folder, and a target loaded with its roles under the own-case policy."""

    folder: str
    target: str

    @classmethod
    def of(cls, spark: SparkSession, folder: Path | str, target: Path) -> "Loaded":
        role_table(spark, str(target)).replace(
            build_stored_roles(read_staging(spark, folder), OWN_CASE)
        )
        return cls(str(folder), str(target))


def bag(rows: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect()))


def run_sql(
    folder: str, sql: str, cutoff: str | None = None
) -> duckdb.DuckDBPyConnection:
    """Run SQL over an extract in DuckDB, excluding rows created at or after ``cutoff`` if given."""
    connection = duckdb.connect()
    for table in STAGING_SCHEMAS:
        apply_cutoff = cutoff and table in DATED_TABLES
        predicate = (
            f"created_at IS NULL OR created_at < TIMESTAMP '{cutoff}'"
            if apply_cutoff
            else "true"
        )
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet' WHERE {predicate}"
        )
    return connection.execute(sql)


def get_reference_rows(folder: str, name: str, cutoff: str | None = None) -> Counter:
    """Return a dataset's expected rows by running its SQL definition."""
    return Counter(run_sql(folder, build_standalone_sql(name), cutoff).fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text; after ``collect``, this is the final adaptive plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_downstream_operators(table: str, rows: DataFrame) -> list[list[str]]:
    """For each scan of a table, return the names of its downstream operators, in order."""

    def walk(node, ancestors: list[str]) -> Iterator[list[str]]:
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan") and f"/{table}.parquet" in node.simpleString(100):
            yield ancestors
        for index in range(children.size()):
            yield from walk(children.apply(index), [name, *ancestors])

    with settings(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = rows._jdf.queryExecution().executedPlan()
        return list(
            walk(plan.initialPlan() if "Adaptive" in plan.nodeName() else plan, [])
        )


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage.

    Every column is read, or Spark would optimize away the joins being measured.
    """
    partition_ids_df = rows.select(spark_partition_id(), F.hash("*"))
    partition_sizes = Counter(
        partition_id for partition_id, _ in partition_ids_df.collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_broadcast_row_counts(rows: DataFrame) -> list[int]:
    """Execute the query and return the row count of each broadcast."""
    return get_operator_metrics(rows, "BroadcastExchange", "numOutputRows")


def get_shuffle_row_counts(rows: DataFrame) -> list[int]:
    """Execute the query and return the row count of each shuffle."""
    return get_operator_metrics(rows, "Exchange", "shuffleRecordsWritten")


def get_operator_metrics(rows: DataFrame, operator_name: str, metric: str) -> list[int]:
    """Execute the query and return a metric for each plan operator with the given name."""

    def walk(node) -> Iterator[int]:
        name, children = node.nodeName(), node.children()
        if name == operator_name:
            yield node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        if name.endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(children.size()):
            yield from walk(children.apply(index))

    rows.collect()
    return list(walk(rows._jdf.queryExecution().executedPlan()))


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that, after the block exits, returns how many Spark jobs it started."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()


def snapshot_files(folder: Path | str) -> dict[Path, bytes]:
    """Map every file under a folder to its contents, for asserting that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
