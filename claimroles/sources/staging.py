"""The twelve staging tables of an extract, each validated against its declared schema."""

import hashlib
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from claimroles.operators.groups import union_by_name
from claimroles.operators.sizing import get_source_files
from claimroles.operators.skew import HotKeys, collapse_duplicates_if
from claimroles.session import run_concurrently
from claimroles.sources.crowding import DUPLICATE_KEY, profile_key_skew
from claimroles.sources.locations import Locations
from claimroles.sources.reading import read_with_schema
from claimroles.sources.schemas import STAGING_SCHEMAS, TIMESTAMP

DATED_TABLES = ("contacts", "exposures_motor", "exposures_household")


class Staging:
    """The input tables for every job.

    Each table is loaded lazily and only once, so a job requires only the tables it reads and
    all of its steps see the same files.
    """

    claims: DataFrame
    contacts: DataFrame
    claim_contacts: DataFrame
    headers: DataFrame
    exposures_motor: DataFrame
    exposures_household: DataFrame
    incidents: DataFrame
    selected_risks: DataFrame
    risk_units: DataFrame
    case_records: DataFrame
    role_rules: DataFrame
    code_lists: DataFrame

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = load_table
        self._tables: dict[str, DataFrame] = {}
        self._crowding: dict[str, dict[str, HotKeys | None]] = {}
        self._sampling = {name: Lock() for name in STAGING_SCHEMAS}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STAGING_SCHEMAS:
            raise AttributeError(f"there is no staging table {name}")
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared columns, loading it on first use."""
        if name not in self._tables:
            self._tables.setdefault(name, self._open_table(name))
        return self._tables[name]

    def open(self, *names: str) -> None:
        """Eagerly load and validate tables so that a job fails fast on invalid input."""
        unloaded = [name for name in names if name not in self._tables]
        run_concurrently(self.spark, [partial(self.table, name) for name in unloaded])

    def all_exposures(self, *columns: str) -> DataFrame:
        """Select columns from both products' exposures. Motor-only ones are null for household."""
        return union_by_name([self.exposures_motor, self.exposures_household]).select(
            *columns
        )

    def hot_keys(self, table: str, column: str) -> HotKeys | None:
        """Return a column's skewed values, such as a block claim. Each table is sampled only once."""
        with self._sampling[table]:
            if table not in self._crowding:
                self._crowding[table] = profile_key_skew(table, self.table(table))
        return self._crowding[table][column]

    def has_many_copies(self, table: str) -> bool:
        """Return whether any row appears duplicated enough to justify a shuffle to deduplicate."""
        return self.hot_keys(table, DUPLICATE_KEY) is not None

    def counted(self, table: str, df: DataFrame) -> DataFrame:
        """Collapse duplicates in ``df`` if its source table is heavily duplicated.

        Call ``expand_duplicates`` on the final result to restore them.
        """
        return collapse_duplicates_if(self.has_many_copies(table), df, table)

    def fingerprint(
        self, names: Collection[str] = tuple(STAGING_SCHEMAS)
    ) -> str | None:
        """Return a hash that changes whenever a file in these tables is added, removed or rewritten.

        The hash also covers the query plans, so it reflects changes such as a new view definition.
        Returns ``None`` if any table has a non-file source, where changes could go undetected.
        """
        self.open(*names)
        tables = [self.table(name) for name in names]
        scans = [get_source_files(table) for table in tables]
        if None in scans:
            return None
        paths = {
            unquote(path)
            for table_scans in scans
            for scan in table_scans
            for path in scan
        }
        files_df = self.spark.read.load(sorted(paths), "binaryFile")
        files_hash = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        plans = [
            t._jdf.queryExecution().optimizedPlan().canonicalized().toString()
            for t in tables
        ]
        return hashlib.sha256(repr([files_hash, scans, plans]).encode()).hexdigest()[
            :24
        ]

    def replace(self, **tables: DataFrame) -> "Staging":
        """Return a copy of this extract with the given tables replaced."""
        staging = Staging(self.spark, self.table)
        staging._tables.update(tables)
        return staging

    def as_of(self, cutoff: datetime) -> "Staging":
        """Return the extract without contacts and exposures created at or after ``cutoff``."""
        before_cutoff = col("created_at").isNull() | ~created_since(cutoff)
        return self.replace(
            **{name: self.table(name).where(before_cutoff) for name in DATED_TABLES}
        )


def created_since(cutoff: datetime) -> Column:
    """Return a predicate for rows created at or after ``cutoff``, in the legacy system's time."""
    return col("created_at") >= lit(cutoff.isoformat()).cast(TIMESTAMP)


def read_staging(spark: SparkSession, location: str | Locations) -> Staging:
    """Read an extract from a folder with one ``<table>.parquet`` file or folder per table.

    Pass ``catalog:<database>`` to read the tables from that database instead, or ``Locations`` to
    set a folder or database for each table.
    """
    locations = (
        location if isinstance(location, Locations) else Locations(str(location))
    )
    sources = locations.sources(spark)

    def load_table(name: str) -> DataFrame:
        return read_with_schema(spark, name, sources[name], STAGING_SCHEMAS[name])

    return Staging(spark, load_table)
