"""Session catalog tables that are refreshed atomically and can be read with plain SQL.

``INSERT OVERWRITE`` deletes the old rows before it writes the new ones. Instead, a refresh writes
a new folder under the database location, then points the table at it with a single ``ALTER``
statement. The catalog entry is the only record of the current version, so an interrupted refresh
has no effect, and queries that are still reading the old folder complete normally.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from claimroles.errors import ConcurrentWriteError, SettingError
from claimroles.sources.files import Folder
from claimroles.sources.table_files import TableFiles
from claimroles.sources.writing import parquet_writer

_SOURCE_FOLDER_PROPERTY = "claimroles.follows"


@dataclass(frozen=True)
class Layout:
    """A table's storage layout. With ``bucket_by``, rows are bucketed and sorted by that key."""

    file_format: str = "parquet"
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0


class CatalogTable:
    """The table or view ``[database.]name``. The database must exist, but the table need not."""

    def __init__(self, spark: SparkSession, name: str, layout: Layout = Layout()):
        self._spark, self._layout = spark, layout
        database, _, table = _validate_name(name).rpartition(".")
        database = database or spark.catalog.currentDatabase()
        if not spark.catalog.databaseExists(database):
            raise SettingError(f"there is no database {database}")
        self.name = f"{database}.{table}"
        self.home = f"{spark.catalog.getDatabase(database).locationUri}/{table.lower()}"
        self._versions = Folder(spark, f"{self.home}.versions")

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._spark.table(self.name)

    def check_replaceable(self, schema: StructType) -> None:
        """Raise ``SettingError`` unless the table is absent or matches this schema and layout."""
        metadata = self._entry()
        if not metadata:
            return
        if folder := _get_source_folder(metadata):
            raise SettingError(
                f"{self.name} follows {folder}, and changes only with that"
            )
        actual_columns = [(column.name, column.dataType) for column in self._columns()]
        if sorted(actual_columns) != sorted(
            (f.name, f.dataType.simpleString()) for f in schema
        ):
            raise SettingError(
                f"{self.name} has other columns than {schema.simpleString()}"
            )
        if metadata["type"] == "VIEW":
            layout = Layout()
        else:
            bucket_spec = tuple(metadata.get("bucket_columns", ())), metadata.get(
                "num_buckets", 0
            )
            layout = Layout(metadata["provider"].lower(), *bucket_spec)
        if layout != self._layout or metadata.get("partition_columns"):
            raise SettingError(
                f"{self.name} is partitioned or not stored as {self._layout}"
            )

    def replace(
        self,
        df: DataFrame,
        run: str | None = None,
        variant: str = "",
        after: str | None = None,
    ) -> None:
        """Create the table, or overwrite the table or view. ``df`` may be derived from it.

        ``run`` and ``variant`` are encoded in the folder name, so they change atomically with the
        data. Raises ``ConcurrentWriteError`` if another job has refreshed the table during the
        write, or since the ``state`` passed as ``after`` was read.
        """
        self.check_replaceable(df.schema)
        after = self.state() if after is None else after
        location = (
            self._versions
            / f"v{uuid4().hex[:12]}{variant and '_' + variant}{_format_run_suffix(run)}"
        )
        self._write(df, location)
        if self.state() != after:
            raise ConcurrentWriteError(f"another job has refreshed {self.name}")
        self._switch_to(location, df)

    def state(self) -> str:
        """Return the view text or table location (empty if absent). Every refresh changes it."""
        metadata = self._entry()
        return metadata.get("view_text") or metadata.get("location", "")

    def variant(self) -> str | None:
        """Return the variant that the current rows were written with, if any."""
        match = re.search(r"\.versions/v[0-9a-f]{12}_(\w+)", self.state())
        return match and match[1]

    def is_from(self, run: str) -> bool:
        """Check whether ``run`` wrote the current rows."""
        return _format_run_suffix(run) in self.state()

    def folders(self) -> dict[str, bool]:
        """Map each version folder to whether it is the current one."""
        current_state = self.state()
        return {
            self._versions / name: name in current_state
            for name in sorted(self._versions.names())
        }

    def landing(self) -> TableFiles:
        """Return where inserts add Parquet files; raise ``SettingError`` if not a single folder."""
        self._spark.catalog.refreshTable(self.name)
        files = TableFiles.of(self.read())
        if files is None or self._entry()["type"] == "VIEW":
            raise SettingError(f"{self.name} is no Parquet table")
        if any(self.folders().values()):
            raise SettingError(
                f"{self.name} moves with each refresh, so no stream can follow it"
            )
        if not files.lie_together():
            raise SettingError(f"{self.name} has partitions outside {files.location}")
        return files

    def followed_folder(self) -> str | None:
        """Return the source folder if this is a view created by ``follow``, otherwise ``None``."""
        return _get_source_folder(self._entry())

    def follow(self, folder: str, view_sql: str) -> None:
        """Create or redefine the view as ``view_sql``, a query over ``folder``."""
        if self._spark.catalog.tableExists(self.name):
            self._spark.sql(f"ALTER VIEW {self.name} AS {view_sql}")
        else:
            # Hex-encode the path, since Spark redacts properties containing words such as "token".
            properties_clause = f"TBLPROPERTIES ('{_SOURCE_FOLDER_PROPERTY}' = '{folder.encode().hex()}')"
            self._spark.sql(
                f"CREATE VIEW {self.name} {properties_clause} AS {view_sql}"
            )

    def _write(self, df: DataFrame, location: str) -> None:
        layout = self._layout
        if not layout.bucket_by:
            writer = parquet_writer(df) if layout.file_format == "parquet" else df.write
            writer.save(location, layout.file_format)
            return
        # Rebalancing writes one file per bucket, but can split a skewed bucket across tasks.
        bucket_id = pmod(F.hash(*layout.bucket_by), lit(layout.buckets))
        rebalanced_df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        writer = rebalanced_df.write.bucketBy(layout.buckets, *layout.bucket_by).sortBy(
            *layout.bucket_by
        )
        # Bucketed writes require a named table. Dropping an external table leaves its files intact.
        temp_table = f"{self.name}_draft_{uuid4().hex[:12]}"
        writer.saveAsTable(temp_table, layout.file_format, path=location)
        self._spark.sql(f"DROP TABLE {temp_table}")

    def _switch_to(self, location: str, df: DataFrame) -> None:
        metadata, layout = self._entry(), self._layout
        if metadata.get("type") == "VIEW":
            columns = quote_identifiers([column.name for column in self._columns()])
            parquet_source = f"parquet.{quote_identifiers([location])}"
            self._spark.sql(
                f"ALTER VIEW {self.name} AS SELECT {columns} FROM {parquet_source}"
            )
        elif metadata:
            self._spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(location)}"
            )
        else:
            columns = ", ".join(
                f"{quote_identifiers([name])} {dtype}" for name, dtype in df.dtypes
            )
            bucket_cols = quote_identifiers(layout.bucket_by)
            bucket_clause = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {layout.buckets} BUCKETS"
            self._spark.sql(
                f"CREATE TABLE {self.name} ({columns}) USING {_validate_name(layout.file_format)} "
                f"{bucket_clause if bucket_cols else ''} LOCATION {_quote_literal(location)}"
            )

    def _columns(self) -> list:
        return self._spark.catalog.listColumns(self.name)

    def _entry(self) -> dict:
        if not self._spark.catalog.tableExists(self.name):
            return {}
        [(metadata_json,)] = self._spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        return json.loads(metadata_json)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. ``location`` defaults to the warehouse directory."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_validate_name(name)} {location_clause}")


def quote_identifiers(identifiers: Sequence[str]) -> str:
    """Backtick-quote names or paths for SQL and join them with commas."""
    return ", ".join(
        "`" + identifier.replace("`", "``") + "`" for identifier in identifiers
    )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise SettingError(
            f"{name!r} is no name made of letters, digits, underscores and dots"
        )
    return name


def _format_run_suffix(run: str | None) -> str:
    return f"-{run}-run" if run else ""


def _get_source_folder(metadata: dict) -> str | None:
    return (
        bytes.fromhex(
            metadata.get("table_properties", {}).get(_SOURCE_FOLDER_PROPERTY, "")
        ).decode()
        or None
    )


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
