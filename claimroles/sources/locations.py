"""Resolve each staging table to a folder or to a database in the session catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from claimroles.errors import SettingError
from claimroles.sources.publishing import Publication
from claimroles.sources.reading import CATALOG_PREFIX
from claimroles.sources.schemas import STAGING_SCHEMAS

# Copied unchanged from the legacy system. The other tables are derived by earlier migration steps.
RAW_TABLES = ("headers", "selected_risks", "risk_units")


@dataclass(frozen=True)
class Locations:
    """A ``default`` staging location with per-table overrides.

    A location is ``catalog:<database>``, a folder with one ``<table>.parquet`` file or folder per
    table, or a versioned folder where one of this library's jobs publishes such tables.
    """

    default: str
    by_table: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_tables := sorted(set(self.by_table).difference(STAGING_SCHEMAS)):
            raise SettingError(f"there is no staging table {', '.join(unknown_tables)}")

    def with_tables(self, location: str, *tables: str) -> "Locations":
        """Return a copy that overrides the location of the given tables."""
        return Locations(
            self.default, {**self.by_table, **dict.fromkeys(tables, location)}
        )

    def sources(self, spark: SparkSession) -> dict[str, str]:
        """Map each table to its file, folder or ``catalog:`` name.

        Each versioned folder is resolved once, so all of its tables come from the same version.
        """
        locations = {
            table: self.by_table.get(table, self.default) for table in STAGING_SCHEMAS
        }
        folders = {
            location
            for location in locations.values()
            if not location.startswith(CATALOG_PREFIX)
        }
        resolved = {
            folder: _resolve_current_folder(spark, folder) for folder in folders
        }
        return {
            table: (
                f"{resolved[location]}/{table}.parquet"
                if location in folders
                else f"{location}.{table}"
            )
            for table, location in locations.items()
        }


def _resolve_current_folder(spark: SparkSession, folder: str) -> str:
    versioned_folder = Publication(spark, folder)
    subfolders = versioned_folder.current().subfolders
    return versioned_folder.folder / subfolders[0] if subfolders else folder
