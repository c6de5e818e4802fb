"""Save and read report packs: sets of reports that are published atomically."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from claimroles.errors import SchemaError
from claimroles.operators.long_lists import long_lists_aside
from claimroles.plans.report_order import ENTRIES_SUFFIX, sort_report, sort_keys
from claimroles.session import run_concurrently
from claimroles.sources.files import Folder
from claimroles.sources.publishing import Publication, Version
from claimroles.sources.writing import write_with_count

log = logging.getLogger(__name__)

_SHARED = "reports"
_INTERNAL = "internal"
_CONTENTS = "contents"


@dataclass(frozen=True)
class Report:
    """The definition of a single report in a pack."""

    build: Callable[[], DataFrame]
    internal: bool = False
    """Whether the report is for the migration team only and is stored apart from analyst reports."""


@dataclass(frozen=True)
class SavedPack:
    """The saved reports of a completed run."""

    spark: SparkSession
    location: str

    def contents(self) -> DataFrame:
        """Read the manifest, which lists each ``report`` and its saved ``row_count``."""
        return self.spark.read.parquet(f"{self.location}/{_CONTENTS}")

    def report(self, name: str) -> DataFrame:
        """Read a saved report by name."""
        for section in (_SHARED, _INTERNAL):
            folder = Folder(self.spark, f"{self.location}/{section}")
            if name in folder.names():
                return self.spark.read.parquet(folder / name)
        raise SchemaError(f"there is no report {name} in {self.location}")


def get_latest_pack(
    spark: SparkSession, output: str, run: str | None = None
) -> SavedPack | None:
    """Return the latest pack in ``output``, or ``None`` if absent or not from the given ``run``."""
    versioned_folder = Publication(spark, output)
    version = versioned_folder.current()
    if not version.subfolders or run not in (None, version.run):
        return None
    return SavedPack(spark, versioned_folder.folder / version.subfolders[0])


def save_pack(
    spark: SparkSession,
    kind: str,
    reports: Mapping[str, Report],
    output: str,
    run: str | None = None,
    across_files: bool = False,
    verify: Callable[[SavedPack], None] | None = None,
    cell_chars: int | None = None,
) -> SavedPack:
    """Write all reports, then atomically replace any previous pack of the same ``kind``.

    Each file is sorted in its report's declared order; ``across_files`` sorts the report globally,
    at the cost of a shuffle. ``verify`` receives the saved pack and may raise to abort publishing.

    If ``cell_chars`` is set, longer lists move to the overflow table ``<report>_entries``, one row
    per entry, and the original cell holds the ``list_id`` to look up in that table.
    """
    versioned_folder = Publication(spark, output)
    previous_version = versioned_folder.version_to_replace(kind)
    subfolder = versioned_folder.new_subfolder(previous_version)
    pack = SavedPack(spark, versioned_folder.folder / subfolder)

    write_tasks = [
        partial(_save_report, pack, *entry, across_files, cell_chars)
        for entry in reports.items()
    ]
    names, row_counts = zip(
        *(
            saved
            for saved_tables in run_concurrently(spark, write_tasks)
            for saved in saved_tables
        )
    )
    if verify is not None:
        verify(pack)
    row_count_map = map_from_arrays(
        lit(list(names)), lit(list(row_counts)).cast("array<bigint>")
    )
    manifest_df = spark.range(1, numPartitions=1).select(explode(row_count_map))
    manifest_df.toDF("report", "row_count").write.parquet(
        f"{pack.location}/{_CONTENTS}"
    )

    versioned_folder.publish(
        previous_version,
        Version(subfolders=[subfolder], run=run, kind=kind, content=kind),
    )
    log.info("saved the %s in %s", kind, pack.location)
    return pack


def _save_report(
    pack: SavedPack,
    name: str,
    report: Report,
    across_files: bool,
    cell_chars: int | None,
) -> list[tuple[str, int]]:
    """Write a report and its overflow table, if any, and return the name and row count of each."""
    section_path = f"{pack.location}/{_INTERNAL if report.internal else _SHARED}"

    def write_table(table: str, df: DataFrame) -> tuple[str, int]:
        if across_files:
            df = sort_report(table, df)
        elif keys := sort_keys(table):
            df = df.sortWithinPartitions(*keys)
        return table, write_with_count(df, f"{section_path}/{table}")

    if cell_chars is None:
        return [write_table(name, report.build())]
    with long_lists_aside(cell_chars) as overflow:
        tables = {name: report.build(), name + ENTRIES_SUFFIX: overflow.entries()}
    return [write_table(table, df) for table, df in tables.items() if df is not None]
