"""Deduplicate exposure rows and quarantine conflicting ones so that the load can run."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from claimroles.assessment.conflicts import (
    CLEAN,
    contested_keys,
    versions_of,
    add_conflict_status,
)
from claimroles.domain import PRODUCTS
from claimroles.errors import ReconciliationError, SettingError
from claimroles.operators.groups import union_by_name
from claimroles.session import run_concurrently
from claimroles.sources.publishing import Publication, Version
from claimroles.sources.schemas import STAGING_SCHEMAS
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import Staging, read_staging

log = logging.getLogger(__name__)

EXPOSURE_TABLES = {f"exposures_{product.name}": product.name for product in PRODUCTS}
QUARANTINE, VERSIONS = "quarantine", "versions"

_OUTPUT_KIND = "cleaned exposures"


@dataclass(frozen=True)
class CleanedExposures:
    """The output of a completed run: both exposure tables, ``quarantine`` and ``versions``."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read an output table by name."""
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")

    def account(self) -> DataFrame:
        """Count the clean, dropped and quarantined rows per product, from the saved tables."""
        dropped_copies = when(col("status") == CLEAN, col("copies") - 1)
        count_dfs = [
            *(
                self.table(name).select(
                    lit(product).alias("product"), lit(1).alias("clean")
                )
                for name, product in EXPOSURE_TABLES.items()
            ),
            self.table(VERSIONS).select(
                "product", dropped_copies.alias("dropped_copies")
            ),
            self.table(QUARANTINE).select("product", lit(1).alias("quarantined")),
        ]
        counts_df = union_by_name(count_dfs).fillna(0)
        return counts_df.groupBy("product").sum().toDF(*counts_df.columns)


def clean_exposures(staging: Staging, output: str) -> CleanedExposures:
    """Write exposure tables that pass the load's duplicate key check, and quarantine conflicts.

    ``output`` receives both exposure tables with one row per clean version, ``quarantine`` with
    every row of the other versions, and ``versions`` with each version's row count and status.
    They replace the previous output atomically, and only after row count reconciliation and the
    key check have passed. To load from them, set ``output`` as the location of the two exposure
    tables. The input tables are not modified.
    """
    spark = staging.spark
    staging.open(*EXPOSURE_TABLES)
    versioned_folder = Publication(spark, output)
    previous_version = versioned_folder.version_to_replace(_OUTPUT_KIND)
    if any(f"{table}.parquet" in versioned_folder.folder for table in STAGING_SCHEMAS):
        raise SettingError(f"{output} holds an extract, not {_OUTPUT_KIND}")
    subfolder = versioned_folder.new_subfolder(previous_version)
    cleaned = CleanedExposures(spark, versioned_folder.folder / subfolder)

    with Scratch(spark) as scratch:
        write_tasks = [
            partial(df.write.parquet, f"{cleaned.location}/{name}.parquet")
            for name, df in _split_clean_and_quarantined(staging, scratch).items()
        ]
        run_concurrently(spark, write_tasks)
    run_concurrently(
        spark,
        [
            partial(_reconcile_row_counts, staging, cleaned),
            partial(_check_unique_keys, cleaned),
        ],
    )

    versioned_folder.publish(
        previous_version,
        Version(subfolders=[subfolder], kind=_OUTPUT_KIND, content=_OUTPUT_KIND),
    )
    log.info("saved the %s in %s", _OUTPUT_KIND, cleaned.location)
    return cleaned


def _split_clean_and_quarantined(
    staging: Staging, scratch: Scratch
) -> dict[str, DataFrame]:
    """Build the output tables, keyed by name.

    The input is shuffled once, to deduplicate it. The set of conflicting keys is small.
    """
    deduplicated_dfs = scratch.keep_all(
        *(versions_of(staging.table(name)) for name in EXPOSURE_TABLES)
    )
    deduplicated_staging = staging.replace(
        **dict(zip(EXPOSURE_TABLES, deduplicated_dfs))
    )
    conflicting_keys_df = scratch.keep(contested_keys(deduplicated_staging))

    def classify_exposures(source: Staging, name: str) -> DataFrame:
        df = add_conflict_status(source.table(name), name, conflicting_keys_df)
        return df.select(lit(EXPOSURE_TABLES[name]).alias("product"), "*")

    is_clean = col("status") == CLEAN
    versions_by_table = {
        name: classify_exposures(deduplicated_staging, name) for name in EXPOSURE_TABLES
    }
    return {
        VERSIONS: union_by_name(versions_by_table.values()),
        QUARANTINE: union_by_name(
            classify_exposures(staging, name) for name in EXPOSURE_TABLES
        ).where(~is_clean),
        **{
            name: df.where(is_clean).select(*STAGING_SCHEMAS[name].names)
            for name, df in versions_by_table.items()
        },
    }


def _reconcile_row_counts(staging: Staging, cleaned: CleanedExposures) -> None:
    totals_by_product = {
        product: sum(counts) for product, *counts in cleaned.account().collect()
    }
    for name, product in EXPOSURE_TABLES.items():
        if (input_count := staging.table(name).count()) != (
            accounted_count := totals_by_product.get(product, 0)
        ):
            raise ReconciliationError(
                f"{name} has {input_count} rows, but {accounted_count} are accounted for"
            )


def _check_unique_keys(cleaned: CleanedExposures) -> None:
    if duplicate := contested_keys(
        read_staging(cleaned.spark, cleaned.location)
    ).first():
        raise ReconciliationError(
            f"{duplicate.check_name} {duplicate.key_value} is still on several rows"
        )
