"""Register an extract in a catalog database, as external tables or as a bucketed copy."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from claimroles.errors import SettingError
from claimroles.session import run_concurrently
from claimroles.sources.catalog import CatalogTable, Layout, create_database
from claimroles.sources.locations import Locations
from claimroles.sources.reading import CATALOG_PREFIX
from claimroles.sources.schemas import STAGING_SCHEMAS
from claimroles.sources.staging import Staging, read_staging

# Join keys of the load's largest tables. Exposures are not bucketed: they are aggregated by case
# first, and a single task would have to read the whole skewed bucket of a placeholder case.
BUCKET_KEYS = {
    "contacts": ("root_case_id",),
    "claims": ("root_case_id",),
    "claim_contacts": ("contact_id", "claim_id"),
    "headers": ("header_id",),
    "risk_units": ("policy_key", "risk_id"),
}


def register_tables(
    spark: SparkSession, folder: str, database: str, tables: Iterable[str]
) -> str:
    """Validate an extract's tables, register them in a database and return its catalog location.

    The tables are external, so no data is copied and dropping one does not delete its files. If
    any table name already exists, ``SettingError`` is raised before any table is registered.
    """
    qualified_names = {table: f"{database}.{table}" for table in tables}
    read_staging(spark, folder).open(*qualified_names)
    create_database(spark, database)
    if existing_tables := [
        name for name in qualified_names.values() if spark.catalog.tableExists(name)
    ]:
        raise SettingError(f"the catalog already has {', '.join(existing_tables)}")
    source_paths = Locations(str(folder)).sources(spark)
    for table, name in qualified_names.items():
        spark.catalog.createTable(
            name, source_paths[table], "parquet", STAGING_SCHEMAS[table]
        )
    return CATALOG_PREFIX + database


def bucket_extract(
    staging: Staging, database: str, num_buckets: int | None = None
) -> str:
    """Copy an extract to a database, bucketed by ``BUCKET_KEYS``, and return its catalog location.

    The copy shuffles the bucketed tables once, so every load from it avoids that shuffle. Each
    join runs ``num_buckets`` tasks, which defaults to the session's shuffle partition count. Tables
    are replaced independently, so rerun an interrupted copy before loading.
    """
    spark = staging.spark
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging.open(*STAGING_SCHEMAS)
    create_database(spark, database)

    copy_tasks = []
    for name, schema in STAGING_SCHEMAS.items():
        bucket_keys = BUCKET_KEYS.get(name)
        layout = (
            Layout(bucket_by=bucket_keys, buckets=num_buckets)
            if bucket_keys
            else Layout()
        )
        table = CatalogTable(spark, f"{database}.{name}", layout)
        table.check_replaceable(schema)
        copy_tasks.append(partial(table.replace, staging.table(name)))
    run_concurrently(spark, copy_tasks)
    return CATALOG_PREFIX + database
