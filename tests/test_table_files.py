"""Catalog tables: every data file's schema is validated, and streams discover new partitions."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from claimroles.errors import SchemaError
from claimroles.sources.staging import read_staging
from claimroles.streaming.arrivals import read_landing_stream, start_upserts
from tests.helpers import bag

SCHEMA_FAULTS = {
    "is missing": lambda df: df.drop("header_id"),
    "is string": lambda df: df.withColumn("header_id", col("header_id").cast("string")),
}


@pytest.fixture
def contacts(spark, example):
    return read_staging(spark, example.folder).contacts


def create_empty_table(df, name: str, folder, *partition_cols: str):
    """Create an empty table with the schema of ``df`` and return a function that appends to it."""
    df.limit(0).write.partitionBy(*partition_cols).saveAsTable(name, path=str(folder))
    return lambda new_df: new_df.select(
        *df.sparkSession.table(name).columns
    ).write.insertInto(name)


@pytest.mark.parametrize("fault", SCHEMA_FAULTS)
@pytest.mark.parametrize("sound_files", [0, 1])
def test_schema_error_names_the_invalid_file(
    spark, contacts, database, tmp_path, fault, sound_files
):
    folder = str(tmp_path / "the contacts")
    for df in [contacts] * sound_files + [SCHEMA_FAULTS[fault](contacts)]:
        df.write.parquet(folder, mode="append")
    spark.catalog.createTable(
        f"{database}.contacts", folder, "parquet", contacts.schema
    )

    with pytest.raises(SchemaError, match=f"header_id {fault}.*the contacts/part-"):
        read_staging(spark, f"catalog:{database}").open("contacts")


def test_partitions_in_custom_locations_are_validated(
    spark, contacts, database, tmp_path
):
    name = f"{database}.contacts"
    custom_location = str(tmp_path / "elsewhere")
    create_empty_table(contacts, name, tmp_path / "table", "root_case_id")(contacts)
    assert bag(read_staging(spark, f"catalog:{database}").contacts) == bag(contacts)

    contacts.drop("root_case_id", "header_id").write.parquet(custom_location)
    spark.sql(
        f"ALTER TABLE {name} ADD PARTITION (root_case_id=99) LOCATION '{custom_location}'"
    )
    with pytest.raises(SchemaError, match="header_id is missing.*elsewhere"):
        read_staging(spark, f"catalog:{database}").open("contacts")


def test_tables_without_parquet_files_are_read_as_is(
    spark, contacts, example, database
):
    contacts.write.saveAsTable(f"{database}.contacts", "orc")
    claims = read_staging(spark, example.folder).claims
    spark.catalog.createTable(
        f"{database}.claims", source="parquet", schema=claims.schema
    )

    staging = read_staging(spark, f"catalog:{database}")
    assert bag(staging.contacts) == bag(contacts) and staging.claims.isEmpty()


def test_running_stream_discovers_new_partitions(spark, contacts, database, tmp_path):
    name, seen = f"{database}.landing", Counter()
    edge_cases = [
        contacts.withColumn("product", lit(code).cast("string"))
        for code in ("M/%20 ", None)
    ]
    batches = [
        df.withColumn("day", lit(day)) for day, df in enumerate([contacts, *edge_cases])
    ]
    insert = create_empty_table(
        batches[0], name, tmp_path / "the landing", "day", "product"
    )

    stream_df = read_landing_stream(spark, "contacts", f"catalog:{name}")
    query = start_upserts(
        stream_df, lambda df, _: seen.update(bag(df)), tmp_path, "0 seconds"
    )
    try:
        for df in batches:
            query.processAllAvailable()
            insert(df)
        # The first call may return after a file listing that started before the insert finished.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert seen == sum(map(bag, edge_cases), bag(contacts))


def test_invalid_file_in_a_partition_fails_the_stream(
    spark, contacts, database, tmp_path
):
    name, batches = f"{database}.landing", []
    create_empty_table(contacts, name, tmp_path / "landing", "product")(contacts)
    contacts.drop("product", "header_id").write.parquet(
        str(tmp_path / "landing" / "product=x")
    )

    stream_df = read_landing_stream(spark, "contacts", f"catalog:{name}")
    query = start_upserts(
        stream_df, lambda *batch: batches.append(batch), tmp_path, None
    )
    with pytest.raises(StreamingQueryException, match="header_id is missing"):
        query.awaitTermination()
    assert not batches
