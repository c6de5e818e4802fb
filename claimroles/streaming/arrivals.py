"""Stream extract files from a landing folder and process each micro-batch."""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimroles.sources.catalog import CatalogTable
from claimroles.sources.files import Folder
from claimroles.sources.footers import FileSchemaValidator
from claimroles.sources.reading import CATALOG_PREFIX, read_with_schema
from claimroles.sources.schemas import STAGING_SCHEMAS
from claimroles.sources.scratch import Scratch, scratch_scope

SOURCE_FILE = "_source_file"


def read_landing_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream of one staging table's rows.

    One existing file is validated against the declared schema, so a wrong folder fails fast. The
    ``SOURCE_FILE`` column lets ``start_upserts`` validate each file with its micro-batch, so a
    restart does not have to reopen every file that earlier runs processed.

    ``catalog:<table>`` resolves to the location of a table that other jobs only append to. It may
    be partitioned by declared columns or by others, such as the delivery date. Partitions added
    under its location while the stream is running are also picked up.
    """
    declared_schema = read_schema = file_schema = STAGING_SCHEMAS[table]
    if folder.startswith(CATALOG_PREFIX):
        read_with_schema(spark, table, folder, declared_schema, every_file=False)
        layout = CatalogTable(spark, folder.removeprefix(CATALOG_PREFIX)).landing()
        folder, file_schema = layout.location, layout.stored(declared_schema)
        # Batches have partition columns last, and must match a stream that started with no files.
        read_schema = StructType([*file_schema, *layout.partitioning])
    elif any(not name.startswith((".", "_")) for name in Folder(spark, folder).names()):
        read_with_schema(spark, table, folder, declared_schema, every_file=False)
    reader = spark.readStream.schema(read_schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_metadata = {"landing": [table, folder, *file_schema.names]}
    source_file_col = col("_metadata.file_path").alias(
        SOURCE_FILE, metadata=source_metadata
    )
    return reader.parquet(folder).select(*declared_schema.names, source_file_col)


def start_upserts(
    stream: DataFrame,
    upsert: Callable[[DataFrame, int], None],
    target: str,
    trigger_interval: str | None,
    sources: Sequence[DataFrame] = (),
    aggregate: Callable[..., DataFrame] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``upsert`` with each micro-batch and its batch ID.

    The query runs every ``trigger_interval``; with ``None`` it processes the backlog and stops. A
    file with a schema mismatch fails the query before its batch is upserted. If the stream is a
    union of several ``read_landing_stream`` results, pass them as ``sources``. The checkpoint is
    stored inside the target, so the two cannot be moved or restored separately.

    If ``aggregate(batch, *more_keys)`` is given, ``upsert`` receives its materialized result
    instead, and the batch itself is read only once.
    """
    file_streams = [df for df in sources or [stream] if SOURCE_FILE in df.columns]
    source_specs = [df.schema[SOURCE_FILE].metadata["landing"] for df in file_streams]

    def validate_and_upsert(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession) as scratch:
            try:
                df, files = _collect_source_files(batch_df, aggregate, scratch)
            except (Py4JJavaError, PySparkException) as error:
                # Most type mismatches fail the read, whose error names the file but not the table.
                failed_files = re.findall(r"while reading file (\S+)\. ", str(error))[
                    :1
                ]
                _check_files(stream.sparkSession, failed_files, source_specs)
                raise
            _check_files(stream.sparkSession, files, source_specs)
            upsert(df.drop(SOURCE_FILE), batch_id)

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream.writeStream.foreachBatch(validate_and_upsert)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def _collect_source_files(
    batch_df: DataFrame, aggregate: Callable[..., DataFrame] | None, scratch: Scratch
) -> tuple[DataFrame, list[str]]:
    """Return the batch, or its materialized aggregate, and the URIs of its source files."""
    if SOURCE_FILE not in batch_df.columns:
        return (
            batch_df if aggregate is None else scratch.keep(aggregate(batch_df))
        ), []
    if aggregate is None:
        return batch_df, [
            uri for (uri,) in batch_df.select(SOURCE_FILE).dropna().distinct().collect()
        ]
    per_file_df = aggregate(batch_df, SOURCE_FILE)
    aggregated_df, metrics = scratch.keep_measured(
        per_file_df, files=collect_set(SOURCE_FILE)
    )
    return aggregated_df, metrics["files"]


def _check_files(
    spark: SparkSession, uris: Sequence[str], source_specs: Sequence[Sequence[str]]
) -> None:
    for table, folder, *columns in source_specs:
        prefix = f"{Folder(spark, folder).absolute_path()}/"
        files = [
            unquote(uri)
            for uri in uris
            if unquote(urlsplit(uri).path).startswith(prefix)
        ]
        if files:
            file_schema = StructType(
                [STAGING_SCHEMAS[table][column] for column in columns]
            )
            FileSchemaValidator(spark, table, folder, file_schema).check(files)
