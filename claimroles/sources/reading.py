"""Read a table and validate it against its declared schema."""

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimroles.errors import SchemaError
from claimroles.operators.sizing import input_file_count
from claimroles.sources.footers import FileSchemaValidator
from claimroles.sources.schemas import check_schema
from claimroles.sources.table_files import TableFiles

CATALOG_PREFIX = "catalog:"


def read_with_schema(
    spark: SparkSession,
    table: str,
    source: str,
    schema: StructType,
    every_file: bool = True,
) -> DataFrame:
    """Read the declared columns from a Parquet file, a folder or a ``catalog:<name>`` table.

    Every Parquet file is validated first, because Spark would otherwise fill missing columns with
    nulls. Files written together by one job share a schema, so ``every_file`` can be off for them.
    """
    in_catalog = source.startswith(CATALOG_PREFIX)
    read = spark.table if in_catalog else spark.read.parquet
    try:
        df = read(source.removeprefix(CATALOG_PREFIX))
    except AnalysisException as error:
        raise SchemaError(f"table {table}: no data found at {source}") from error
    if every_file and not in_catalog and input_file_count(df) > 1:
        FileSchemaValidator(spark, table, source, schema).check()
    check_schema(table, df.schema, schema)
    if every_file and in_catalog and (files := TableFiles.of(df)):
        _check_table_files(table, files, schema)
    return df.to(schema) if in_catalog else spark.read.schema(schema).parquet(source)


def _check_table_files(table: str, files: TableFiles, schema: StructType) -> None:
    """Validate a table's data files, since the catalog does not enforce its schema on them."""
    validator = FileSchemaValidator(
        files.table.sparkSession, table, None, files.stored(schema)
    )
    file_count = input_file_count(files.table)
    if file_count == 1:
        validator.check([unquote(file) for file in files.table.inputFiles()])
    elif file_count:
        validator.check_within(files.paths())
