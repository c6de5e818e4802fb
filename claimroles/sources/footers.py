"""Distributed validation of every Parquet file in a table against the declared schema.

Spark infers the schema from a single file and silently fills columns missing from other files
with nulls. Two passes on the executors cover that gap: merging all footer schemas detects type
mismatches, and scanning for sentinel default values detects missing columns.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from claimroles.errors import SchemaError
from claimroles.sources.schemas import BIGINT, INT, TEXT, TIMESTAMP, check_schema

# Defaults for missing columns. They are far outside the range of real data, so footer statistics
# let Spark skip valid files. Only timestamps must be scanned, as Spark does not push them down.
_SENTINEL_VALUES = {
    TEXT: r"'\U0010FFFF'",
    INT: f"{-(2**31)}",
    BIGINT: f"{-(2**63)}L",
    TIMESTAMP: "TIMESTAMP_NTZ '9999-12-31 23:59:58.123456'",
}


class FileSchemaValidator:
    """Schema validator for the Parquet files of one table under ``base_path``.

    If ``base_path`` is ``None``, the files may be anywhere and partition discovery is disabled.
    """

    def __init__(
        self, spark: SparkSession, table: str, base_path: str | None, schema: StructType
    ):
        self._spark = spark
        self._table = table
        self._folder = base_path
        self._schema = schema

    def check(self, files: Sequence[str] = ()) -> None:
        """Raise ``SchemaError`` if any of the files (default: all) does not match the schema."""
        if len(files) == 1:
            self._check_file(files[0])
        else:
            self.check_within(list(files) or [self._folder])

    def check_within(self, paths: Sequence[str]) -> None:
        """Validate all files at or under the given paths, as in ``check``."""
        self._check_types(paths)
        for (candidate_file,) in self._giving_stand_ins(paths).collect():
            self._check_file(unquote(candidate_file))

    def _check_types(self, paths: Sequence[str]) -> None:
        """Validate the merged schema, bisecting on failure to find the invalid file, if any."""
        try:
            merged_schema = (
                self._reader().option("mergeSchema", True).parquet(*paths).schema
            )
            check_schema(self._table, merged_schema, self._schema)
        except (Py4JJavaError, PySparkException, SchemaError):
            input_files = (
                self._reader().schema(self._schema).parquet(*paths).inputFiles()
            )
            files = sorted(map(unquote, input_files))
        else:
            return
        if len(files) == 1:
            self._check_file(files[0])
        elif files:
            self._check_types(files[: len(files) // 2])
            self._check_types(files[len(files) // 2 :])

    def _giving_stand_ins(self, paths: Sequence[str]) -> DataFrame:
        fields = [
            StructField(
                f.name,
                f.dataType,
                metadata={"EXISTS_DEFAULT": _SENTINEL_VALUES[f.dataType]},
            )
            for f in self._schema
        ]
        df = self._reader().schema(StructType(fields)).parquet(*paths)

        def find_sentinel_files(timestamps: bool) -> DataFrame:
            selected = [
                field for field in fields if (field.dataType == TIMESTAMP) == timestamps
            ]
            predicates = [
                f"{field.name} = {_SENTINEL_VALUES[field.dataType]}"
                for field in selected
            ]
            return df.where(" OR ".join(["false", *predicates])).select(
                col("_metadata.file_path")
            )

        return (
            find_sentinel_files(timestamps=False)
            .union(find_sentinel_files(timestamps=True))
            .distinct()
        )

    def _check_file(self, file: str) -> None:
        try:
            check_schema(self._table, self._reader().parquet(file).schema, self._schema)
        except SchemaError as schema_error:
            raise SchemaError(f"{schema_error} (in {file})") from None
        except (Py4JJavaError, PySparkException) as error:
            raise SchemaError(
                f"table {self._table}: {file} cannot be read as Parquet"
            ) from error

    def _reader(self) -> DataFrameReader:
        if self._folder is None:
            return self._spark.read.option("recursiveFileLookup", True)
        return self._spark.read.option("basePath", self._folder)
