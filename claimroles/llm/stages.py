"""Checkpointed execution of corpus pipeline stages, so that an interrupted job can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from claimroles.llm.corpus import read_table
from claimroles.operators.groups import union_by_name
from claimroles.sources.publishing import Publication, Version
from claimroles.sources.scratch import scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels")
_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


def run_or_resume_stages(
    spark: SparkSession, stages: Sequence[Stage], folder: str, work_dir: str
) -> DataFrame:
    """Run the stages that have no valid checkpoint and return the last stage's output.

    Each output is published atomically under ``work_dir/<name>``, where it remains for the caller
    to inspect or delete. It is reused as long as the input files and upstream outputs are the same.
    Changes to code or settings are not detected, so use a new ``work_dir`` after making them.
    """
    docs = read_table(spark, folder, "documents")
    upstream_id = _fingerprint_inputs(spark, folder)
    for name, stage in stages:
        checkpoint = Publication(spark, f"{work_dir}/{name}")
        kind = f"the corpus stage {name}"
        version = checkpoint.version_to_replace(kind)
        if version.run != upstream_id:
            subfolder = checkpoint.new_subfolder(version)
            with scratch_scope(spark):
                stage(spark, docs, folder).write.parquet(checkpoint.folder / subfolder)
            version = checkpoint.publish(
                version, Version(subfolders=[subfolder], run=upstream_id, kind=kind)
            )
        [upstream_id] = version.subfolders
        docs = spark.read.parquet(checkpoint.folder / upstream_id)
    return docs


def _fingerprint_inputs(spark: SparkSession, folder: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading any text."""
    file_hash = xxhash64(
        *(f"_metadata.{field}" for field in _FILE_METADATA_COLUMNS)
    ).alias("file")
    files = union_by_name(
        read_table(spark, folder, table).select(file_hash) for table in _INPUT_TABLES
    )
    return f"input {files.distinct().agg(bit_xor('file')).first()[0]}"
