"""Write compressed Parquet and collect metrics in the same pass."""

import time

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count

PARQUET_CODEC = "spark.sql.parquet.compression.codec"

_PATIENCE_SECONDS = 60


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec if set, or else Zstandard, which suits string IDs."""
    codec = df.sparkSession.conf.get(PARQUET_CODEC, None) or "zstd"
    return df.write.option("compression", codec)


def write_with_metrics(
    df: DataFrame, location: str, **metrics: Column
) -> dict[str, object]:
    """Write ``df`` to a new Parquet folder and return aggregate metrics without an extra job.

    The metrics are collected in the write tasks, where Spark counts only one attempt per task, so
    retries are not double-counted.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    parquet_writer(df.observe(observation, *metric_cols)).parquet(location)
    if _wait_for_observation(observation):
        return observation.get
    written_df = df.sparkSession.read.schema(df.schema).parquet(location)
    return written_df.agg(*metric_cols).first().asDict()


def write_with_count(df: DataFrame, location: str) -> int:
    """Write ``df`` with ``write_with_metrics`` and return the row count."""
    return write_with_metrics(df, location, rows_written=count("*"))["rows_written"]


def _wait_for_observation(observation: Observation) -> bool:
    """Poll for the observation's result and return whether it arrived before the timeout.

    A busy driver may drop the event carrying the result, in which case ``get`` would block forever.
    """
    deadline = time.monotonic() + _PATIENCE_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return True
        time.sleep(0.002)
    return False
