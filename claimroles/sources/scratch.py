"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from claimroles.errors import SettingError
from claimroles.operators.sizing import cache_row_count
from claimroles.session import CHECKPOINT_DIR, run_concurrently
from claimroles.sources.files import TemporaryFolder
from claimroles.sources.writing import write_with_metrics

_current_scratch: ContextVar["Scratch | None"] = ContextVar(
    "scratch scope", default=None
)


class Scratch(TemporaryFolder):
    """A job's own folder under ``spark.checkpoint.dir``.

    Use it as a context manager when nothing that the job returns reads from it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_checkpoint_dir(spark))
        self._spark = spark

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        Unlike caching, this truncates lineage, gives the optimizer accurate size statistics, and
        allows column pruning and predicate pushdown. The ``row_count`` is recorded during the write.
        """
        return self.keep_measured(df)[0]

    def keep_measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize ``df`` like ``keep`` and compute aggregate metrics without an extra job."""
        location = self / uuid4().hex
        metric_values = write_with_metrics(
            df, location, rows_kept=count("*"), **metrics
        )
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(location)
        cache_row_count(materialized_df, metric_values.pop("rows_kept"))
        return materialized_df, metric_values

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently."""
        return run_concurrently(self._spark, [partial(self.keep, df) for df in dfs])

    def keep_built(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Build and materialize DataFrames concurrently, for builders that trigger jobs themselves."""
        return run_concurrently(
            self._spark, [lambda b=builder: self.keep(b()) for builder in builders]
        )


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the lifetime of the active ``scratch_scope``, or else the application."""
    return (_current_scratch.get() or Scratch(df.sparkSession)).keep(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scratch]:
    """Open a scope that deletes its ``keep`` output on exit. Write results before leaving it."""
    with Scratch(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _current_scratch.reset(token)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is optional only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise SettingError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
