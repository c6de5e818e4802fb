"""Spark session setup for the CLI, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROLE_CACHE = "spark.claimroles.roleCache"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording each expression's Python call site doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than the default cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def get_session(app_name: str = "claimroles") -> SparkSession:
    """Return a session that uses ``DEFAULT_SETTINGS`` for any key the deployment leaves unset.

    If a checkpoint directory is configured, the role cache defaults to a subfolder of it.
    """
    # SparkConf only picks up spark-submit settings once the JVM is attached.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(app_name)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if (checkpoint_dir := conf.get(CHECKPOINT_DIR)) and spark.conf.get(
        ROLE_CACHE, None
    ) is None:
        spark.conf.set(ROLE_CACHE, f"{checkpoint_dir.rstrip('/')}/role-cache")
    return spark


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each write's shuffle files as soon as it completes.

    Otherwise they stay on disk until garbage collection runs on the driver. An existing session
    setting for shuffle cleanup is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, so that small ones do not leave the cluster idle.

    The jobs inherit the caller's job group, scheduler pool and context variables. A failure is
    raised after the running jobs have finished; pending jobs are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
