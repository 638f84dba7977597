"""SparkSession setup for the CLI, and helpers for running concurrent jobs in one session."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# None of these settings is required for correctness; the library runs in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 10

# A task can sort or aggregate this many narrow rows in a few hundred MB of memory.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("starfit").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def estimate_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and keeps each task's rows in memory at any input size."""
    n_cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    return max(n_cores, math.ceil(n_rows / ROWS_PER_TASK))


def with_partitions(spark: SparkSession, n_partitions: int | None) -> SparkSession:
    """Return a new session based on `spark` with `n_partitions` shuffle partitions, or `spark` itself if None."""
    return (
        spark
        if n_partitions is None
        else with_settings(spark, {PARTITIONS_SETTING: str(n_partitions)})
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` overridden by `settings`, so other jobs are unaffected."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently to improve core utilization.

    Results are returned in input order. The jobs inherit the caller's job group and scheduler pool.
    """
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
