"""Helpers for building a Spark session and running independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only: these do not affect results, and cluster-level values take precedence.
DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Links share a long prefix and sort slowly, so use a shuffled hash join when AQE finds the partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Activity compresses to a few bytes per row, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Exports have one directory per country, few enough that listing on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# Partitioned writes sort rows within each task, where activity expands to over ten times its shuffle size.
# With Spark's default of 64 MB per task, that sort can spill the entire table again.
PARTITIONED_WRITE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}

_CONF_LOCK = RLock()

# Number of active ``default_settings`` contexts using each default, keyed by (session, config key).
_DEFAULT_CONF_REF_COUNTS = Counter()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's tuning defaults. ``master`` defaults to the spark-submit value."""
    builder = (
        SparkSession.builder.appName("cohortlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(config or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _filter_unset_conf(spark, DEFAULT_SPARK_CONF).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads. Shared defaults are reference-counted and unset when the last context exits.
    """
    with _CONF_LOCK:
        applied_conf = _filter_unset_conf(spark, settings)
        for key, value in applied_conf.items():
            spark.conf.set(key, value)
        acquired_keys = [
            key
            for key in settings
            if key in applied_conf or (spark, key) in _DEFAULT_CONF_REF_COUNTS
        ]
        _DEFAULT_CONF_REF_COUNTS.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in acquired_keys:
                _DEFAULT_CONF_REF_COUNTS[spark, key] -= 1
                if not _DEFAULT_CONF_REF_COUNTS[spark, key]:
                    del _DEFAULT_CONF_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, so small jobs can use the task slots that large ones leave idle.

    Waits for all jobs, then returns their results in submission order or raises the first failure.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _filter_unset_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
