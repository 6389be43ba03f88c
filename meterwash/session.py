"""Spark session helpers. These settings affect only performance, never results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import SparkSession

Built = TypeVar("Built")

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of every expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache size of 100 and would keep recompiling the cleaning rules.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. On a cluster, let ``spark-submit`` set ``master``."""
    builder = SparkSession.builder.appName("meterwash").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all of the session's cores.

    On a cluster, some executors may not have registered yet, so the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def cached_per_context(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder, since creating each expression node requires a JVM call.

    The expressions live in that JVM, so the cache is keyed on the active SparkContext.
    """
    cached_build = lru_cache(maxsize=1024)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


@contextmanager
def defaults_for(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in unset_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in unset_settings:
            spark.conf.unset(name)
