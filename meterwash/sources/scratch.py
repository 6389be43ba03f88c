"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts the lineage, outlives any executor, and tells Spark its true size. Every
folder here gets a new random name, and only such folders are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterwash.session import is_local
from meterwash.sources.locations import hadoop_path

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. If none is set, only local sessions fall back to the temp folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can read and write"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder, deleted when the application or :func:`work_scope` exits."""
    scope_folder = _scope_folder.get()
    folder = f"{scope_folder or get_shared_folder(spark).rstrip('/')}/meterwash-{label}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if scope_folder is None:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a folder from :func:`create_scratch_folder` and delete it when the block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate tables created in the block when it exits. Results must be saved before then."""
    with temporary_folder(spark, "work") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to a new Parquet table under ``folder`` or a new scratch folder, and read it back."""
    spark = df.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else create_scratch_folder(spark, "table")
    )
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
