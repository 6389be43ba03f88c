"""File system helpers that call the JVM directly because PySpark has no equivalent API."""

from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

# Hidden entries created by Spark and Hadoop, which contain no records.
_SPARK_METADATA_NAMES = ("_SUCCESS", "_temporary", "_spark_metadata")
# Matches names that begin with an underscore or a dot, except the dot-prefixed ".crc" checksum files.
_HIDDEN_NAMES_GLOB = "{_*,.*[^c],.*[^r]c,.*[^c]rc,.*[^.]crc,.c,.rc}"


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    """Return the Hadoop ``FileStatus`` of each file or folder that matches a glob pattern."""
    file_system, path = hadoop_path(spark, pattern)
    return file_system.globStatus(path) or ()


def get_size_bytes(df: DataFrame) -> int:
    """Return the input size of a direct file scan, or Spark's size estimate for any other DataFrame."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def list_scan_files(scan_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``file_path`` of every file in a scan of ``folder``, including empty and ``hidden`` files.

    The scanned paths come from Spark's file index and stay in the JVM.
    """
    spark = scan_df.sparkSession

    def create_paths_df(paths: Sequence[str], hidden: bool) -> DataFrame:
        dataset = spark._jsparkSession.createDataset(
            paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(dataset.toDF(), spark).select(
            col("value").alias("file_path"), lit(hidden).alias("hidden")
        )

    indexed_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    return create_paths_df(indexed_paths, False).union(
        create_paths_df(list(_iter_hidden_paths(spark, folder)), True)
    )


def _iter_hidden_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the files and folders, at any depth, that Spark's readers skip because their names are hidden."""
    file_system, root_path = hadoop_path(spark, folder)
    if file_system.isFile(root_path) and root_path.getName().startswith(("_", ".")):
        yield file_system.makeQualified(root_path).toUri().toString()
    while len(glob(spark, folder)):
        paths = (
            entry.getPath() for entry in glob(spark, f"{folder}/{_HIDDEN_NAMES_GLOB}")
        )
        yield from (
            path.toUri().toString()
            for path in paths
            if path.getName() not in _SPARK_METADATA_NAMES
        )
        folder += "/[^_.]*"
