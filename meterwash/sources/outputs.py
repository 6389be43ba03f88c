"""Write job output, safely overwriting the output of a previous run."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from meterwash.sources.locations import glob, hadoop_path

# Matches what Spark writes to an output folder: data files, partition folders and marker files.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_SUCCESS,_temporary,.*.crc}"


def create_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer whose ``save`` overwrites previous output in ``folder``.

    Spark empties a folder before overwriting it, so raise ``FileExistsError`` if it contains anything else.
    """
    spark = df.sparkSession
    file_system, path = hadoop_path(spark, folder)
    n_entries, n_spark_entries = (
        len(glob(spark, f"{folder}/{pattern}")) for pattern in ("*", _SPARK_OUTPUT_GLOB)
    )
    if file_system.isFile(path) or n_entries > n_spark_entries:
        raise FileExistsError(
            f"{folder} holds files that are not earlier output, so it is left as it is"
        )
    return df.write.mode("overwrite").options(
        path=folder, partitionOverwriteMode="static"
    )


def save_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting previous output, and read it back."""
    create_overwrite_writer(df, folder).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def save_report(
    spark: SparkSession, metrics: Mapping[str, object], folder: str
) -> None:
    """Write a run's metrics as a single line of JSON, overwriting any previous report."""
    report_df = spark.range(1, numPartitions=1).select(lit(json.dumps(metrics)))
    create_overwrite_writer(report_df, folder).format("text").save()
