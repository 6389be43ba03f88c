"""Streaming sources: watched folders and replays of stored tables."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from meterwash.schema import EXPORT_TYPES, ROW_ORDER, to_ddl
from meterwash.sources.exports import as_text
from meterwash.sources.locations import count_input_files
from meterwash.sources.scratch import temporary_folder
from meterwash.streaming.base import StreamJob
from meterwash.streaming.files import WATCHED_FOLDER
from meterwash.streaming.records import RecordJob

_MIN_ROWS_PER_FILE = 5_000


def read_record_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream records from the Parquet export files that arrive in a folder, loaded as strings.

    Files must have a ``row_order`` column, which determines which duplicate came first. Column types are
    inferred from the files present at startup and later files must match. If there are none, strings are assumed.
    """
    column_types = dict(EXPORT_TYPES)
    if count_input_files(spark.read.schema(to_ddl(column_types)).parquet(folder)):
        inferred_types = {
            name.lower(): dtype for name, dtype in spark.read.parquet(folder).dtypes
        }
        column_types = {
            name: inferred_types.get(name, dtype)
            for name, dtype in column_types.items()
        }
    return as_text(
        spark.readStream.schema(to_ddl(column_types))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the text files that arrive in a folder or its subfolders, one row per file. Files must be under 2 GB.

    Spark's file source skips empty and hidden files. The watched folder is stored in the metadata of
    the ``path`` column so that a job can account for those files too.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.text(folder, wholetext=True).select(
        col("_metadata.file_path").alias("path", metadata={WATCHED_FOLDER: folder}),
        "_metadata.file_name",
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("body"),
    )


def replay_export(path: str, job: RecordJob, num_batches: int = 3) -> DataFrame:
    """Replay a Parquet export through a new job in several unordered batches, and return the job's result.

    The job's input columns are loaded as strings and staged in a temporary inbox, so batching does not
    depend on the export's file layout.
    """
    spark = job.spark
    export_df = as_text(spark.read.parquet(path)).select(*job.raw_columns())
    with temporary_folder(spark, "inbox") as inbox:
        _write_to_inbox(
            export_df, inbox, rows_per_batch=export_df.count() / num_batches
        )
        n_files = count_input_files(spark.read.schema(export_df.schema).parquet(inbox))
        job.catch_up(read_record_stream(spark, inbox, math.ceil(n_files / num_batches)))
    return job.result()


def replay_in_order(
    df: DataFrame, job: StreamJob, order: str = ROW_ORDER, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table through a new job in batches of ascending ``order``, and return the job's result.

    Each range is fully written to a temporary inbox before the job resumes from its checkpoint and
    processes it. This guarantees ordering across batches on any file system.
    """
    spark = df.sparkSession
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    n_rows, quantiles = df.agg(
        count("*"), percentile_approx(order, probabilities, 100)
    ).first()
    bounds = [None, *sorted(set(quantiles[:-1] if n_rows else [])), None]

    with temporary_folder(spark, "inbox") as inbox:
        stream_df = spark.readStream.schema(df.schema).parquet(inbox)
        for lower_bound, upper_bound in pairwise(bounds):
            batch_df = (
                df if lower_bound is None else df.filter(col(order) > lower_bound)
            )
            batch_df = (
                batch_df
                if upper_bound is None
                else batch_df.filter(col(order) <= upper_bound)
            )
            _write_to_inbox(batch_df, inbox, rows_per_batch=n_rows / num_batches)
            job.catch_up(stream_df)
    return job.result()


def _write_to_inbox(df: DataFrame, inbox: str, rows_per_batch: float) -> None:
    """Append rows to an inbox folder, in files small enough for each batch to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(1, min(n_cores, rows_per_batch // _MIN_ROWS_PER_FILE))
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(inbox, mode="append")
