"""Ingest CSV exports as they arrive and record each file's status in a ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    row_number,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from meterwash.functions.text import first_matching_case
from meterwash.operators.duplicates import first_per_key
from meterwash.operators.joins import broadcast_if_small
from meterwash.sources.batched import BatchedTable
from meterwash.sources.drop_folder import parse_bodies, list_skipped_files
from meterwash.sources.scratch import materialize, work_scope
from meterwash.streaming.base import StreamJob

WATCHED_FOLDER = "watched_folder"

# Files with the same name and SHA-256 content digest are treated as resent duplicates.
_FILE_DEDUP_KEY = ["file_name", "digest"]
_IDS_PER_BATCH = 1_000_000


class FileIngestStream(StreamJob):
    """Ingest each new file exactly once, writing the ``records``, ``rejects`` and ``ledger`` tables under ``output``.

    The input stream has one row per file, with ``file_name``, ``body``, and either an ascending
    ``file_id`` or the ``received_at`` and ``path`` columns used to assign one. Empty and hidden
    files in a watched folder are recorded as rejected in the next micro-batch.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.records = BatchedTable(spark, f"{output}/records")
        self.rejects = BatchedTable(spark, f"{output}/rejects")
        self.ledger = BatchedTable(spark, f"{output}/ledger")
        self._unread = BatchedTable(spark, f"{output}/unread_files")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        folder = (
            stream_df.schema["path"].metadata.get(WATCHED_FOLDER)
            if "path" in stream_df.columns
            else None
        )
        return stream_df.writeStream.foreachBatch(partial(self._load, folder))

    def result(self) -> DataFrame:
        """Return the ledger of each file's status (``loaded``, ``resent`` or ``rejected``) and record counts."""
        return self.ledger.read().drop("digest")

    def _load(self, folder: str | None, files: DataFrame, batch_id: int) -> None:
        with work_scope(self.spark):
            files = files.withColumns(
                {"hidden": lit(False), "digest": sha2("body", 256)}
            )
            if folder is not None:
                files = files.unionByName(
                    self._newly_unread(folder, batch_id), allowMissingColumns=True
                )
            files = materialize(files)
            if "file_id" not in files.columns:
                files = _assign_file_ids(files, batch_id)
            file_keys = files.select("file_id", *_FILE_DEDUP_KEY)

            new_files = first_per_key(file_keys, _FILE_DEDUP_KEY, "file_id")
            if (previous_ledger := self.ledger.read(before=batch_id)) is not None:
                new_files = new_files.join(
                    previous_ledger.filter("status != 'resent'"),
                    _FILE_DEDUP_KEY,
                    "anti",
                )
            new_files = broadcast_if_small(materialize(new_files.select("file_id")))
            load_result = parse_bodies(
                files.join(new_files, "file_id").select(
                    "file_id", "file_name", "body", "hidden"
                )
            )
            self.records.write(batch_id, load_result.records)
            self.rejects.write(batch_id, load_result.rejects())

            status = first_matching_case(
                {"resent": isnull("accepted"), "loaded": col("accepted")},
                default="rejected",
            )
            ledger_entries = file_keys.join(
                load_result.files.drop("file_name"), "file_id", "left"
            ).fillna(0)
            columns = (
                "file_id",
                "file_name",
                status.alias("status"),
                "n_records",
                "n_rejected",
                "digest",
            )
            self.ledger.write(batch_id, ledger_entries.select(*columns))

    def _newly_unread(self, folder: str, batch_id: int) -> DataFrame:
        """Record and return the files skipped by the file source that no earlier batch has reported."""
        skipped_files = list_skipped_files(self.spark, folder)
        if (previously_skipped := self._unread.read(before=batch_id)) is not None:
            skipped_files = skipped_files.join(previously_skipped, "file_path", "anti")
        self._unread.write(batch_id, skipped_files)
        return self._unread.batch(batch_id).select(
            col("file_path").alias("path"),
            substring_index("file_path", "/", -1).alias("file_name"),
            "hidden",
            # A hidden file's content is unknown, so hash its path to avoid treating it as a duplicate.
            sha2(when(col("hidden"), col("file_path")).otherwise(""), 256).alias(
                "digest"
            ),
        )


def _assign_file_ids(files: DataFrame, batch_id: int) -> DataFrame:
    """Assign file IDs in arrival order. The global sort covers only file metadata, and the source caps the file count."""
    if files.count() > _IDS_PER_BATCH:
        raise ValueError(
            f"A batch may hold at most {_IDS_PER_BATCH} files, or its ids would run into the next one's"
        )
    arrival_rank = (
        row_number().over(Window.orderBy("received_at", "path")).cast("bigint")
    )
    return files.join(
        files.select(
            "path", (batch_id * _IDS_PER_BATCH + arrival_rank).alias("file_id")
        ),
        "path",
    )
