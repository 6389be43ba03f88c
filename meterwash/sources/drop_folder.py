"""Read CSV exports as strings against a declared schema, preserving record order and quarantining malformed input.

A file is rejected unless its header lists the expected columns in order (case-insensitive). A record is
rejected if it has more cells than the header or an unclosed quote. Short records are padded with nulls.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    first,
    get,
    greatest,
    isnull,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from meterwash.functions.text import holds
from meterwash.operators.joins import broadcast_if_small
from meterwash.operators.ordering import with_rank
from meterwash.schema import ROW_ORDER, TEXT_COLUMNS
from meterwash.session import defaults_for, task_count
from meterwash.sources.csv_records import (
    extract_headers,
    parse_records,
    build_segments_from_bodies,
    build_segments_from_lines,
)
from meterwash.sources.exports import loaded_cell, require_columns
from meterwash.sources.locations import list_scan_files, get_size_bytes
from meterwash.sources.scratch import materialize

# Files up to this size are read whole by a single task.
SPLIT_THRESHOLD_BYTES = 32 << 20

_URI_SCHEME = r"^[A-Za-z][\w+.-]*:/+"


@dataclass(frozen=True)
class CsvLoadResult:
    """The result of loading a set of CSV files.

    Attributes:
        records: ``file_id``, ``record_no`` (1-based, counting accepted records) and the 28 text columns.
        rejected_records: ``file_id``, ``reason`` and ``record_text`` of malformed records in accepted files.
        files: each file's identifying columns, plus ``hidden``, ``accepted``, ``n_records`` and ``n_rejected``.
    """

    records: DataFrame
    rejected_records: DataFrame
    files: DataFrame

    def rejects(self) -> DataFrame:
        """Return the side output of all rejected files and records, each with its ``file_id`` and ``reason``."""
        reason = when(col("hidden"), "name begins with _ or a dot").otherwise(
            "missing or wrong header"
        )
        rejected_files = self.files.filter("NOT accepted").withColumn("reason", reason)
        rejected_files = rejected_files.drop(
            "hidden", "accepted", "n_records", "n_rejected"
        )
        return rejected_files.unionByName(
            self.rejected_records, allowMissingColumns=True
        )

    def ordered_records(self) -> DataFrame:
        """Return all records as a single export, with ``row_order`` as a struct of file ID and record number."""
        return self.records.select(
            struct("file_id", "record_no").alias(ROW_ORDER), *TEXT_COLUMNS
        )


def unpack_files(archive_df: DataFrame, folder: str) -> None:
    """Write each row's ``body`` to a separate file under ``folder/file_id=<id>/``."""
    bodies = archive_df.select("file_id", "body").repartition(
        task_count(archive_df.sparkSession), "file_id"
    )
    bodies.write.partitionBy("file_id").text(folder)


def read_drop_folder(
    spark: SparkSession, folder: str, split_above_bytes: int | None = None
) -> CsvLoadResult:
    """Read a folder recursively, or a single file. Each file must have exactly the 28 text columns.

    If every file is in its own ``file_id=<id>`` folder, those IDs are used. Otherwise files are numbered
    from 1 in path order. Spark skips files whose names begin with ``_`` or a dot, so these are reported
    as rejected. Files larger than ``split_above_bytes`` are split across tasks, with identical results.
    """
    return _validate_and_number_records(
        *read_segments(spark, folder, split_above_bytes), "file_path", TEXT_COLUMNS
    )


def read_csv_export(
    spark: SparkSession, path: str, split_above_bytes: int | None = None
) -> CsvLoadResult:
    """Like :func:`read_drop_folder`, but use the first file's header, which may have extra or reordered columns."""
    segments, files = read_segments(spark, path, split_above_bytes)
    header = (
        extract_headers(segments, "file_path")
        .agg(min_by("header", "file_path"))
        .first()[0]
        or []
    )
    require_columns(header)
    return _validate_and_number_records(segments, files, "file_path", header)


def parse_bodies(files: DataFrame) -> CsvLoadResult:
    """Like :func:`read_drop_folder`, but parse a DataFrame with one ``file_id`` and ``body`` row per file."""
    segments = build_segments_from_bodies(
        files.repartition(task_count(files.sparkSession), "file_id"), "file_id"
    )
    files = (
        files if "hidden" in files.columns else files.withColumn("hidden", lit(False))
    )
    return _validate_and_number_records(segments, files, "file_id", TEXT_COLUMNS)


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` of each file Spark's readers skip, and whether it is ``hidden`` rather than empty."""
    with defaults_for(spark, _get_listing_conf(spark)):
        scan_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    non_empty_files = scan_df.select(_strip_uri_scheme("_metadata.file_path"))
    return (
        list_scan_files(scan_df, folder)
        .select(_strip_uri_scheme("file_path"), "hidden")
        .join(non_empty_files, "file_path", "anti")
    )


def read_segments(
    spark: SparkSession, folder: str, split_above_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the segments of a folder's files and a listing of all files with their IDs."""
    threshold_bytes = split_above_bytes or SPLIT_THRESHOLD_BYTES
    is_large = col("_metadata.file_size") > threshold_bytes
    with defaults_for(spark, _get_listing_conf(spark)):
        wholetext_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        bodies = wholetext_df.filter(~is_large).select(
            "_metadata.file_path", col("value").alias("body")
        )
        segments = build_segments_from_bodies(bodies, "file_path")
        if get_size_bytes(wholetext_df) > threshold_bytes:
            lines = spark.read.text(
                folder, lineSep="\n", recursiveFileLookup=True
            ).filter(is_large)
            segments = (
                segments
                if lines.isEmpty()
                else segments.unionByName(build_segments_from_lines(lines))
            )
    listing = list_scan_files(wholetext_df, folder).select(
        _strip_uri_scheme("file_path"), "hidden"
    )
    return segments.withColumn(
        "file_path", _strip_uri_scheme("file_path")
    ), _with_file_ids(listing)


def _get_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism. By default, Spark starts one task per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_count(spark)
        )
    }


def _strip_uri_scheme(uri_col: str) -> Column:
    return regexp_replace(uri_col, _URI_SCHEME, "/").alias("file_path")


def _with_file_ids(listing: DataFrame) -> DataFrame:
    id_from_path = regexp_extract("file_path", r"/file_id=(-?\d+)/[^/]*$", 1).try_cast(
        "bigint"
    )
    if (
        listing.filter("NOT hidden")
        .agg(count_distinct(id_from_path) == greatest(count("*"), lit(1)))
        .first()[0]
    ):
        return listing.select(id_from_path.alias("file_id"), "*")
    return materialize(
        with_rank(listing, "file_id", ["file_path"]).select("file_id", *listing.columns)
    )


def _validate_and_number_records(
    segments: DataFrame, files: DataFrame, file_key: str, header: Sequence[str]
) -> CsvLoadResult:
    """Validate each file's header and assign sequential numbers to its valid records.

    Parsed cells are materialized once. A record's number is its index within its segment plus the
    record count of the preceding segments, so only the per-segment counts need sorting.
    """
    is_valid = isnull("reason")
    cells = col("cells")
    is_header = holds(
        col("is_first") & (lower(array_join(cells, "\n")) == "\n".join(header))
    )
    null_string = lit(None).cast("string")
    columns = {
        name: get(cells, header.index(name)) if name in header else null_string
        for name in TEXT_COLUMNS
    }
    parsed_df = parse_records(segments, len(header)).withColumns(
        {"is_header": is_header, **columns}
    )
    parsed_df = materialize(parsed_df.drop("cells", "is_first"))

    file_window = Window.partitionBy(file_key).orderBy("segment")
    segment_counts = materialize(
        parsed_df.groupBy(file_key, "segment")
        .agg(
            bool_or("is_header").alias("starts_with_header"),
            count_if(is_valid).alias("n_fitting"),
            count_if(~is_valid).alias("n_unfit"),
        )
        .withColumn("accepted", first("starts_with_header").over(file_window))
        .withColumn("n_before", F.sum("n_fitting").over(file_window) - col("n_fitting"))
        .filter("accepted")
        .join(files.select(*{file_key, "file_id"}), file_key)
    )
    accepted_df = parsed_df.join(
        broadcast_if_small(segment_counts), [file_key, "segment"]
    )

    # Record 0 is the header, so filter it out.
    numbered_df = (
        accepted_df.filter(is_valid)
        .withColumn("record_no", col("n_before") + col("place"))
        .filter("record_no > 0")
    )
    file_counts = segment_counts.groupBy(file_key, "accepted").agg(
        (F.sum("n_fitting") - 1).alias("n_records"),
        F.sum("n_unfit").alias("n_rejected"),
    )
    files = files.join(file_counts, file_key, "left").select(
        *files.columns, *file_counts.columns[1:]
    )
    return CsvLoadResult(
        records=numbered_df.select(
            "file_id", "record_no", *map(loaded_cell, TEXT_COLUMNS)
        ),
        rejected_records=accepted_df.filter(~is_valid).select(
            "file_id", "reason", "record_text"
        ),
        files=files.fillna({"accepted": False, "n_records": 0, "n_rejected": 0}),
    )
