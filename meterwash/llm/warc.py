"""Write WARC archives, recompress whole-file gzip archives for random access, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
:func:`normalize_archives` decompresses each such file once, recompresses every record as a separate gzip
member, and writes the member offsets to a sidecar index. Any task can then seek to any record.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwash.llm import files, warc_format
from meterwash.llm.workers import Batches, map_batches, slice_batches
from meterwash.operators.joins import join_skew_aware
from meterwash.session import task_count
from meterwash.sources.scratch import materialize

SIDECAR_SUFFIX = ".index.jsonl"

_REPORT_SCHEMA = "source string, archive string, n_records bigint, error string"
_INDEX_SCHEMA = "file string, offset bigint, length bigint, record_type string, record_id string, url string"
_PAGE_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint,"
    " payload_bytes bigint, payload_digest string, payload binary"
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 10_000


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per page to single-stream gzip archives. Return each archive's ``path`` and ``n_records``.

    The payload is the UTF-8 encoded ``html``, or empty if it is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the largest ``page_id`` is written as a ``response`` and the rest as ``revisit``
    records. All rows tied for that id are responses, and null ids rank lowest. A null or empty ``url`` becomes
    ``about:blank``. An archive rolls over once it reaches ``archive_bytes`` uncompressed.

    Use only the files listed in the result, since duplicate task attempts may leave orphan files.
    """
    folder = files.ensure_directory(pages_df.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(path: str, rows: Iterable[dict]) -> pa.RecordBatch:
        n_records = 0
        with (
            files.create(path) as file,
            gzip.GzipFile("", "wb", compression_level, file, mtime=0) as stream,
        ):
            for row in rows:
                stream.write(warc_format.build_page_record(date=date, **row))
                n_records += 1
                if stream.tell() >= archive_bytes:
                    break
        return pa.record_batch({"path": [path], "n_records": [n_records]})

    def write_partition(batches: Batches) -> Batches:
        rows = _rows(slice_batches(batches, "payload"))
        for archive_idx, first_row in enumerate(rows):
            yield write_archive(
                f"{folder}/{files.attempt_file_name(archive_idx)}.warc.gz",
                chain([first_row], rows),
            )

    return materialize(
        map_batches(
            _with_revisit_originals(pages_df, min_revisit_bytes),
            write_partition,
            "path string, n_records bigint",
        )
    )


def normalize_archives(
    archives_df: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder`` with one gzip member per record and a sidecar index.

    Inputs may be single-stream gzip, multi-member gzip or uncompressed. Records of every type are copied byte
    for byte. The output is deterministic and written atomically, so task retries are idempotent.

    Returns each ``source`` with its new ``archive``, ``n_records`` and ``error`` (null on success). For a corrupt
    archive, the records before the corruption are kept. Null paths are skipped and repeated paths are deduplicated.
    """
    spark = archives_df.sparkSession
    folder, schema = files.ensure_directory(spark, folder), _ddl_to_arrow_schema(
        _REPORT_SCHEMA
    )

    def normalize_partition(batches: Batches) -> Batches:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalize_archive(row["path"], folder, compression_level)], schema
            )

    paths_df = (
        archives_df.select("path").dropna().distinct().repartition(task_count(spark))
    )
    return materialize(map_batches(paths_df, normalize_partition, _REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes: ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    folder = files.qualify_path(spark, folder)
    index_df = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{SIDECAR_SUFFIX}"
    )
    return index_df.select(
        concat(lit(f"{folder}/"), "file").alias("archive"), *index_df.columns[1:]
    )


def read_pages(index_df: DataFrame) -> DataFrame:
    """Read ``response`` and ``revisit`` records by offset, given any subset of the rows from :func:`read_index`.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page), ``payload_bytes``,
    ``payload_digest`` and ``payload``. For responses, the size and digest are computed from the payload read.
    Revisits have a null payload and report the original's size and digest. Third-party archives have no page ids.
    """
    schema = _ddl_to_arrow_schema(_PAGE_SCHEMA)

    def read_partition(batches: Batches) -> Batches:
        pages, n_bytes = [], 0
        for archive, entries in groupby(_rows(batches), itemgetter("archive")):
            with io.BufferedReader(files.open_random_access(archive), 1 << 18) as file:
                for entry in entries:
                    file.seek(entry["offset"])
                    record = zlib.decompress(file.read(entry["length"]), _GZIP_WINDOW)
                    pages.append(_parse_page(record))
                    n_bytes += len(record)
                    if n_bytes >= _BATCH_BYTES or len(pages) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(pages, schema)
                        pages, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, schema)

    entries_df = index_df.where(col("record_type").isin("response", "revisit")).select(
        "archive", "offset", "length"
    )
    partitioned_df = entries_df.repartitionByRange(
        task_count(index_df.sparkSession), "archive", "offset"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("archive", "offset"),
        read_partition,
        _PAGE_SCHEMA,
    )


def _with_revisit_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for revisits, the ``original``. Groups by digest, not payload."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages_df.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))
    duplicates_df = (
        df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_rows"),
        )
    )
    duplicates_df = materialize(duplicates_df.where("n_rows > 1"))
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return join_skew_aware(df, duplicates_df, ["digest"], "left", duplicates_df).select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )


def _normalize_archive(source: str, folder: str, compression_level: int) -> dict:
    file_name = f"{sha1(source.encode()).hexdigest()}.warc.gz"
    report = {
        "source": source,
        "archive": f"{folder}/{file_name}",
        "n_records": 0,
        "error": None,
    }
    # Close the sidecar after the archive so it never references a missing file.
    with (
        files.open_stream(source) as file,
        files.create(report["archive"] + SIDECAR_SUFFIX) as sidecar,
        files.create(report["archive"]) as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        try:
            for fields, member in _iter_gzip_members(stream, compression_level):
                entry = {
                    "file": file_name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                report["n_records"] += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            report["error"] = str(exc)
    return report


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """For each record in a decompressed stream, yield its header fields and the record as a gzip member."""
    while header := warc_format.read_header(stream):
        fields = warc_format.parse_header_fields(header)
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW)
        chunks = chain(
            [header], warc_format.read_block(stream, fields), [warc_format.RECORD_END]
        )
        yield fields, b"".join([*map(compressor.compress, chunks), compressor.flush()])


def _parse_page(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = warc_format.parse_header_fields(warc_format.read_header(stream))
    http_header = b""
    payload = b"".join(warc_format.read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields["warc-type"] == "response":
        n_bytes = len(payload)
        digest = warc_format.payload_digest(payload)
    else:
        n_bytes = _parse_int(
            warc_format.parse_header_fields(http_header).get("content-length")
        )
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "page_id": _parse_int(fields.get(warc_format.PAGE_ID_HEADER.lower())),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(
            fields.get(warc_format.ORIGINAL_PAGE_ID_HEADER.lower())
        ),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
