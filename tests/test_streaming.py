"""Tests for file-source streaming jobs, including restarts. All records and files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from meterwash.plans import streams
from meterwash.streaming import records
from meterwash.streaming.feeds import read_file_stream, read_record_stream
from meterwash.streaming.files import FileIngestStream
from tests.support import assert_same_rows, column, make_export_table, collect_tuples
from tests.test_sources import HEADER, reference_parse_csv


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that writes records to one Parquet file in the inbox and runs a job on all available input."""

    def write_and_process(
        job: records.RecordJob, records_by_order: dict[int, dict]
    ) -> None:
        if records_by_order:
            table = make_export_table(
                {"row_order": row_order, **overrides}
                for row_order, overrides in records_by_order.items()
            )
            pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")
        job.catch_up(read_record_stream(spark, str(inbox)))

    return write_and_process


def test_ingests_files_exactly_once_across_restart(spark, tmp_path, inbox, stop_before):
    job = FileIngestStream(spark, str(tmp_path / "out"))
    usage_csv = f"{HEADER}\nU-1\n{',' * 28}\nU-2"
    (inbox / "usage.csv").write_text(usage_csv)
    (inbox / "other.csv").write_text("Statement,Total")
    (inbox / "blank.csv").write_text("\n")
    (inbox / "empty.csv").touch()
    (inbox / "_march.csv").write_text(usage_csv)
    stop_before("ledger", 0)
    with pytest.raises(StreamingQueryException):
        job.catch_up(read_file_stream(spark, str(inbox)))

    (inbox / "again").mkdir()
    (inbox / "again" / "usage.csv").write_text(usage_csv)
    (inbox / "again" / "other.csv").write_text(f"{HEADER}\nU-3")
    job.catch_up(read_file_stream(spark, str(inbox)))

    expected_ledger = [
        ("_march.csv", "rejected", 0, 0),
        ("blank.csv", "rejected", 0, 0),
        ("empty.csv", "rejected", 0, 0),
        ("other.csv", "loaded", 1, 0),
        ("other.csv", "rejected", 0, 0),
        ("usage.csv", "loaded", 2, 1),
        ("usage.csv", "resent", 0, 0),
    ]
    assert sorted(collect_tuples(job.result().drop("file_id"))) == expected_ledger
    assert collect_tuples(
        job.records.read().orderBy("file_id", "record_no").select("usage_id")
    ) == [("U-1",), ("U-2",), ("U-3",)]
    assert job.rejects.read().count() == 5


def test_raises_when_batch_exceeds_file_id_limit(spark, tmp_path, inbox, monkeypatch):
    monkeypatch.setattr("meterwash.streaming.files._IDS_PER_BATCH", 1)
    for file_name in ("a.csv", "b.csv"):
        (inbox / file_name).write_text(HEADER)
    with pytest.raises(StreamingQueryException, match="at most 1 files"):
        FileIngestStream(spark, str(tmp_path / "out")).catch_up(
            read_file_stream(spark, str(inbox))
        )


def test_ingest_ledger_matches_reference_on_sample_data(spark, medium_dir):
    files = sorted(
        pq.read_table(f"{medium_dir}/billing_files.parquet").to_pylist(),
        key=lambda file: file["file_id"],
    )
    _, file_stats = reference_parse_csv(
        {file["file_id"]: file["body"] for file in files}
    )

    expected, seen = [], set()
    for file, (file_id, accepted, *counts) in zip(files, file_stats):
        dedup_key = (file["file_name"], file["body"])
        entry = (
            ("resent", 0, 0)
            if dedup_key in seen
            else ("loaded" if accepted else "rejected", *counts)
        )
        expected.append((file_id, file["file_name"], *entry))
        seen.add(dedup_key)
    assert_same_rows(
        collect_tuples(streams.stream_ingest_files(spark, medium_dir)), expected
    )
