"""Tests for loading billing exports. The inline files are synthetic, and many are deliberately malformed."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from meterwash import as_text
from meterwash.functions.vocabulary import NULL_MARKERS
from meterwash.operators.profile import infer_types
from meterwash.plans import sql, storage
from meterwash.schema import TEXT_COLUMNS
from meterwash.session import defaults_for
from meterwash.sources import csv_records, drop_folder
from meterwash.sources.exports import MissingColumnsError
from meterwash.sources.scratch import materialize
from tests.support import assert_same_rows, column, export, collect_tuples

HEADER = ",".join(name.title() for name in TEXT_COLUMNS)
CSV_FRAGMENTS = [
    "a",
    "é😀",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\\",
    "#",
    "NA",
    "null",
    "'",
    "\t",
    "\r",
    "\uffff",
]
EDGE_CASE_FILES = [
    "",
    "\N{BOM}",
    HEADER,
    f"\n{HEADER}\n{HEADER}",
    f"{HEADER},\nx",
    f"x\n{HEADER}\nx",
    "Statement,Total\n1,2",
    "\N{BOM}" + ",".join(f'"{name}"' for name in TEXT_COLUMNS) + "\r\nx",
    f"{HEADER}\n{',' * 28}\n{',' * 27}",
    f'{HEADER}\n"a\r",b\r\n\uffff,c\n{"," * 27}"z\r"\r',
]


def reference_parse_csv(bodies: dict[int, str]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected records and per-file statistics, parsed with Python's csv module."""
    records, file_stats = [], []
    for file_id, body in bodies.items():
        header, *rows = list(
            filter(
                None, csv.reader(io.StringIO(body.removeprefix("\N{BOM}"), newline=""))
            )
        ) or [[]]
        accepted = tuple(map(str.lower, header)) == TEXT_COLUMNS
        valid_rows = [
            row + [""] * (28 - len(row)) for row in rows if accepted and len(row) <= 28
        ]
        for record_no, row in enumerate(valid_rows, 1):
            records.append(
                (
                    file_id,
                    record_no,
                    *(None if cell in NULL_MARKERS else cell for cell in row),
                )
            )
        file_stats.append(
            (
                file_id,
                accepted,
                len(valid_rows),
                len(rows) - len(valid_rows) if accepted else 0,
            )
        )
    return records, file_stats


def random_csv_body(rng: random.Random) -> str:
    def random_cell() -> str:
        text = "".join(
            rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 5] * 200 + [9000]))
        )
        unquoted = not set(text) & set(',"\r\n') and rng.random() < 0.8
        return text if unquoted else '"' + text.replace('"', '""') + '"'

    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    lines = [
        HEADER,
        *(
            ",".join(
                random_cell() for _ in range(rng.choice([0, 1, 27, 28, 28, 29, 31]))
            )
            for _ in range(60)
        ),
    ]
    body = rng.choice(["", "\N{BOM}"]) + "".join(
        line + rng.choice(line_endings) for line in lines
    )
    return body if rng.random() < 0.5 else body.rstrip("\r\n")


@pytest.fixture(params=["from a folder", "from a table", "split over tasks"])
def load(request, spark, tmp_path):
    def load_csv(bodies: dict[int, str]) -> drop_folder.CsvLoadResult:
        archive_df = spark.createDataFrame(
            list(bodies.items()), "file_id bigint, body string"
        )
        if request.param == "from a table":
            return drop_folder.parse_bodies(archive_df)
        drop_folder.unpack_files(archive_df, str(tmp_path / "drop"))
        if request.param == "from a folder":
            return drop_folder.read_drop_folder(spark, str(tmp_path / "drop"))
        split_conf = {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "1",
        }
        with defaults_for(spark, split_conf):
            return drop_folder.read_drop_folder(
                spark, str(tmp_path / "drop"), split_above_bytes=len(HEADER) + 1
            )

    return load_csv


def test_csv_parsing_matches_python_csv_reader(load, monkeypatch):
    monkeypatch.setattr(csv_records, "_CHUNK_BITS", 2)
    rng = random.Random(9)
    bodies = dict(
        enumerate(
            EDGE_CASE_FILES + [random_csv_body(rng) for _ in range(12)], 5_000_000_000
        )
    )

    loaded, (records, file_stats) = load(bodies), reference_parse_csv(bodies)
    assert_same_rows(collect_tuples(loaded.records), records)
    assert_same_rows(
        collect_tuples(
            loaded.files.select("file_id", "accepted", "n_records", "n_rejected")
        ),
        file_stats,
    )
    rejects = [
        (file_id,)
        for file_id, accepted, _, n_rejected in file_stats
        for _ in range(n_rejected if accepted else 1)
    ]
    assert_same_rows(collect_tuples(loaded.rejects().select("file_id")), rejects)


def test_malformed_file_does_not_affect_other_files(load, monkeypatch):
    monkeypatch.setattr(csv_records, "_CHUNK_BITS", 0)
    bodies = {
        1: f'{HEADER}\nU-0\n"open,a\n' + "b\n" * 500,
        2: f"{HEADER}\nU-1\nU-2",
        3: f'{HEADER}\na"b,"c"d"\n"',
        4: f"{HEADER}\n{',' * 300_000}\nx",
        5: f'{HEADER}\n5" disk\n"U\n""\n\n",\n"\n"',
    }
    loaded = load(bodies)
    records = [(1, 1, "U-0"), (2, 1, "U-1"), (2, 2, "U-2"), (3, 1, 'a"b'), (4, 1, "x")]
    records += [(5, 1, '5" disk'), (5, 2, 'U\n"\n\n'), (5, 3, "\n")]
    assert_same_rows(
        collect_tuples(loaded.records.select("file_id", "record_no", "usage_id")),
        records,
    )
    unclosed_quote = "a quote is never closed"
    rejects = [
        (1, unclosed_quote, '"open,a'),
        (3, unclosed_quote, '"'),
        (4, "too many cells", "," * 300_000),
    ]
    assert_same_rows(collect_tuples(loaded.rejected_records), rejects)


def test_hidden_files_are_reported(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("_march.csv", "april.csv", "sub/.may.csv", "_SUCCESS"):
        (tmp_path / name).write_text(f"{HEADER}\nU-1")
    for source, expected in {
        tmp_path: ["_march.csv", ".may.csv"],
        tmp_path / "_march.csv": ["_march.csv"],
    }.items():
        rejects = collect_tuples(
            drop_folder.read_drop_folder(spark, str(source))
            .rejects()
            .select("file_path", "reason")
        )
        assert [Path(path).name for path, _ in sorted(rejects)] == expected
        assert all(reason.startswith("name begins") for _, reason in rejects)


@pytest.mark.parametrize(
    "split_above_bytes",
    [None, len(HEADER) + 6, len(HEADER) + 7],
    ids=["default", "one", "none"],
)
def test_file_ids_default_to_path_order(spark, tmp_path, split_above_bytes):
    for name, body in {
        "b 100%.csv": f"{HEADER}\nsecond",
        "a.csv": f"{HEADER}\nfirst",
        "c.csv": "",
    }.items():
        (tmp_path / name).write_text(body)
    loaded = drop_folder.read_drop_folder(spark, str(tmp_path), split_above_bytes)
    assert_same_rows(
        collect_tuples(loaded.records.select("file_id", "usage_id")),
        [(1, "first"), (2, "second")],
    )
    assert collect_tuples(loaded.rejects().select("file_id")) == [(3,)]


def test_sample_archive_matches_reference_parser(spark, medium_dir):
    archive = pq.read_table(f"{medium_dir}/billing_files.parquet").to_pydict()
    records, file_stats = reference_parse_csv(
        dict(zip(archive["file_id"], archive["body"]))
    )
    assert_same_rows(collect_tuples(storage.csv_ingest(spark, medium_dir)), records)
    row_counts = [
        (file_id, name, n)
        for file_id, _, n, _ in file_stats
        if n
        for name in TEXT_COLUMNS
    ]
    assert_same_rows(
        collect_tuples(
            storage.csv_scan(spark, medium_dir).select(
                "file_id", "column_name", "n_rows"
            )
        ),
        row_counts,
    )


def test_infers_column_types(spark):
    cases = [
        ("empty", [None]),
        ("bigint", [" +1\t", "-9223372036854775808", "0" * 30, None]),
        ("double", ["1", "9223372036854775808"]),
        ("double", ["1.", ".5e-3", "-INF", "Infinity"]),
        ("boolean", ["TRUE", " false"]),
        *(
            ("string", ["1", cell])
            for cell in ("true", "12f", "1,200", "2025-03-14", "1\xa0", "1\n", " ", "٣")
        ),
    ]
    df = spark.createDataFrame(
        [(i, cell) for i, (_, cells) in enumerate(cases) for cell in cells], ["no", "a"]
    )
    expected = [
        (i, "a", dtype, len(cells), len(cells) - cells.count(None))
        for i, (dtype, cells) in enumerate(cases)
    ]
    assert_same_rows(collect_tuples(infer_types(df, "no", ["a"])), expected)


def test_only_exact_null_markers_become_null(spark):
    non_markers = ["na", " N/A", " ", "NONE", "007"]
    text_df = as_text(
        export(spark, ({"service": cell} for cell in (*NULL_MARKERS, *non_markers)))
    )
    assert (
        column(text_df, "service")
        == column(as_text(text_df), "service")
        == [None] * len(NULL_MARKERS) + non_markers
    )


def test_as_text_tolerates_schema_drift_but_rejects_missing_required_columns(spark):
    df = (
        export(spark, [{}])
        .drop("provider")
        .withColumns({"USAGE": lit(12), "surplus": lit(1)})
    )
    text_df = as_text(df)
    assert text_df.columns == ["row_order", "received_at", *TEXT_COLUMNS]
    assert collect_tuples(text_df.select("usage", "provider")) == [("12", None)]
    with pytest.raises(MissingColumnsError, match="read: ts, cost"):
        as_text(df.drop("ts", "cost"))
