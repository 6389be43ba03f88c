"""End-to-end tests for the batch jobs, from the CLI to the output files. All records are synthetic."""

import json
import logging

import pyarrow.parquet as pq
import pytest

from meterwash import cli, read_clean_csv
from meterwash.plans import profiles
from meterwash.schema import TEXT_COLUMNS
from meterwash.sources.scratch import materialize
from tests.support import (
    VALID_RECORD,
    export,
    make_export_table,
    collect_tuples,
    read_saved_report,
)


def csv_text(records: list[dict]) -> str:
    rows = (
        [{**VALID_RECORD, **record}.get(name, "") for name in TEXT_COLUMNS]
        for record in records
    )
    return "\n".join(map(",".join, [TEXT_COLUMNS, *rows]))


def test_clean_writes_output_despite_failed_checks_and_overwrites_on_rerun(
    spark, tmp_path, capsys
):
    pq.write_table(
        make_export_table([{}, {"account": "acct001"}, {"account": None}]),
        tmp_path / "export.parquet",
    )
    cli.main(["clean", str(tmp_path / "export.parquet"), str(tmp_path / "out")])
    report = json.loads(capsys.readouterr().out)
    assert (
        report["rows_read"],
        report["duplicates_removed"],
        report["rows_saved"],
    ) == (3, 1, 2)
    assert [
        check["check_name"] for check in report["checks"] if not check["passed"]
    ] == ["account_not_null"]
    assert [
        json.loads(path.read_text())
        for path in (tmp_path / "out" / "report").glob("part-*")
    ] == [report]
    assert read_clean_csv(spark, str(tmp_path / "out" / "clean")).count() == 2

    lines = csv_text([{"usage_id": "007"}, {"usage_id": "008"}]).splitlines()
    reordered = (
        ",".join(["Extra.Column", *reversed(line.split(","))]) for line in lines
    )
    (tmp_path / "export.csv").write_text("\n".join(reordered))
    cli.main(
        [
            "clean",
            str(tmp_path / "export.csv"),
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert collect_tuples(
        read_clean_csv(spark, str(tmp_path / "out" / "clean")).select("usage_id")
    ) == [("007",)]


def test_malformed_csv_records_are_reported_and_quarantined(spark, tmp_path, capsys):
    header, *lines = csv_text(
        [{"usage": "5"}, {"ts": "junk"}, {"cost": "1,200"}, {"ts": "2025-05-01"}]
    ).split("\n")
    (tmp_path / "export.csv").write_bytes(
        "{}\r\n{}\n{}\r\n{}\n{}".format(header, *lines).encode()
    )
    cli.main(
        [
            "clean",
            str(tmp_path / "export.csv"),
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    expected_metrics = {
        "set_aside": 1,
        "rows_read": 3,
        "unreadable_times": 1,
        "anomalies": 0,
        "idle_rows": 1,
    }
    assert expected_metrics.items() <= report.items()
    assert (
        report["nulls"]["ts_utc_corrected"] == 1
        and "account_clean" not in report["nulls"]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out" / "rejects")).select("record_text")
    ) == [(lines[2],)]


def test_shape_and_overview_report_actual_export_columns(spark, tmp_path):
    table = (
        make_export_table([{}])
        .drop_columns(["provider", "collector"])
        .append_column("invoice", [[7]])
    )
    pq.write_table(table, tmp_path / "raw_billing.parquet")
    assert collect_tuples(profiles.table_shape(spark, str(tmp_path))) == [
        (1, 27, ",".join(table.column_names[2:]))
    ]
    profiles.profile_raw_billing(spark, str(tmp_path), str(tmp_path / "out"))
    overview = {"columns": table.column_names[2:], "sample_times": [VALID_RECORD["ts"]]}
    assert read_saved_report(tmp_path / "out" / "overview") == overview


def test_queries_can_be_listed_and_saved(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "table_shape" in capsys.readouterr().out
    cli.main(["query", "table_shape", small_dir, "--save", str(tmp_path / "shape")])
    assert spark.read.parquet(str(tmp_path / "shape")).first().n_columns == 28
