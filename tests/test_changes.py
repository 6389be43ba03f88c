"""Tests for jobs that report or track schema drift, data drift and catalog changes. All inputs are synthetic."""

from bisect import bisect_right

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from meterwash.plans import checks, storage
from meterwash.plans.tables import Tables
from meterwash.reports import drift
from meterwash.schema import TEXT_COLUMNS
from tests.support import assert_same_rows, collect_dicts, export, collect_tuples, utc


def test_layout_profile_reports_extra_moved_and_missing_columns(spark, tmp_path):
    bodies = [
        "Usage_ID,TS,ts,Note \nU-1,N/A\n,,,,\nU-2,x,,y",
        "",
        '\n"usage_id",ts,ts,note \r\n,x,x,x',
    ]
    days = [utc(2025, 1, day) for day in (9, 2, 3)]
    archive = {
        "file_id": [5, 6, 7],
        "file_name": ["a"] * 3,
        "received_at": days,
        "body": bodies,
    }
    pq.write_table(pa.table(archive), tmp_path / "billing_files.parquet")

    columns = [
        (1, "usage_id", "expected", 1),
        (2, "ts", "moved", 1),
        (3, "ts", "expected", 2),
    ]
    columns += [(4, "note ", "extra", 1)]
    columns += [
        (None, name, "absent", None)
        for name in TEXT_COLUMNS
        if name not in ("usage_id", "ts")
    ]
    expected = [
        (5, *column, 2, days[2], days[0], 3, n_null) for *column, n_null in columns
    ]
    expected += [
        (6, None, name, "absent", 1, days[1], days[1], 0, None) for name in TEXT_COLUMNS
    ]
    assert_same_rows(
        collect_tuples(storage.profile_export_layouts(spark, str(tmp_path))), expected
    )


def reference_drift(name: str, baseline: list, delivered: list) -> tuple:
    base_values, new_values = (
        sorted(value for value in sample if value is not None)
        for sample in (baseline, delivered)
    )
    stats = (
        len(delivered),
        1 - len(new_values) / len(delivered),
        1 - len(base_values) / len(baseline),
    )
    if not base_values or not new_values:
        return *stats, None, None
    if name in drift.CATEGORICAL_COLUMNS:
        diffs = [
            abs(
                new_values.count(x) / len(new_values)
                - base_values.count(x) / len(base_values)
            )
            for x in {*base_values, *new_values}
        ]
        return (
            *stats,
            sum(diffs) / 2,
            sum(value not in base_values for value in new_values),
        )
    diffs = [
        abs(
            bisect_right(new_values, x) / len(new_values)
            - bisect_right(base_values, x) / len(base_values)
        )
        for x in base_values + new_values
    ]
    return (
        *stats,
        max(diffs),
        sum(not base_values[0] <= value <= base_values[-1] for value in new_values),
    )


def test_drift_matches_python_reference(spark, small_dir):
    tables = Tables(spark, small_dir)
    columns = (*drift.CATEGORICAL_COLUMNS, *drift.NUMERIC_COLUMNS)
    baseline = collect_dicts(tables.records(*columns))
    late_records = collect_dicts(
        tables.cleaner.standardize(tables.late_deliveries, ["delivery_no", *columns])
    )
    late_records = {record["row_order"]: record for record in late_records}.values()
    expected = []
    for delivery_no in {record["delivery_no"] for record in late_records}:
        delivery = [
            record for record in late_records if record["delivery_no"] == delivery_no
        ]
        for name in columns:
            samples = (
                [record[name] for record in records] for records in (baseline, delivery)
            )
            expected.append((delivery_no, name, *reference_drift(name, *samples)))
    assert_same_rows(collect_tuples(checks.delivery_drift(spark, small_dir)), expected)
