"""Helpers for building test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterwash.schema import TEXT_COLUMNS

RECEIVED_AT = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)
EXPORT_SCHEMA = pa.schema(
    {
        "row_order": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
        **dict.fromkeys(TEXT_COLUMNS, pa.utf8()),
    }
)
LATE_SCHEMA = EXPORT_SCHEMA.insert(2, pa.field("delivery_no", pa.int64()))

# A synthetic record that passes every check.
VALID_RECORD = {
    "account": "ACCT-001",
    "ts": "2025-03-14 10:00:00",
    "sku": "VM-STD-2",
    "usage": "600",
    "unit": "sec",
    "cost": "10.00",
    "currency": "INR",
    "region": "us-east-1",
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_export_table(
    records: Iterable[Mapping], schema: pa.Schema = EXPORT_SCHEMA
) -> pa.Table:
    """Build an Arrow export table. Each record overrides fields of :data:`VALID_RECORD`; ``row_order`` starts at 0."""
    rows = [
        {"row_order": i, "received_at": RECEIVED_AT, **VALID_RECORD, **overrides}
        for i, overrides in enumerate(records)
    ]
    return pa.Table.from_pylist(rows, schema)


def export(
    spark: SparkSession, records: Iterable[Mapping], schema: pa.Schema = EXPORT_SCHEMA
) -> DataFrame:
    """Build an export DataFrame, repartitioned so Spark executes queries instead of folding them into the plan."""
    return spark.createDataFrame(make_export_table(records, schema)).repartition(
        3, "row_order"
    )


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps as timezone-aware UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types))).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(result)]


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted by ascending ``row_order``."""
    return [
        row[name] for row in sorted(collect_dicts(df), key=lambda row: row["row_order"])
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""

    def sort_key(row: Sequence) -> tuple[list, list]:
        non_null = [(i, value) for i, value in enumerate(row) if value is not None]
        non_floats = [
            (i, str(value)) for i, value in non_null if not isinstance(value, float)
        ]
        return non_floats, [
            (i, value) for i, value in non_null if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def read_saved_report(report_dir: Path) -> dict:
    (path,) = report_dir.glob("part-*")
    return json.loads(path.read_text())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
