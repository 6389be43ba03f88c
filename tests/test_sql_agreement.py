"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

import shutil
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterwash.plans import sql
from meterwash.plans.registry import all_queries
from meterwash.schema import TEXT_COLUMNS
from tests.support import (
    LATE_SCHEMA,
    assert_same_rows,
    connect_duckdb,
    make_export_table,
    collect_tuples,
)

# Synthetic edge-case records appended to the sample tables.
EDGE_CASE_RECORDS = [
    dict.fromkeys(TEXT_COLUMNS),
    dict.fromkeys(TEXT_COLUMNS),
    dict.fromkeys(TEXT_COLUMNS, " NA "),
    *[{"account": "acct900"}] * 3,
    {"account": "ACCT 901"},
    {"account": "acct901", "usage": "10", "unit": "min"},
    {"account": "acct902", "cost": None},
    {"account": "acct902", "cost": "5", "currency": "CHF"},
    {
        "account": "acct902",
        "ts": "2025-03-14 10:01:30",
        "log_skew_seconds": "90",
        "cost": None,
    },
    {"account": "acct903", "ts": "2025-04-01 00:00:10", "log_skew_seconds": "20"},
    {"account": "acct903", "ts": "1500-06-01", "currency": "USD"},
    {"account": "acct903", "ts": "junk", "currency": "EUR", "fx_rate": "-1"},
    {
        "account": "acct903",
        "ticket_text": 'a@example.com @ 12345678901234567890 "quoted",\r\nC:\\new\\',
    },
    *(
        {"account": "acct904", "ts": f"2025-02-{day:02}", "usage": "100"}
        for day in range(1, 14)
    ),
    {"account": "acct904", "ts": "2025-02-14", "usage": "9000"},
]
EDGE_CASE_DELIVERIES = [
    {"delivery_no": 1, **dict.fromkeys(TEXT_COLUMNS)},
    {"delivery_no": 1, "account": "acct900", "cost": "11"},
    {"delivery_no": 1, "account": "acct900", "cost": "12"},
    {"delivery_no": 3, "account": "acct900", "cost": "13"},
    {"delivery_no": 3, "account": "acct902", "cost": "7"},
    *(
        {
            "delivery_no": 2,
            "account": "acct904",
            "ts": f"2025-05-0{day}",
            "usage": "9000",
        }
        for day in range(1, 4)
    ),
]

JOIN_QUERIES = [
    "project_clean_table",
    "flag_duplicates",
    "flag_anomalies",
    "catalog_lookup",
    "fill_missing_fx_rates",
    "clock_skew_by_region",
    "value_counts",
]


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    for path in Path(small_dir).glob("*.parquet"):
        shutil.copyfile(path, folder / path.name)
    edge_case_tables = {
        "raw_billing": make_export_table(EDGE_CASE_RECORDS),
        "late_billing": make_export_table(EDGE_CASE_DELIVERIES, LATE_SCHEMA),
    }
    for name, edge_cases in edge_case_tables.items():
        path = folder / f"{name}.parquet"
        pq.write_table(
            pa.concat_tables([pq.read_table(path).cast(edge_cases.schema), edge_cases]),
            path,
        )
    return str(folder)


def assert_agrees(spark, data_dir: str, name: str) -> None:
    result = all_queries()[name](spark, data_dir)
    expected = pa.table(connect_duckdb(data_dir).sql(sql.build_statement(name)))
    assert result.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(collect_tuples(result), collect_tuples(expected))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since query planning dominates runtime on data this small."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(assert_agrees, spark, data_dir, name)
            for name in query_names
        }


@pytest.mark.parametrize("name", sql.list_statement_names())
def test_query_matches_duckdb(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_duckdb_without_broadcast_joins(
    spark, data_dir, as_if_large, name
):
    assert_agrees(spark, data_dir, name)
