"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from meterwash.operators.standardize import standardize
from meterwash.plans import cleaning, columns, profiles, reporting
from meterwash.plans.tables import Tables
from meterwash.schema import ROW_LOCAL_COLUMNS, TEXT_COLUMNS
from meterwash.sources.scratch import materialize
from tests.support import physical_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_LIMIT_BYTES = 8000


@pytest.fixture(autouse=True)
def full_static_plans(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"raw_billing.*ReadSchema: (.*)", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_rule_prunes_columns_and_does_not_shuffle(spark, small_dir):
    plan = physical_plan(columns.convert_currency(spark, small_dir))
    assert get_scanned_columns(plan) == {"row_order", "cost", "currency", "fx_rate"}
    assert "Exchange" not in plan


def test_report_scans_export_once_and_prunes_columns(spark, small_dir):
    plan = physical_plan(reporting.usage_by_account_sku(spark, small_dir))
    assert plan.count("raw_billing") == 1
    assert get_scanned_columns(plan) == {
        "row_order",
        "account",
        "ts",
        "sku",
        "usage",
        "unit",
        "cost",
        "currency",
        "fx_rate",
    }


def test_cleaning_avoids_python_udfs_and_deduplicates_before_single_shuffle(
    spark, small_dir
):
    plan = physical_plan(cleaning.project_clean_table(spark, small_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_limited_profile_section_is_planned_as_top_k(spark, small_dir):
    assert "TakeOrderedAndProject(limit=10" in physical_plan(
        profiles.value_counts(spark, small_dir)
    )


def test_filter_on_clean_column_does_not_duplicate_rule_expression(spark, small_dir):
    standardized_df = standardize(Tables(spark, small_dir).export, ["ts_utc"])
    filtered_plan = physical_plan(
        standardized_df.filter("ts_utc IS NOT NULL AND row_order > 5")
    )
    assert filtered_plan.count("JANUARY") == physical_plan(standardized_df).count(
        "JANUARY"
    )
    assert "GreaterThan(row_order,5)" in filtered_plan


@pytest.mark.parametrize(
    "wanted",
    [
        ROW_LOCAL_COLUMNS,
        (*ROW_LOCAL_COLUMNS, *TEXT_COLUMNS),
        [name for name in ROW_LOCAL_COLUMNS if "clean" in name],
    ],
    ids=["clean", "clean and raw", "without usage"],
)
def test_codegen_methods_stay_within_jit_limit(spark, small_dir, capsys, wanted):
    Tables(spark, small_dir).kept(*dict.fromkeys(wanted)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= JIT_METHOD_LIMIT_BYTES
