"""Boundary tests for the data quality checks. All test data is synthetic."""

import pytest
from meterwash.operators import quality
from meterwash.sources.scratch import materialize
from tests.support import column, collect_dicts, export, collect_tuples


def get_check_results(df):
    return {
        row["check_name"]: (row["observed"], row["passed"])
        for row in collect_dicts(quality.quality_report(df))
    }


def test_count_duplicates_distinguishes_rows_with_same_digest(spark):
    df = spark.createDataFrame(
        [("x", None), ("x", "y"), ("x", "y"), (None, "y")], "a string, b string"
    )
    assert collect_tuples(
        quality.count_duplicates(df, ["a", "b"], digest_of=["a"])
    ) == [(4, 3, 1)]


def test_check_unique_handles_hash_collisions(spark, either_size):
    # Spark's hash skips nulls, so the first two rows collide.
    df = spark.createDataFrame(
        [("x", None), (None, "x"), *[(None, None)] * 9, ("y", "z")],
        "a string, b string",
    )
    assert collect_tuples(quality.check_unique(df, ["a", "b"], "pairs")) == [
        ("pairs", 12, 4, 1, False)
    ]


def test_rows_differing_only_in_null_position_are_not_rescanned(spark):
    df = materialize(
        spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    )
    counts = quality.count_duplicates(df, ["a", "b"])
    assert collect_tuples(counts) == [(2, 2, 0)]
    assert not {*counts.inputFiles()} & {*df.inputFiles()}
