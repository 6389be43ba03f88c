"""Compare sample-based and sketch-based estimates with exact results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from meterwash.operators import profile, sketches
from meterwash.plans import profiles
from meterwash.plans.tables import Tables
from meterwash.schema import TEXT_COLUMNS
from tests.support import column, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def loaded(spark, medium_dir):
    return collect_dicts(Tables(spark, medium_dir).export)


def test_approx_distinct_counts_are_within_tolerance(spark, medium_dir, loaded):
    estimates = collect_tuples(profiles.approx_distinct_profile(spark, medium_dir))
    assert {name for name, _, _ in estimates} == set(TEXT_COLUMNS)
    for name, n_non_null, n_distinct in estimates:
        values = [row[name] for row in loaded if row[name] is not None]
        assert n_non_null == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_all_null_column_has_zero_distinct_values(spark):
    assert collect_tuples(
        sketches.estimate_distinct_counts(
            spark.createDataFrame([(None,)], "a string"), ["a"]
        )
    ) == [("a", 0, 0)]


def test_approx_frequent_values_are_within_tolerance(spark, medium_dir, loaded):
    counts = Counter(
        (name, row[name])
        for row in loaded
        for name in ("account", "sku", "region", "resource_id")
    )
    estimates = {
        (name, value): n
        for name, value, n in collect_tuples(
            profiles.approx_frequent_values(spark, medium_dir)
        )
    }
    assert estimates.keys() >= {
        item
        for item, n in counts.items()
        if n >= 0.01 * len(loaded) and item[1] is not None
    }
    for item, estimate in estimates.items():
        assert item[1] is not None and counts[item] >= 0.008 * len(loaded)
        assert abs(estimate - counts[item]) <= 0.001 * len(loaded)


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    value = when(id_col % 100 == 0, "frequent").when(
        id_col % 3 > 0, id_col.cast("string")
    )
    estimates = collect_tuples(
        sketches.estimate_frequent_values(
            spark.range(200_000).select(value.alias("a")), ["a"]
        )
    )
    assert estimates == [("a", "frequent", pytest.approx(2000, abs=200))]


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(8)
    groups = {
        f"n{size}": [rng.randrange(-(2**62), 2**62) for _ in range(size)]
        for size in (1, 2, 7, 20, 100, 40_000)
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [(None, 1)]
    result = collect_tuples(
        sketches.estimate_usage_quantiles(
            spark.createDataFrame(records, "sku_clean string, usage_seconds bigint")
        )
    )
    assert {name: n for name, n, *_ in result} == {
        name: len(values) for name, values in groups.items()
    }
    for name, n, *quantiles in result:
        for probability, quantile in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert quantile in groups[name]
            assert (
                sum(value < quantile for value in groups[name])
                <= (probability + 0.005) * n
            )
            assert (
                sum(value <= quantile for value in groups[name])
                >= (probability - 0.005) * n
            )


def test_sampled_failure_rates_are_close_to_exact_rates(spark, medium_dir):
    columns = (
        "ts_utc",
        "usage_seconds",
        "cost_clean",
        "resource_id_valid",
        "cost_allocation_valid",
    )
    full_df = Tables(spark, medium_dir).records(*columns)
    failure_flags = [
        [value is None or value is False for value in row[1:]]
        for row in collect_tuples(full_df)
    ]
    metrics = ("ts_null", "usage_null", "cost_null", "resource_invalid", "unallocated")
    exact_rates = {
        metric: sum(flags) / len(failure_flags)
        for metric, flags in zip(metrics, zip(*failure_flags))
    }

    estimates = collect_tuples(profiles.sampled_quality_estimate(spark, medium_dir))
    assert [row[0] for row in estimates] == list(metrics)
    for metric, n_rows, n_sampled, rate in estimates:
        assert n_rows == len(failure_flags) and abs(
            n_sampled - n_rows / 10
        ) <= 1.5 * math.sqrt(n_rows)
        assert abs(rate - exact_rates[metric]) <= 5 * math.sqrt(
            exact_rates[metric] * (1 - exact_rates[metric]) / n_sampled
        )


def test_sampling_depends_on_seed_not_partitioning(spark):
    df = spark.range(1000).toDF("row_order")
    sampled = column(profile.sample_rows(df, seed=1), "row_order")
    assert len(set(sampled)) == 10
    assert (
        column(profile.sample_rows(df.repartition(7), seed=1), "row_order") == sampled
    )
    assert column(profile.sample_rows(df, seed=2), "row_order") != sampled
    assert column(profile.sample_rows(df.filter("row_order < 3")), "row_order") == [
        0,
        1,
        2,
    ]


def test_sampling_is_uniform(spark):
    sampled = column(
        profile.sample_rows(spark.range(100_000).toDF("row_order"), n=5000), "row_order"
    )
    assert all(
        400 < n < 600
        for n in Counter(row_order // 10_000 for row_order in sampled).values()
    )


def test_sampled_rows_preserve_raw_timestamps(spark, medium_dir, loaded):
    sampled = set(collect_tuples(profiles.sample_rows(spark, medium_dir)))
    assert len(sampled) == 10 and sampled <= {
        (row["row_order"], row["ts"]) for row in loaded
    }
