"""Compare usage anomaly scores with pure-Python reference calculations."""

import itertools
import random
import statistics
from datetime import timedelta

import pytest

from meterwash.operators import anomalies
from meterwash.operators.trimming import trim_anomalies
from tests.support import assert_same_rows, collect_dicts, collect_tuples, utc

USAGE_SCHEMA = (
    "row_order bigint, account_clean string, sku_clean string, usage_seconds bigint"
)


def make_usage_data(spark, groups):
    rows = [
        (account, "SKU", value)
        for account, values in groups.items()
        for value in values
    ]
    records = [(i, *row) for i, row in enumerate(rows)]
    return records, spark.createDataFrame(records, USAGE_SCHEMA)


def test_zscore_edge_cases(spark, either_size):
    groups = {
        "eleven": [100] * 10 + [10_000],
        "ten": [100] * 9 + [10_000],
        "low": [10_000] * 10 + [-5],
        "equal": [2**62 + 1] * 49,
        "single": [5],
        "unmeasured": [1, 2, None],
        None: [100] * 20 + [10_000],
    }
    scored = sorted(
        collect_dicts(anomalies.flag_anomalies(make_usage_data(spark, groups)[1])),
        key=lambda row: row["row_order"],
    )
    assert {
        row["account_clean"]: (row["usage_zscore"], row["anomaly_flag"])
        for row in scored
    } == {
        "eleven": (pytest.approx(10 / 11**0.5), True),
        "ten": (pytest.approx(9 / 10**0.5), False),
        "low": (pytest.approx(-10 / 11**0.5), True),
        "equal": (0.0, False),
        "single": (None, False),
        "unmeasured": (None, False),
        None: (None, False),
    }


def test_baseline_handles_constant_and_null_values(spark):
    _, df = make_usage_data(
        spark, {"equal": [1] * 49, "none": [None, None], None: [1, 2]}
    )
    result = collect_tuples(anomalies.baseline(anomalies.usage_moments(df)))
    assert sorted(result) == [
        ("equal", "SKU", 49, 1.0, 0.0),
        ("none", "SKU", 0, None, None),
    ]


def test_mean_is_exact_when_large_values_cancel(spark):
    _, df = make_usage_data(spark, {"A": [2**63 - 1, 7, 5, -(2**63) + 1]})
    assert anomalies.baseline(anomalies.usage_moments(df)).first().mean_usage == 3.0


def test_rolling_zscores_match_reference_sliding_window(spark):
    rng, month = random.Random(3), 30 * 86_400
    seconds = [rng.randrange(-2 * month, 2 * month) for _ in range(150)]
    seconds += [
        second + offset
        for second in seconds[:25]
        for offset in (0, month - 1, month, month + 1)
    ]
    events = [
        ("mixed", second, rng.choice([10**15, *range(100, 140)])) for second in seconds
    ]
    events += [("flat", day * 86_400, 7 if day < 45 else 9) for day in range(46)]
    epoch = utc(1970, 1, 1)
    records = [
        (i, account, "SKU", usage, epoch + timedelta(seconds=ts))
        for i, (account, ts, usage) in enumerate(events)
    ]
    incomplete = [
        (-1, None, "SKU", 1, epoch),
        (-2, "flat", "SKU", None, epoch),
        (-3, "flat", "SKU", 1, None),
    ]
    df = spark.createDataFrame(
        records + incomplete, f"{USAGE_SCHEMA}, ts_utc_corrected timestamp"
    )

    expected = []
    for i, (account, ts, usage) in enumerate(events):
        history = [
            value
            for other_account, other_ts, value in events
            if other_account == account and 0 < ts - other_ts <= month
        ]
        zscore = (
            (usage - statistics.mean(history)) / (statistics.stdev(history) or 1.0)
            if len(history) >= 10
            else None
        )
        expected.append(
            (i, account, "SKU", usage, len(history), zscore, abs(zscore or 0) > 3)
        )
    assert_same_rows(collect_tuples(anomalies.rolling_anomalies(df)), expected)


@pytest.mark.parametrize(
    "values_per_task", [1000, 10], ids=["within tasks", "across tasks"]
)
def test_trimming_matches_iterative_reference(spark, values_per_task):
    rng = random.Random(4)
    groups = {
        "nested": [rng.randrange(90, 110) for _ in range(80)]
        + [10**3, -(10**6), 10**6, 10**18, 10**18],
        "flat after one": [5] * 30 + [900],
        "flat": [2**62] * 30,
        "few": [1, 2, 10**9],
        "unmeasured": [None] * 12,
        None: [5] * 30 + [900],
    }
    records, df = make_usage_data(spark, groups)

    expected = []
    for account in filter(None, groups):
        remaining = [
            record
            for record in records
            if record[1] == account and record[3] is not None
        ]
        for iteration in itertools.count(1):
            values = [record[3] for record in remaining]
            if len(set(values)) < 2:
                break
            mean, stddev = statistics.mean(values), statistics.stdev(values)
            outliers = [
                record for record in remaining if abs(record[3] - mean) > 3 * stddev
            ]
            if not outliers:
                break
            expected += [
                (*record, iteration, (record[3] - mean) / stddev) for record in outliers
            ]
            remaining = [record for record in remaining if record not in outliers]
    assert max(row[4] for row in expected) == 3
    assert_same_rows(
        collect_tuples(trim_anomalies(df, values_per_task=values_per_task)), expected
    )
