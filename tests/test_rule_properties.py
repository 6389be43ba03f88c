"""Property-based tests for the cleaning rules: exact arithmetic, round trips and robustness to arbitrary input."""

import math
import random
import re
import time
from datetime import datetime, timedelta, timezone
from fractions import Fraction

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from meterwash.operators.freeform_times import parse_freeform
from meterwash.operators.standardize import standardize
from meterwash.schema import CLEAN_TYPES, ROW_LOCAL_COLUMNS, TEXT_COLUMNS
from tests.support import column, collect_dicts, export

# Keep max_examples low because each example builds a whole table and runs a Spark job.
table_test_settings = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
number_strategy = st.from_regex(
    r"[+-]?([0-9]{1,20}(\.[0-9]{0,30})?|\.[0-9]{1,30})([eE][+-]?[0-4]?[0-9])?",
    fullmatch=True,
)
fragment_strategy = st.sampled_from(
    [
        "2025",
        "-",
        "/",
        "03",
        "31",
        " ",
        "T",
        ":",
        "99",
        ".",
        ",",
        "e",
        "+",
        "PM",
        "Mar",
        "\n",
    ]
)
text_strategy = st.text(max_size=12) | st.lists(fragment_strategy, max_size=12).map(
    "".join
)


def table_strategy(values: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(values, min_size=100, max_size=150)


@table_test_settings
@given(cells=table_strategy(number_strategy))
def test_usage_and_fx_rate_match_exact_arithmetic(spark, cells):
    df = export(
        spark, ({"usage": cell, "unit": "hours", "fx_rate": cell} for cell in cells)
    )
    for row in collect_dicts(standardize(df, ["usage_seconds", "fx_rate_clean"])):
        exact = Fraction(row["usage"])
        seconds = math.trunc(exact * 3600)
        assert row["usage_seconds"] == (
            seconds if -(2**63) <= seconds < 2**63 else None
        )
        magnitude = Fraction(math.floor(abs(exact) * 10**4 + Fraction(1, 2)), 10**4)
        assert row["fx_rate_clean"] == (
            None if magnitude >= 10**14 else magnitude if exact > 0 else -magnitude
        )


@table_test_settings
@given(
    times=table_strategy(
        st.tuples(
            st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30)),
            st.integers(-720, 840),
        )
    )
)
def test_timestamps_round_trip_in_every_format(spark, times):
    date_formats = ("%Y/%m/%d", "%d-%m-%Y", "%m/%d/%Y", "%d %b %Y")
    formats = (
        "%Y-%m-%dT%H:%M:%S.%f",
        *(f"{date_format} %H:%M:%S" for date_format in date_formats),
    )
    expected = {}
    for naive, offset_minutes in times:
        instant = naive.replace(tzinfo=timezone.utc)
        local = instant.astimezone(timezone(timedelta(minutes=offset_minutes)))
        texts = [local.isoformat(), naive.strftime("%B %d, %Y %I:%M:%S %p")]
        texts += [
            text
            for fmt in formats
            for text in (naive.strftime(fmt), local.strftime(f"{fmt}%z"))
        ]
        expected.update(dict.fromkeys(texts, instant.replace(microsecond=0)))
    parsed = column(
        standardize(export(spark, ({"ts": text} for text in expected)), ["ts_utc"]),
        "ts_utc",
    )
    assert dict(zip(expected, parsed)) == expected


@table_test_settings
@given(cells=table_strategy(text_strategy))
def test_arbitrary_text_causes_no_errors_or_null_flags(spark, cells):
    df = export(spark, (dict.fromkeys(TEXT_COLUMNS, cell) for cell in cells))
    standardized_df = standardize(df).select(*ROW_LOCAL_COLUMNS)
    assert standardized_df.dtypes == [
        (name, CLEAN_TYPES[name]) for name in ROW_LOCAL_COLUMNS
    ]

    results = collect_dicts(standardized_df)
    assert len(results) == len(collect_dicts(parse_freeform(df))) == len(cells)
    assert all(
        value is not None
        for row in results
        for name, value in row.items()
        if CLEAN_TYPES[name] == "boolean"
    )


def mask_texts(spark, texts: list[str]) -> list[str]:
    df = export(spark, ({"ticket_text": text} for text in texts))
    return column(standardize(df, ["ticket_text_masked"]), "ticket_text_masked")


def test_email_masking_matches_reference_regex(spark):
    rng = random.Random(11)
    reference_regex = re.compile(r"\b[\w.+-]+@[\w-]+\.[a-zA-Z]{2,}\b")
    texts = [
        "".join(rng.choices([*"aé1_.+-@ ", "@b.cd", ".org"], k=rng.randint(1, 16)))
        for _ in range(20_000)
    ]
    assert mask_texts(spark, texts) == [
        reference_regex.sub("***@***.***", text) for text in texts
    ]


def test_email_masking_runs_in_linear_time(spark):
    texts = [fragment * 500_000 + " @" for fragment in ("a.", ".-", "a@")]
    start_time = time.monotonic()
    assert mask_texts(spark, texts) == texts
    assert time.monotonic() - start_time < 30
