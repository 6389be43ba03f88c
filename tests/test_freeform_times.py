"""Tests for free-form timestamp parsing. All test records have a ``received_at`` of 30 June 2025."""

from datetime import timedelta

from meterwash.operators.freeform_times import parse_freeform
from meterwash.plans import cleaning, columns
from tests.support import column, collect_dicts, export, utc

AFTERNOON = utc(2025, 3, 14, 15, 30)
MARCH_14 = utc(2025, 3, 14)

CASES = {
    "2025-03-14 15:30": (AFTERNOON, "standard", None),
    "Fri, 14 Mar 2025 15:30:00 GMT": (AFTERNOON, "freeform", None),
    "Friday, March 14th, 2025 at 3:30 p.m.": (AFTERNOON, "freeform", None),
    "Fri Mar 14 21:00:00 IST 2025": (AFTERNOON, "freeform", None),
    "Fri Mar 14 2025 21:00:00 GMT+0530 (IST)": (AFTERNOON, "freeform", None),
    "Fri Mar 14 10:30:00 -0500 2025": (AFTERNOON, "freeform", None),
    "14/Mar/2025:15:30:00 +0000": (AFTERNOON, "freeform", None),
    "8:30am PDT on the 14th of March 2025": (AFTERNOON, "freeform", None),
    "14.03.2025 16:30 CET": (AFTERNOON, "freeform", None),
    "2025-03-14T17:30:00+02": (AFTERNOON, "freeform", None),
    "2025-03-14 10:30 AM EST": (AFTERNOON, "freeform", None),
    "20250314T153000Z": (AFTERNOON, "freeform", None),
    "1741966200": (AFTERNOON, "freeform", None),
    "1741966200123": (AFTERNOON, "freeform", None),
    "03-14-2025 15:30 UTC+0": (AFTERNOON, "freeform", None),
    "3/14/25 3:30 PM": (AFTERNOON, "freeform", "century"),
    "14-Mar-25": (MARCH_14, "freeform", "century"),
    "14MAR2025": (MARCH_14, "freeform", None),
    "20250314": (MARCH_14, "freeform", None),
    "August 1st 2025, noon": (utc(2025, 8, 1, 12), "freeform", None),
    "Sept. 3 '99 5pm": (utc(1999, 9, 3, 17), "freeform", "century"),
    "29 Feb": (utc(2024, 2, 29), "freeform", "year"),
    "2025-03-14 15:30:00,123": (AFTERNOON, "freeform", None),
    "15:30:00,14 March 2025": (AFTERNOON, "freeform", None),
    "14 March 2025 GMT+5:30": (utc(2025, 3, 13, 18, 30), "freeform", None),
    "UTC-3:30 14 March 2025 12:00": (AFTERNOON, "freeform", None),
    "14 March": (MARCH_14, "freeform", "year"),
    "Dec 24 18:00": (utc(2024, 12, 24, 18), "freeform", "year"),
    "March 2025": (utc(2025, 3, 1), "freeform", "day"),
    "2025-03": (utc(2025, 3, 1), "freeform", "day"),
    "03/2025": (utc(2025, 3, 1), "freeform", "day"),
    "2025": (utc(2025, 1, 1), "freeform", "month,day"),
    None: (None, "missing", None),
    **dict.fromkeys(
        [
            "pending",
            " ",
            "15:30",
            "Friday",
            "2025-02-30",
            "30.02.25",
            "14 March 2025 25:61",
            "14 March 2025 XYZ",
            "42",
        ],
        (None, "unreadable", None),
    ),
}


def test_parses_freeform_formats(spark):
    parsed = collect_dicts(
        parse_freeform(export(spark, ({"ts": text} for text in CASES)))
    )
    assert {
        row["ts"]: (row["ts_utc"], row["reading"], row["assumed"]) for row in parsed
    } == CASES


def test_round_trip_over_a_year(spark):
    formats = (
        "%A, %d %B %Y %H:%M:%S UTC",
        "%a %b %d %H:%M:%S %Y",
        "%d.%m.%y %H:%M:%S",
        "%I:%M:%S%p %m/%d/%y",
    )
    timestamps = [
        utc(2024, 7, 1) + timedelta(seconds=86_400 * day + 4_001 * day % 86_400)
        for day in range(365)
    ]
    expected = {ts.strftime(fmt): ts for ts in timestamps for fmt in formats}
    parsed = column(
        parse_freeform(export(spark, ({"ts": text} for text in expected))), "ts_utc"
    )
    assert dict(zip(expected, parsed)) == expected


def test_standard_formats_match_strict_parser(spark, medium_dir):
    freeform_values = column(
        cleaning.parse_freeform_timestamps(spark, medium_dir), "ts_utc"
    )
    strict_values = column(columns.normalize_timestamp(spark, medium_dir), "ts_utc")
    assert all(
        strict is None or strict == freeform
        for strict, freeform in zip(strict_values, freeform_values, strict=True)
    )
