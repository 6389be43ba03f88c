"""Tests for proposed repairs to misparsed timestamps and costs. Inputs are synthetic edge cases."""

from decimal import Decimal

from meterwash.reports import repairs
from tests.support import collect_dicts, export, utc


def test_flags_timestamps_inconsistent_with_arrival_time(spark):
    cases = {
        "03/06/2025 10:00": ("swapped", utc(2025, 6, 3, 10)),
        "2025-03-06T01:00:00+05:30": ("swapped", utc(2025, 6, 2, 19, 30)),
        "Mar 6, 2025": ("stale", None),
        "1970-01-01": ("stale", None),
        "2025-12-13": ("future", None),
    }
    plausible = ["2025-06-03 11:00", "2025-05-06", "2025-06-04 11:00", "junk", None]
    df = export(
        spark,
        (
            {"ts": text, "received_at": utc(2025, 6, 3, 12)}
            for text in [*cases, *plausible]
        ),
    )
    flagged = collect_dicts(repairs.implausible_times(df))
    assert {row["ts"]: (row["problem"], row["ts_proposed"]) for row in flagged} == cases


def test_proposes_repairs_for_misparsed_cost_notations(spark):
    cases = {
        "1,200": ("grouping_comma", 1200),
        "₹12,34,567": ("grouping_comma", 1234567),
        "Rs. 1,500": ("abbreviation_point", 1500),
        "($1,050.25)": ("brackets", Decimal("-1050.25")),
        "−4.10": ("typographic_minus", Decimal("-4.1")),
        "−4,10 €": ("typographic_minus", Decimal("-4.1")),
        "-2.17E+01": ("exponent", Decimal("-21.7")),
        "1e3": ("exponent", 1000),
        **dict.fromkeys(
            ["-$2.1E+01", "(2.1E+01)", "−2.1E+01", "-210e−1"], ("exponent", -21)
        ),
        "1,234.5e2": ("exponent", 123450),
        "1.234.567": ("grouping_points", 1234567),
    }
    correctly_parsed = [
        "1,20",
        "0,125",
        "1234,567",
        "1,200.50",
        "1.200,50",
        "5 EUR",
        "free",
        "n.a.",
        None,
    ]
    flagged = collect_dicts(
        repairs.misread_costs(
            export(spark, ({"cost": value} for value in [*cases, *correctly_parsed]))
        )
    )
    assert {
        row["cost"]: (row["notation"], row["cost_proposed"]) for row in flagged
    } == cases
