"""Unit tests for each cleaning rule. All inputs are synthetic, and many are deliberately malformed."""

from decimal import Decimal

import pytest

from meterwash.operators.standardize import (
    RULES,
    coerce_numeric,
    normalize_nulls,
    get_raw_input_columns,
    standardize,
)
from tests.support import column, export, collect_tuples, utc

TEN_THIRTY = utc(2025, 3, 14, 10, 30)
MARCH_FOURTH = utc(2025, 3, 4)

# Maps (clean column, *raw input columns) to {expected value: inputs that produce it}.
CASES = {
    ("account_clean", "account"): {
        "ACCT-003": ["acct003", "acct_003", " Acct 003", "Acct\xa0003\t", "ACCT-003"],
        "ACCT-3": ["acct3"],
        "ACCT--3": ["acct__3"],
        "XACCT-1ACCT-٢": ["xacct1acct٢"],
        "N/A": ["n/a"],
        None: [None, "", " \N{IDEOGRAPHIC SPACE}", "NA", " na ", "N/A\n"],
    },
    ("ticket_id_clean", "ticket_id"): {
        "T-0679": ["tkt-0679", "ticket0679", " T-0679 "],
        "TKT_6679": ["tkt_6679"],
        "T6679": ["t6679"],
        "TKT-1\nX": ["tkt-1\nx"],
        None: [None, "na"],
    },
    ("incident_id_clean", "incident_id"): {
        "INC-6123": ["Incident-6123", "INCI_6123", "inc6123", "incident6123"],
        "INC_6123": ["inc_6123"],
        None: [None, "NA"],
    },
    ("price_version_clean", "price_version"): {
        "V1": ["1", "v1", "V1.0"],
        "2025-Q1": ["2025q1", "2025-q1"],
        "V2025": ["2025"],
        "V1.5": ["v1.5"],
        "NA": ["NA "],
        "UNKNOWN": [None, "na", " "],
    },
    ("sku_clean", "sku"): {
        "VM-STD-2": ["vm.std.2", "VM_STD_2", "vmstd2"],
        "DB-STD-1": ["db_std_1"],
        "VM STD 2": ["vm std 2"],
        "NA": ["na"],
        None: [None, "\t"],
    },
    ("resource_id_clean", "resource_id"): {
        "RES-VM-001": ["res_vm_001", "res.vm.001"],
        "RES-K8S-É7": ["res-k8s-é7"],
        "INVALID-RES-VM-001-A": ["res-vm-001_a"],
        "INVALID-VM-1": ["vm-1"],
        None: [None, "na"],
    },
    ("resource_id_valid", "resource_id"): {
        True: ["res_db_1", None],
        False: ["vm-1", "RES-VM-", "invalid"],
    },
    ("ts_utc", "ts"): {
        TEN_THIRTY: [
            "2025-03-14 10:30:00",
            "2025/03/14 10:30",
            "14-03-2025 10:30",
            "14/03/2025 10:30",
            "3/14/2025 10:30 am",
            "2025-03-14T16:00:00+05:30",
            "2025-3-14 5:30 -0500",
            "2025-03-14t10:30:00.999999999999z",
            "\xa02025-03-14 10:30 utc ",
            "2025-03-14 34:30",
            "march 14 2025 10:30:00",
            "14-Mar-2025 10:30Z",
        ],
        MARCH_FOURTH: [
            "04-03-2025",
            "03/04/2025",
            "Mar 4, 2025",
            "4 MAR 2025",
            "2025-3-4 12:00AM",
            "2025-03-04 24:00",
        ],
        utc(2025, 3, 14, 1, 5): ["2025-03-14 25:05", "2025-03-14 25:05:00"],
        utc(2025, 3, 14, 12, 5): ["2025-03-14 12:05 PM"],
        utc(2025, 3, 9, 2, 30): ["2025-03-09 02:30:00"],
        utc(1, 1, 1): ["0001-01-01"],
        None: [
            *(
                None,
                "junk",
                "na",
                "10:30",
                "2025",
                "2025-02-30",
                "2025-13-01 00:00:00",
                "03-14-2025",
                "13/13/2025",
            ),
            *(
                "2025-03-14T24:00:00",
                "2025-03-14 48:00",
                "2025-03-14 10:60",
                "2025-03-14 10:30:60",
            ),
            *(
                "2025-03-14 13:00 PM",
                "0000-01-01",
                "9999-12-31 23:00:00-05:00",
                "Marc 4, 2025",
                "٢٠٢٥-03-14",
            ),
        ],
    },
    ("ts_parse_failed", "ts"): {True: ["junk", "na", " "], False: [None, "2025-03-14"]},
    ("log_skew_seconds_clean", "log_skew_seconds"): {
        -1.9: ["-1.9", " -19e-1\xa0"],
        5.0: ["+5", "5."],
        None: [None, "12s", "12f", "1,5", "NaN", "inf", "1e999", "0x10", "."],
    },
    ("ts_utc_corrected", "ts", "log_skew_seconds"): {
        utc(2025, 3, 14, 10, 28, 30): [("2025-03-14 10:30", "90")],
        utc(2025, 3, 14, 10, 30, 1): [("2025-03-14 10:30", "-1.9")],
        TEN_THIRTY: [
            ("2025-03-14 10:30", skew)
            for skew in (None, "abc", "1e18", "-1e300", "7e10", "0.9")
        ],
        None: [(None, "90")],
    },
    ("large_skew", "log_skew_seconds"): {True: ["61", "-60.5"], False: ["60", None]},
    ("usage_seconds", "usage", "unit"): {
        12000: [("12,000", "sec"), ("1.2E+4", None), (" , 200 ", " Min")],
        5400: [("1.5", "HRS")],
        246: [("4.1", "min"), ("4.100e0", "minutes")],
        2: [("2", "mins"), ("2.", "h")],
        1: [("0.01" + "6" * 37 + "7", "min")],
        0: [
            ("0.01" + "6" * 38, "min"),
            ("-.5", "s"),
            ("1e-999999999999", "s"),
            ("0e99", "s"),
        ],
        -1: [("-1.9", "s")],
        2**63 - 1: [("9223372036854775807.9", "s")],
        -(2**63): [("-9223372036854775808", "s")],
        None: [
            (usage, "min")
            for usage in (
                None,
                "abc",
                "inf",
                "12d",
                "1.2.3",
                "-",
                "٣",
                "2e17",
                "1e999999999999",
            )
        ],
    },
    ("is_idle_resource", "usage"): {True: ["299", "0", "-1"], False: ["300", None]},
    ("cost_clean", "cost"): {
        Decimal("1200.50"): ["₹1,200.50", "1\xa0200,5 EUR"],
        Decimal("1234.56"): ["1.234,56", "1234,56"],
        Decimal("120000.50"): ["1,20,000.50"],
        Decimal("-2.68"): ["-$2.675"],
        Decimal("2.67"): ["2.674999999999999999999999999999999999999999999999"],
        Decimal("1.20"): ["1,200"],
        Decimal("0.50"): ["Rs. 500"],
        Decimal("13.00"): ["1e3"],
        None: [
            None,
            "1,234,567",
            "(50.00)",
            "free",
            "−4.10",
            "₩9",
            "٣",
            "9999999999999999.995",
        ],
    },
    ("currency_clean", "currency"): {
        "USD": ["us dollar", "$", "Canadian Dollar", "EUR/USD"],
        "INR": ["rupees", "₹"],
        "EUR": ["euro", "€"],
        "GBP": [" gbp"],
        "£": ["£"],
        "UNKNOWN": [None, "NA"],
    },
    ("fx_rate_clean", "fx_rate"): {
        Decimal("83.1235"): ["83.12345", "8.312346e1"],
        Decimal("0.0000"): ["0", "1e-999999999999"],
        None: [None, "83,12", "NA", "₹90", "1e14"],
    },
    ("cost_inr", "cost", "currency", "fx_rate"): {
        Decimal("835.00"): [("10", "USD", "83.5")],
        Decimal("-0.01"): [("-0.01", "GBP", "0.5")],
        Decimal("10.00"): [
            ("10", "INR", "83.5"),
            ("10", "USD", "0.00001"),
            ("10", "JPY", "0.55"),
            ("10", None, None),
        ],
        None: [
            (None, "USD", "83.5"),
            ("10", "USD", None),
            ("9999999999999999", "EUR", "99999999999999"),
        ],
    },
    ("region_clean", "region"): {
        "ap-south-1": ["Asia Pacific (Mumbai)", "ap \t south 1", "AP-SOUTH-1"],
        "ap-southeast-1": ["Singapore"],
        "us_west_2": ["US_WEST_2"],
        "na": ["NA "],
        None: [None, "na"],
    },
    ("free_tier_clean", "free_tier_flag"): {
        "FREE_TIER": ["free-tier", "not free", "ti_er"],
        "CREDIT": ["free_credit"],
        "NONE": ["yes", None],
    },
    ("pricing_type_clean", "pricing_type"): {
        "ON_DEMAND": ["on-demand", "od", "reserved period"],
        "RESERVED": ["ri", "spot price"],
        "SPOT": ["Pre-emptible"],
        "UNKNOWN": ["On Demand", None],
    },
    ("tag_owner_clean", "tag_owner"): {
        "team-alpha": ["TeamAlpha", "grp_alpha", "team _ alpha"],
        "team-data-éng": ["Group Data_Éng"],
        "team-": ["team"],
        "core-team": ["core team"],
        "UNTAGGED": [None, "NA"],
    },
    ("tag_env_clean", "tag_env"): {
        "PROD": ["production"],
        "DEV": ["Development"],
        "STAGING": ["stage"],
        "TEST": ["qa"],
        "UNKNOWN": ["uat", "Na"],
        "UNTAGGED": [None, "NA"],
    },
    ("department_clean", "department"): {
        "ENGINEERING": ["eng"],
        "DATA_SCIENCE": ["data science", "Data-Science"],
        "PRODUCT": ["prod"],
        "UNALLOCATED": ["Security", "data\tscience", None],
    },
    ("project_clean", "project"): {
        "PROJ-ALPHA": ["alpha", "proj_alpha"],
        "UNALLOCATED": ["PROJ-GAMMA", "unknown"],
    },
    ("cost_allocation_valid", "department", "project"): {
        True: [("fin", "beta")],
        False: [("fin", None), ("ml", "beta")],
    },
    ("sla_event_clean", "sla_event"): {
        True: ["yes", " Y", "true", "1", "t"],
        False: ["no", "1.0", None],
    },
    ("ticket_text_masked", "ticket_text"): {
        " ***@***.***\n": [" a.b@example.com\n", " zoé+x@example.org\n"],
        "***@***.***.com": ["a@mail.example.com"],
        "call ***-***-****": ["call 2025550143", "call 2025-03-14"],
        "call +***-***-****": ["call +1 202 555 0143"],
        "(202) 555-0143": ["(202) 555-0143"],
        "raised by [MASKED]": ["raised by Jane Doe", "raised by\n\nJane\xa0Doe"],
        "Contact Jane Doe": ["Contact Jane Doe"],
        "standby Jane Doe": ["standby Jane Doe"],
        "x " * 20_000 + "***@***.***": ["x " * 20_000 + "last@example.com"],
        None: [None],
    },
}


@pytest.mark.parametrize("columns", CASES, ids=lambda columns: columns[0])
def test_rule_produces_expected_values(spark, columns):
    clean_column, *raw_columns = columns
    cases = [
        (cells, expected)
        for expected, inputs in CASES[columns].items()
        for cells in inputs
    ]
    df = export(
        spark,
        (
            dict(zip(raw_columns, cells if len(raw_columns) > 1 else [cells]))
            for cells, _ in cases
        ),
    )
    results = column(standardize(df, [clean_column]), clean_column)
    assert [(cells, actual) for (cells, _), actual in zip(cases, results)] == cases


@pytest.mark.parametrize(
    ("rule", "options", "cells", "clean", "wanted"),
    [
        (
            "ts_epoch",
            {"carry_day": True},
            {"ts": "2025-03-31 25:05"},
            "ts_utc",
            utc(2025, 4, 1, 1, 5),
        ),
        (
            "cost_number",
            {"lone_comma": "grouping"},
            {"cost": "1,200"},
            "cost_clean",
            Decimal(1200),
        ),
        (
            "cost_number",
            {"lone_comma": "grouping"},
            {"cost": "1.200,5"},
            "cost_clean",
            Decimal("1200.5"),
        ),
        (
            "cost_inr",
            {"on_missing_rate": "keep"},
            {"currency": "USD"},
            "cost_inr",
            Decimal(10),
        ),
        (
            "cost_inr",
            {"converted": ["JPY"]},
            {"currency": "JPY", "fx_rate": ".5"},
            "cost_inr",
            Decimal(5),
        ),
        ("unit_seconds", {"default": None}, {"unit": "mins"}, "usage_seconds", None),
        ("resource_id_valid", {"null_is_valid": False}, {}, "resource_id_valid", False),
        (
            "department_clean",
            {"spellings": {"ML": ["ML"]}},
            {"department": "ml"},
            "department_clean",
            "ML",
        ),
    ],
)
def test_rule_options_can_be_overridden(spark, rule, options, cells, clean, wanted):
    rules = {**RULES, rule: RULES[rule].using(**options)}
    assert column(standardize(export(spark, [cells]), [clean], rules), clean) == [
        wanted
    ]


def test_standardize_adds_only_requested_columns(spark):
    df = spark.createDataFrame([("acct1", "x")], "account string, `odd.name` string")
    assert collect_tuples(standardize(df, ["account_clean"])) == [
        ("acct1", "x", "ACCT-1")
    ]
    with pytest.raises(ValueError, match="'ts'"):
        standardize(df, ["ts_utc"])


def test_get_raw_input_columns_resolves_rule_dependencies():
    assert get_raw_input_columns(["usage_id", "cost_inr", "cost_clean"]) == [
        "usage_id",
        "cost",
        "currency",
        "fx_rate",
    ]


def test_normalize_nulls_uses_per_column_placeholders(spark):
    df = spark.createDataFrame(
        [(" NA ",) * 5], ["account", "ts", "sku", "tag_env", "unit"]
    )
    assert collect_tuples(normalize_nulls(df)) == [
        (None, "NA", "NA", "UNTAGGED", " NA ")
    ]


def test_coerce_numeric_returns_finite_number_or_null(spark):
    df = export(
        spark, [{"meter_count": cell} for cell in (" 7 ", "1e2", "NaN", "1e400", "7d")]
    )
    assert column(coerce_numeric(df, ["meter_count"]), "meter_count") == [
        7.0,
        100.0,
        None,
        None,
        None,
    ]
