"""Test queries against small synthetic datasets with hand-computed expected results.

Record ``n`` is ``VALID_RECORD`` timestamped ``n`` minutes after 10:00 on 2025-03-14, with the given column overrides.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterwash.plans.registry import all_queries
from tests.support import assert_same_rows, make_export_table, collect_tuples, utc

ACCOUNT = "ACCT-001"
SKU = "VM-STD-2"
REGION = "us-east-1"
MARCH = date(2025, 3, 1)
DUPLICATE_OF_FIRST = {"ts": "2025-03-14 10:00:00"}

LOOKUP_TABLES = {
    "sku_catalog": {"entry_no": [1], "canonical": [SKU], "variants": [[SKU, "vmstd2"]]},
    "region_aliases": {"alias": ["VIRGINIA"], "canonical": [REGION]},
    "department_aliases": {"alias": ["ML"], "canonical": ["DATA_SCIENCE"]},
    "project_aliases": {"alias": ["ALPHA"], "canonical": ["PROJ-ALPHA"]},
    "unit_factors": {"unit": ["mins"], "seconds": pa.array([60], pa.int32())},
}


def timestamp_at(minute: int, second: int = 0):
    return utc(2025, 3, 14, 10, minute, second)


def records_with_values(column: str, *values) -> list[dict]:
    return [{column: value} for value in values]


PROFILE_EXAMPLES = {
    "null_profile": (
        [{}, {"cost": None, "ticket_id": "T-1"}, DUPLICATE_OF_FIRST],
        [
            ("fx_rate_clean", 2, 2, 1),
            ("incident_id_clean", 2, 2, 2),
            ("log_skew_seconds_clean", 2, 2, 3),
            ("purchase_type", 2, 2, 4),
            ("resource_id_clean", 2, 2, 5),
            ("service", 2, 2, 6),
            ("ticket_text_masked", 2, 2, 7),
            ("usage_id", 2, 2, 8),
            ("cost_clean", 1, 2, 9),
            ("cost_inr", 1, 2, 10),
        ],
    ),
    "value_counts": (
        records_with_values("tag_owner", *"kjihgfedcbak"),
        [
            ("tag_owner_clean", "k", 2, 1),
            *(
                ("tag_owner_clean", owner, 1, rank)
                for rank, owner in enumerate("abcdefghi", 2)
            ),
            ("free_tier_clean", "NONE", 12, 1),
            ("tag_env_clean", "UNTAGGED", 12, 1),
            ("price_version_clean", "UNKNOWN", 12, 1),
            ("pricing_type_clean", "UNKNOWN", 12, 1),
        ],
    ),
    "mapping_counts": (
        records_with_values(
            "region", "useast1", "US-EAST-1", REGION, REGION, None, "na"
        ),
        [
            (REGION, REGION, 2, 1),
            ("US-EAST-1", REGION, 1, 2),
            ("useast1", REGION, 1, 3),
        ],
    ),
    "distinct_mappings": (
        [{}, {"sku": None}, {"sku": "vmstd2", "incident_id": "inc7"}, {}],
        [
            ("sku", 0, SKU, SKU),
            ("sku", 1, None, None),
            ("sku", 2, "vmstd2", SKU),
            ("incident_id", 0, None, None),
            ("incident_id", 2, "inc7", "INC-7"),
        ],
    ),
    "preview_rows": (
        [{"row_order": 15 - i, "unit": " min", "currency": "N/A"} for i in range(16)],
        [
            (row_order, "600", " min", 36_000, "10.00", None, 10, "UNKNOWN")
            for row_order in range(15)
        ],
    ),
    "filter_large_skew": (
        [
            *records_with_values("log_skew_seconds", "60", None, "61", "-60.5"),
            {"ts": None, "log_skew_seconds": "1e18"},
        ],
        [
            (2, timestamp_at(2), 61.0, timestamp_at(0, 59)),
            (3, timestamp_at(3), -60.5, timestamp_at(4)),
            (4, None, 1e18, None),
        ],
    ),
    "search_text": (
        records_with_values(
            "ticket_text", "quillomar", None, "x\nmcWexundi @", "by Ann Varnavek"
        ),
        [
            (2, "x\nmcWexundi @", "x\nmcWexundi @"),
            (3, "by Ann Varnavek", "by [MASKED]"),
        ],
    ),
    "attach_group_stats": (
        [
            *records_with_values("usage", "1", "3", None),
            {**DUPLICATE_OF_FIRST, "usage": "5"},
            *records_with_values("account", None, "ACCT-2"),
        ],
        [
            *(
                (row_order, ACCOUNT, SKU, usage, 3, 3.0, 2.0)
                for row_order, usage in enumerate([1, 3, None, 5])
            ),
            (4, None, SKU, 600, None, None, None),
            (5, "ACCT-2", SKU, 600, 1, 600.0, None),
        ],
    ),
    "value_shape_profile": (
        records_with_values("cost", "1.50", "free", "20.25", "gratis", None),
        [
            ("cost", "9.9", 2, 0, 0),
            ("cost", "a", 2, 2, 1),
            ("ts", "9-9-9 9:9:9", 5, 0, 0),
            ("usage", "9", 5, 0, 0),
        ],
    ),
}

AUDIT_EXAMPLES = {
    "flag_summary": (
        [
            {},
            {**DUPLICATE_OF_FIRST, "sla_event": "yes"},
            {"ts": "junk", "usage": None, "log_skew_seconds": "-61"},
            {
                "ts": None,
                "usage": "299",
                "resource_id": "x",
                "department": "eng",
                "project": "alpha",
            },
        ],
        [
            ("anomaly_flag", 0, 4, 0.0),
            *(
                (flag, 1, 3, 25.0)
                for flag in ("ts_parse_failed", "usage_null", "is_idle_resource")
            ),
            *(
                (flag, 1, 3, 25.0)
                for flag in ("cost_allocation_valid", "sla_event_clean", "large_skew")
            ),
            *((flag, 2, 2, 50.0) for flag in ("ts_parsed", "duplicate_flag")),
            ("resource_id_valid", 3, 1, 75.0),
        ],
    ),
    "check_completeness": (
        [*[{}] * 19, {"cost": None}, {"region": None, "account": None}],
        [
            (REGION, "cost_clean", 20, 19, 0.95, False),
            (None, "cost_clean", 1, 1, 1.0, True),
            (REGION, "account_clean", 20, 20, 1.0, True),
            (None, "account_clean", 1, 0, 0.0, False),
            *(
                (REGION, col_name, 20, 20, 1.0, True)
                for col_name in ("sku_clean", "ts_utc_corrected", "usage_seconds")
            ),
            *(
                (None, col_name, 1, 1, 1.0, True)
                for col_name in ("sku_clean", "ts_utc_corrected", "usage_seconds")
            ),
        ],
    ),
    "check_pattern_ratio": (
        [
            {"ticket_id": "tkt5"},
            {"account": "ACCT-001 ", "region": "global"},
            DUPLICATE_OF_FIRST,
        ],
        [
            ("region", 2, 2, 1, 1, 0.5),
            ("account", 2, 2, 1, 2, 1.0),
            ("ticket_id", 2, 1, 0, 1, 0.5),
            ("incident_id", 2, 0, 0, 0, 0.0),
        ],
    ),
    "cleaning_change_audit": (
        [{}, {"account": "acct001", "region": "na"}, DUPLICATE_OF_FIRST],
        [
            ("account", 1, 1, 0, 0, 0),
            ("region", 1, 0, 1, 0, 0),
            *((col_name, 2, 0, 0, 0, 0) for col_name in ("sku", "currency")),
            *(
                (col_name, 0, 0, 0, 2, 0)
                for col_name in (
                    "tag_owner",
                    "tag_env",
                    "price_version",
                    "pricing_type",
                )
            ),
            *(
                (col_name, 0, 0, 0, 2, 0)
                for col_name in ("department", "project", "free_tier_flag")
            ),
            *(
                (col_name, 0, 0, 0, 0, 2)
                for col_name in (
                    "resource_id",
                    "ticket_id",
                    "incident_id",
                    "ticket_text",
                )
            ),
        ],
    ),
    "unmapped_values": (
        [
            {"unit": " mins"},
            {"unit": "MINS", "sku": "zz_1", "tag_env": "na"},
            {"currency": "chf", "department": "ml"},
        ],
        [
            ("unit", "MINS", 2, 0),
            ("sku", "ZZ_1", 1, 1),
            ("currency", "CHF", 1, 2),
            ("department", "ML", 1, 2),
        ],
    ),
    "reconcile_totals": (
        [
            {},
            {**DUPLICATE_OF_FIRST, "currency": "USD", "cost": "3"},
            {"cost": "free"},
            {"cost": None, "currency": None},
        ],
        [
            ("INR", 2, 0, 2, 1, 10, 0, 10),
            ("USD", 1, 1, 0, 0, 3, 3, 0),
            ("UNKNOWN", 1, 0, 1, 0, 0, 0, 0),
        ],
    ),
    "fx_conversion_audit": (
        [
            *records_with_values("cost", "10", None),
            {"currency": "CHF"},
            *({"currency": "$", "fx_rate": rate} for rate in (None, "0", "-2", "80")),
        ],
        [
            ("INR", "native", 1, 10, 10),
            ("INR", "no_cost", 1, 0, 0),
            ("CHF", "unsupported", 1, 10, 10),
            ("USD", "no_rate", 1, 10, 0),
            ("USD", "zero_rate", 1, 10, 10),
            ("USD", "negative_rate", 1, 10, -20),
            ("USD", "converted", 1, 10, 800),
        ],
    ),
    "org_master_gaps": (
        [
            {"department": "ml", "project": "alpha"},
            {"department": "Legal ops", "project": "proj gamma", "cost": None},
            {"department": "unknown"},
        ],
        [
            ("department", "ML", "valid_unmapped", 1, 10),
            ("department", "LEGAL_OPS", "unlisted", 1, 0),
            ("department", None, "missing", 1, 10),
            ("project", "PROJ-GAMMA", "valid_unmapped", 1, 0),
            ("project", None, "missing", 1, 10),
        ],
    ),
    "site_table_impact": (
        [
            {"region": "Virginia", "project": "alpha"},
            {**DUPLICATE_OF_FIRST, "unit": "mins"},
            *records_with_values("department", "ml", "ML"),
        ],
        [
            ("region_clean", "virginia", REGION, 1, 10),
            ("department_clean", "UNALLOCATED", "DATA_SCIENCE", 2, 20),
        ],
    ),
    "backfill_resource_labels": (
        [
            {"resource_id": resource_id, "tag_env": env}
            for resource_id in ("RES-VM-1", "bad")
            for env in ("prod", "dev", "?")
        ],
        [(2, "RES-VM-1", "tag_env_clean", "DEV", 1, 0.5)],
    ),
    "stream_quality_monitor": (
        [
            *[{}] * 19,
            {"ts": None, "sku": None},
            {"received_at": utc(2025, 3, 15, 10, 20)},
        ],
        [
            (date(2025, 6, 30), 20, 1, 19, 0.95, 1.0, 1.0, 1.0, False),
            (date(2025, 3, 15), 1, 0, 0, 1.0, 1.0, 1.0, 1.0, True),
        ],
    ),
}

REPORT_EXAMPLES = {
    "department_chargeback": (
        [
            {"department": "ops", "project": "beta", "cost": "30"},
            {"department": "ops"},
            {"ts": None, "cost": "0"},
        ],
        [
            (MARCH, "OPS", "PROJ-BETA", 1, 30, 0, 0.75),
            (MARCH, "OPS", "UNALLOCATED", 1, 10, 10, 0.25),
            (MARCH, "OPS", "ALL", 2, 40, 10, 1.0),
            (MARCH, "ALL", "ALL", 2, 40, 10, 1.0),
            (None, "UNALLOCATED", "UNALLOCATED", 1, 0, 0, None),
            (None, "UNALLOCATED", "ALL", 1, 0, 0, None),
            (None, "ALL", "ALL", 1, 0, 0, None),
        ],
    ),
    "pricing_mix": (
        [
            {"pricing_type": "spot", "usage": "1800"},
            {},
            {"usage": "0"},
            {"free_tier_flag": "credit"},
            {"cost": None},
        ],
        [
            (SKU, "UNKNOWN", "SPOT", 1, 1800, 10, 20.0, 0.75),
            (SKU, "UNKNOWN", "UNKNOWN", 1, 600, 10, 60.0, 0.25),
        ],
    ),
    "idle_resource_report": (
        [
            *({"resource_id": "RES-VM-1", "usage": usage} for usage in ("300", "299")),
            *(
                {"resource_id": "RES-VM-2", "usage": usage, "cost": None}
                for usage in ("0", None)
            ),
            {"resource_id": "RES-VM-3"},
            *(
                {"resource_id": resource_id, "usage": "1"}
                for resource_id in ("bad", None)
            ),
        ],
        [
            ("RES-VM-1", 2, 1, False, 10, timestamp_at(0)),
            ("RES-VM-2", 1, 1, True, 0, None),
        ],
    ),
    "top_usage_spikes": (
        [
            *({"usage": "65", "cost": cost} for cost in (None, "5", "7", "5")),
            *[{"ts": None, "usage": "0"}] * 61,
        ],
        [
            (
                ACCOUNT,
                rank,
                row_order,
                SKU,
                timestamp_at(row_order),
                65,
                4.0,
                61 / 247.8125**0.5,
                cost,
                4,
            )
            for rank, row_order, cost in [(1, 2, 7), (2, 1, 5), (3, 3, 5)]
        ],
    ),
    "tag_compliance": (
        [
            {"resource_id": "RES-VM-1", "tag_owner": "a", "tag_env": "prod"},
            {"resource_id": "RES-VM-1", "tag_owner": "b", "tag_env": "?"},
            {"resource_id": "RES-VM-2", "tag_owner": "untagged", "tag_env": "dev"},
            {"resource_id": "RES-VM-2", "tag_env": "dev"},
            {"account": None, "resource_id": "bad", "cost": None},
        ],
        [(ACCOUNT, 4, 2, 0.5, 20, 2, 1), (None, 1, 0, 0.0, 0, 0, 0)],
    ),
    "incident_impact": (
        [
            {"incident_id": "inc1", "ticket_id": "tkt5", "sla_event": "y"},
            {"incident_id": "INC-1", "ticket_id": "T-5", "account": None},
            {"incident_id": "INC-2", "ts": None},
            {**DUPLICATE_OF_FIRST, "incident_id": "INC-3"},
            {},
        ],
        [
            ("INC-1", 2, 1, 1, 1, timestamp_at(0), timestamp_at(1), 20, 10),
            ("INC-2", 1, 0, 1, 0, None, None, 10, 0),
        ],
    ),
    "clock_skew_by_region": (
        [
            *records_with_values("log_skew_seconds", "-1", "60", "1e18", None),
            {"ts": "2025-04-01 00:01", "log_skew_seconds": "61"},
            {"region": None},
        ],
        [(REGION, 5, 4, 2, 60.5, 1, 1), (None, 1, 0, 0, None, 0, 0)],
    ),
}

EXAMPLES = PROFILE_EXAMPLES | AUDIT_EXAMPLES | REPORT_EXAMPLES


def run_example(spark, folder: Path, name: str) -> list[tuple]:
    records = (
        {"ts": f"2025-03-14 10:{minute:02}:00", **overrides}
        for minute, overrides in enumerate(EXAMPLES[name][0])
    )
    pq.write_table(make_export_table(records), folder / "raw_billing.parquet")
    for table_name, columns in LOOKUP_TABLES.items():
        pq.write_table(pa.table(columns), folder / f"{table_name}.parquet")
    return collect_tuples(all_queries()[name](spark, str(folder)))


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected examples concurrently and return their futures, keyed by query name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_example, spark, tmp_path_factory.mktemp(name), name)
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), EXAMPLES[name][1])
