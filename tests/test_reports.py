"""Tests for report edge cases that the sample tables do not cover."""

import random
from datetime import date, timedelta
from decimal import Decimal

from meterwash.operators.components import connected_components
from meterwash.operators.exchange_rates import fill_missing_rates
from meterwash.reports import operations, spend
from meterwash.session import defaults_for
from tests.support import assert_same_rows, collect_dicts, collect_tuples, utc

LINK_SCHEMA = "row_order bigint, ticket_id_clean string, incident_id_clean string, cost_inr decimal(18,2)"


def test_support_cases_match_set_union_reference(spark):
    chain = [(f"T{i}", f"I{i + step}") for i in range(20) for step in (0, 1)]
    hub = [(f"H{i}", "OUTAGE") for i in range(50)]
    others = [
        ("SAME", None),
        (None, "SAME"),
        (None, None),
        ("H1", "OUTAGE"),
        ("T3", None),
        (None, "I7"),
    ]
    links = chain + hub + others
    random.Random(6).shuffle(links)
    records = [
        (i, ticket, incident, Decimal(i) if i % 4 else None)
        for i, (ticket, incident) in enumerate(links)
    ]

    node_sets = [
        {node for node in zip(("ticket", "incident"), link) if node[1]}
        for link in links
    ]
    cases = []
    for nodes in filter(None, node_sets):
        overlapping = [case for case in cases if case & nodes]
        cases = [case for case in cases if case not in overlapping] + [
            nodes.union(*overlapping)
        ]
    expected = []
    for case in cases:
        case_records = [
            record for record, nodes in zip(records, node_sets) if nodes & case
        ]
        n_tickets = sum(kind == "ticket" for kind, _ in case)
        aggregates = (
            case_records[0][0],
            n_tickets,
            len(case) - n_tickets,
            sum(record[3] or 0 for record in case_records),
        )
        expected += [(*node, *aggregates) for node in case]
    assert len(cases) == 4
    assert_same_rows(
        collect_tuples(
            operations.support_cases(spark.createDataFrame(records, LINK_SCHEMA))
        ),
        expected,
    )


def test_connected_components_merges_chains_split_across_batches(spark):
    edges = [(f"{chain}{i}", f"{chain}{i + 1}") for chain in "xy" for i in range(40)]
    random.Random(6).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "first string, second string")
    with defaults_for(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        labels = dict(
            collect_tuples(
                connected_components(edges_df, batches_at_once=1).select(
                    "node", "component"
                )
            )
        )
    x_labels, y_labels = (
        {labels.get(f"{chain}{i}", f"{chain}{i}") for i in range(41)} for chain in "xy"
    )
    assert len(x_labels) == len(y_labels) == 1 and x_labels != y_labels


def test_support_cases_without_links(spark):
    result = operations.support_cases(
        spark.createDataFrame([(7, "T-1", None, None)], LINK_SCHEMA)
    )
    assert collect_tuples(result) == [("ticket", "T-1", 7, 1, 0, 0)]


def test_fill_missing_rates_matches_brute_force_search(spark, either_size):
    rng = random.Random(7)
    timestamps = [
        None,
        *(
            utc(1969, 12, 20) + timedelta(hours=hours)
            for hours in rng.sample(range(2000), 60)
        ),
    ]
    rates = [None, Decimal(0), Decimal(-1), Decimal(80), Decimal(90)]
    currencies = ["USD", "EUR", "JPY"]
    records = [
        (
            i,
            rng.choice(currencies),
            rng.choice(timestamps),
            Decimal(2),
            rng.choice(rates),
        )
        for i in range(400)
    ]
    schema = """row_order bigint, currency_clean string, ts_utc_corrected timestamp,
        cost_clean decimal(18,2), fx_rate_clean decimal(18,4)"""

    expected = []
    for row_order, currency, ts, cost, rate in records:
        if currency != "JPY" and (rate or 0) <= 0:
            quotes = [
                (fx_ts, i, fx)
                for i, code, fx_ts, _, fx in records
                if code == currency and fx_ts and (fx or 0) > 0
            ]
            _, source_row, filled_rate = max(
                (quote for quote in quotes if ts and quote[0] <= ts),
                default=(None,) * 3,
            )
            expected.append(
                (
                    row_order,
                    currency,
                    ts,
                    cost,
                    source_row,
                    filled_rate,
                    filled_rate and filled_rate * cost,
                )
            )
    assert_same_rows(
        collect_tuples(fill_missing_rates(spark.createDataFrame(records, schema))),
        expected,
    )


def test_month_over_month_change_requires_consecutive_months(spark):
    months = [utc(2024, 12, 31, 23, 59), utc(2025, 1, 1), utc(2025, 3, 1), None]
    records = [
        (account, month, "NONE", Decimal(i))
        for account in ("A", None)
        for i, month in enumerate(months)
    ]
    schema = "account_clean string, ts_utc_corrected timestamp, free_tier_clean string, cost_inr decimal(18,2)"
    monthly_spend = collect_dicts(
        spend.monthly_account_spend(spark.createDataFrame(records, schema))
    )
    changes = {
        (row["account_clean"], row["billing_month"]): row["change_inr"]
        for row in monthly_spend
    }
    assert len(changes) == 8
    assert {key: change for key, change in changes.items() if change is not None} == {
        ("A", date(2025, 1, 1)): 1
    }


def test_usage_sum_is_exact_despite_intermediate_overflow(spark):
    records = [
        ("fits", "S", value, None) for value in (2**63 - 1, 2**63 - 1, -(2**63) + 1)
    ]
    records += [("over", "S", 2**62, None)] * 2
    schema = "account_clean string, sku_clean string, usage_seconds bigint, cost_inr decimal(18,2)"
    result = spend.usage_by_account_sku(
        spark.createDataFrame(records, schema).coalesce(1)
    )
    assert_same_rows(
        collect_tuples(result),
        [("fits", "S", 3, 3, 2**63 - 1, 0), ("over", "S", 2, 2, None, 0)],
    )
