"""Tests for the product catalog, site-specific lookup tables and fuzzy match suggestions for unknown SKUs."""

import random
from functools import cache
from meterwash.operators.lookups import suggest_sku_matches
from meterwash.plans.tables import CATALOG_SCHEMA
from tests.support import assert_same_rows, export, collect_tuples


@cache
def edit_distance(first: str, second: str) -> int:
    if not first or not second:
        return len(first + second)
    substitution_cost = edit_distance(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost,
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
    )


def test_sku_suggestions_match_brute_force_reference(spark, either_size):
    rng = random.Random(5)
    catalog_skus, unknown_skus = (
        {"".join(rng.choices("AB-é😀", k=rng.randint(1, 9))) for _ in range(n)}
        for n in (60, 500)
    )
    catalog_df = spark.createDataFrame(
        [(i, sku, None) for i, sku in enumerate([*catalog_skus] * 2)], CATALOG_SCHEMA
    )
    records = [(sku, False) for sku in unknown_skus] * 2 + [
        ("KNOWN", True),
        (None, False),
    ]

    expected = []
    for sku in unknown_skus:
        min_distance = min(edit_distance(sku, candidate) for candidate in catalog_skus)
        nearest = [
            candidate
            for candidate in catalog_skus
            if edit_distance(sku, candidate) == min_distance <= 2
        ]
        expected.append(
            (
                sku,
                2,
                min(nearest, default=None),
                min_distance if nearest else None,
                len(nearest),
            )
        )
    resolved_df = spark.createDataFrame(records, "sku_clean string, in_catalog boolean")
    assert_same_rows(
        collect_tuples(suggest_sku_matches(resolved_df, catalog_df)), expected
    )
