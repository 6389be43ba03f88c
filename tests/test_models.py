"""Tests for the models, evaluated on holdout records and injected outliers."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from meterwash.models import cost, department, outliers
from meterwash.plans import learning
from meterwash.plans.tables import Tables
from meterwash.sources.scratch import materialize
from tests.support import column, collect_dicts, collect_tuples, read_saved_report, utc


@pytest.fixture(scope="module")
def clean(spark, medium_dir):
    columns = dict.fromkeys(
        ["department_clean", *department.FEATURES, *cost.COLUMNS, *outliers.COLUMNS]
    )
    return materialize(Tables(spark, medium_dir).kept(*columns))


def held_out():
    return col("row_order") % 5 == 0


def owner_baseline_accuracy(records: list[dict]) -> float:
    labelled = [
        record for record in records if record["department_clean"] != "UNALLOCATED"
    ]
    counts_by_owner = defaultdict(Counter)
    for record in labelled:
        if record["row_order"] % 5:
            counts_by_owner[record["tag_owner_clean"]][record["department_clean"]] += 1
    overall_counts = sum(counts_by_owner.values(), Counter())
    return statistics.mean(
        (counts_by_owner[record["tag_owner_clean"]] or overall_counts).most_common(1)[
            0
        ][0]
        == record["department_clean"]
        for record in labelled
        if record["row_order"] % 5 == 0
    )


def test_department_model_beats_owner_baseline_without_label_leakage(clean):
    predictions = department.predict_department(clean)
    assert (
        predictions.count()
        == clean.filter(held_out() | (col("department_clean") == "UNALLOCATED")).count()
    )
    assert all(
        0 < row["confidence"] <= 1 and row["predicted"] != "UNALLOCATED"
        for row in collect_dicts(predictions)
    )
    assert (
        department.holdout_accuracy(predictions)
        > owner_baseline_accuracy(collect_dicts(clean)) + 0.05
    )

    relabelled_df = clean.withColumn(
        "department_clean", when(held_out(), "LEAK").otherwise(col("department_clean"))
    )
    assert column(department.predict_department(relabelled_df), "confidence") == column(
        predictions, "confidence"
    )


def test_department_model_ignores_noise_features(spark):
    rng = random.Random(11)
    records = []
    for row_order in range(5000):
        owner = rng.choice("ABCD")
        label = owner if rng.random() < 0.3 else rng.choice("ABCD")
        features = (str(rng.randrange(300)), owner, rng.choice(["S", "T", None]), None)
        records.append(
            {
                "row_order": row_order,
                "department_clean": label,
                **dict(zip(department.FEATURES, features)),
            }
        )
    schema = ", ".join(
        [
            "row_order bigint",
            *(f"{name} string" for name in ("department_clean", *department.FEATURES)),
        ]
    )
    predictions = department.predict_department(spark.createDataFrame(records, schema))
    assert department.holdout_accuracy(predictions) == pytest.approx(
        owner_baseline_accuracy(records)
    )


def test_cost_imputation_is_accurate_without_target_leakage(clean):
    predictions = cost.impute_missing_cost(clean)
    errors = [
        abs(row["predicted_inr"] / float(row["cost_inr"]) - 1)
        for row in collect_dicts(predictions)
        if row["cost_inr"]
    ]
    assert len(errors) > 500 and statistics.median(errors) < 0.1
    assert cost.holdout_error(predictions) == pytest.approx(
        statistics.median(errors), abs=0.001
    )

    missing_df = clean.filter(
        "cost_inr IS NULL AND usage_seconds > 0 AND free_tier_clean = 'NONE'"
    )
    imputed_df = predictions.filter("subset = 'missing' AND predicted_inr > 0")
    assert column(imputed_df, "row_order") == column(missing_df, "row_order")

    inflated_df = clean.withColumn(
        "cost_inr", col("cost_inr") * when(held_out(), 7).otherwise(1)
    )
    assert column(cost.impute_missing_cost(inflated_df), "predicted_inr") == column(
        predictions, "predicted_inr"
    )


def test_predictions_are_null_without_training_data(clean):
    holdout_df = clean.filter(held_out())
    assert set(
        collect_tuples(
            department.predict_department(holdout_df).select("predicted", "confidence")
        )
    ) == {(None, None)}
    assert set(column(cost.impute_missing_cost(holdout_df), "predicted_inr")) == {None}


def test_injected_outliers_rank_first_with_expected_reason(spark, clean):
    rng = random.Random(12)

    def make_record(
        row_order: int,
        usage: int = 3600,
        price: int = 50,
        rate: int = 85,
        hour: int = 10,
    ) -> dict:
        return {
            "row_order": row_order,
            "sku_clean": "SKU",
            "currency_clean": "USD",
            "ts_utc_corrected": utc(2025, 3, 14, hour),
            "usage_seconds": usage,
            "cost_inr": Decimal(usage * price // 3600),
            "fx_rate_clean": Decimal(rate),
        }

    inliers = [
        make_record(
            i, rng.randint(3000, 4500), rng.randint(45, 55), rng.randint(84, 87)
        )
        for i in range(4, 400)
    ]
    injected = [
        make_record(0, usage=3_600_000),
        make_record(1, price=-50),
        make_record(2, rate=1),
        make_record(3, hour=3),
    ]
    df = spark.createDataFrame([*inliers, *injected, {"row_order": 400}], clean.schema)
    ranked = collect_dicts(outliers.rank_outliers(df))

    ranked.sort(key=lambda row: (-row["anomaly_score"], row["row_order"]))
    assert [row["anomaly_rank"] for row in ranked] == list(range(1, 402))
    reasons = {row["row_order"]: row["main_reason"] for row in ranked[:4]}
    assert reasons == {0: "usage", 1: "unit_price", 2: "fx_rate", 3: "hour"}
    assert (
        ranked[-1]["row_order"],
        ranked[-1]["anomaly_score"],
        ranked[-1]["main_reason"],
    ) == (400, 0, None)


def test_holdout_metrics_are_saved_with_predictions(spark, small_dir, tmp_path):
    predictions = learning.predict_department(spark, small_dir, str(tmp_path))
    assert read_saved_report(tmp_path / "report") == {
        "holdout_accuracy": department.holdout_accuracy(predictions)
    }
    predictions = learning.impute_missing_cost(spark, small_dir, str(tmp_path))
    assert read_saved_report(tmp_path / "report") == {
        "holdout_median_relative_error": cost.holdout_error(predictions)
    }
