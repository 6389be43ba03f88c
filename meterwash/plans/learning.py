"""Queries that train models on the clean records and then score those records.

Queries that take an ``output`` path write ``predictions`` and a ``report`` of evaluation metrics there.
It defaults to a new directory under ``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from meterwash.models import cost, department, outliers
from meterwash.plans.tables import Tables
from meterwash.sources.outputs import save_parquet, save_report
from meterwash.sources.scratch import create_scratch_folder


def predict_department(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the department of unallocated and holdout records, and report the holdout accuracy."""
    output = output or create_scratch_folder(spark, "model")
    clean_df = Tables(spark, data_dir).kept("department_clean", *department.FEATURES)
    predictions_df = save_parquet(
        department.predict_department(clean_df), f"{output}/predictions"
    )
    save_report(
        spark,
        {"holdout_accuracy": department.holdout_accuracy(predictions_df)},
        f"{output}/report",
    )
    return predictions_df


def impute_missing_cost(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the INR cost of paid records that lack one and of holdout records, and report the holdout error."""
    output = output or create_scratch_folder(spark, "model")
    clean_df = Tables(spark, data_dir).kept(*cost.COLUMNS)
    predictions_df = save_parquet(
        cost.impute_missing_cost(clean_df), f"{output}/predictions"
    )
    save_report(
        spark,
        {"holdout_median_relative_error": cost.holdout_error(predictions_df)},
        f"{output}/report",
    )
    return predictions_df


def learn_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clean records by an outlier score based on usage, unit price, FX rate and time of day."""
    return outliers.rank_outliers(Tables(spark, data_dir).kept(*outliers.COLUMNS))
