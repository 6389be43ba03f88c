"""Publish clean records for downstream consumers, partitioned by month or split into passed and quarantined."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, substring

from meterwash.functions.amounts import sum_amount
from meterwash.functions.timestamps import utc_date
from meterwash.operators.cleaner import Cleaner
from meterwash.operators.joins import broadcast_if_small
from meterwash.operators.quality import with_failed_checks
from meterwash.schema import CLEAN_COLUMNS, CLEAN_TYPES, ROW_ORDER, TEXT_COLUMNS, to_ddl
from meterwash.sources.outputs import create_overwrite_writer, save_parquet
from meterwash.sources.scratch import materialize, work_scope

UNKNOWN_MONTH = "unknown"


def publish_monthly_partitions(
    clean_df: DataFrame, table_path: str, month: str | None = None
) -> None:
    """Write the clean columns as Parquet, partitioned by ``billing_month`` (``YYYY-MM`` or ``unknown``).

    If ``month`` is given, only that partition is overwritten, even if the input has no rows for it.
    Other partitions are left untouched.
    """
    billing_month = coalesce(
        substring(utc_date("ts_utc_corrected").cast("string"), 1, 7), lit(UNKNOWN_MONTH)
    )
    if month is None:
        output_df = clean_df.select(
            *CLEAN_COLUMNS, billing_month.alias("billing_month")
        )
        create_overwrite_writer(output_df, table_path).format("parquet").partitionBy(
            "billing_month"
        ).save()
    elif re.fullmatch(rf"\d{{4}}-\d\d|{UNKNOWN_MONTH}", month):
        save_parquet(
            clean_df.filter(billing_month == month).select(*CLEAN_COLUMNS),
            f"{table_path}/billing_month={month}",
        )
    else:
        raise ValueError(
            f"A month is written YYYY-MM or {UNKNOWN_MONTH!r}, not {month!r}"
        )


def read_monthly_partitions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`publish_monthly_partitions`. Filters on ``billing_month`` prune partitions."""
    return spark.read.schema(
        to_ddl({**CLEAN_TYPES, "billing_month": "string"})
    ).parquet(table_path)


def compute_monthly_totals(published_df: DataFrame) -> DataFrame:
    """Return the row count, account count and INR total per month, to verify that no rows were lost or duplicated."""
    return published_df.groupBy("billing_month").agg(
        count("*").alias("n_rows"),
        count_distinct("account_clean").alias("n_accounts"),
        sum_amount("cost_inr").alias("inr_total"),
    )


def quarantine_bad_rows(
    raw_df: DataFrame, cleaner: Cleaner, output_path: str
) -> DataFrame:
    """Clean raw records, write each to ``output_path/passed`` or ``output_path/quarantine``, and return the latter.

    Quarantined records keep their raw values so that they can be fixed and reloaded, but their ticket
    text is masked. The raw columns are joined back afterwards rather than carried through the cleaning.
    """
    with work_scope(raw_df.sparkSession):
        checked_df = materialize(with_failed_checks(cleaner.clean(raw_df)))
        save_parquet(
            checked_df.filter("n_reasons = 0").select(ROW_ORDER, *CLEAN_COLUMNS),
            f"{output_path}/passed",
        )

        failure_columns = (ROW_ORDER, "reasons", "n_reasons")
        failures_df = materialize(
            checked_df.filter("n_reasons > 0").select(*failure_columns)
        )
        invalid_df = raw_df.join(broadcast_if_small(failures_df), ROW_ORDER)
        masked_df = cleaner.standardize(
            invalid_df, [*invalid_df.columns, "ticket_text_masked"]
        )
        quarantine_df = masked_df.withColumn("ticket_text", col("ticket_text_masked"))
        return save_parquet(
            quarantine_df.select(*failure_columns, *TEXT_COLUMNS),
            f"{output_path}/quarantine",
        )
