"""End-to-end cleaning runs and cross-record steps: deduplication and usage anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from meterwash.jobs.cleaning import clean_export
from meterwash.operators import anomalies, duplicates
from meterwash.operators.exchange_rates import fill_missing_rates
from meterwash.operators.freeform_times import parse_freeform
from meterwash.operators.trimming import trim_anomalies
from meterwash.plans.tables import Tables
from meterwash.schema import ROW_ORDER, USAGE_GROUP
from meterwash.sources.scratch import materialize, create_scratch_folder

_KEY_COLUMNS = ("account_clean", "ts_utc", "sku_clean")
_USAGE_COLUMNS = (*USAGE_GROUP, "usage_seconds")


def clean_billing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline (load, clean, deduplicate, validate, write) and return the clean table."""
    tables = Tables(spark, data_dir)
    clean_df, _ = clean_export(
        spark,
        tables.path("raw_billing"),
        output or create_scratch_folder(spark, "clean"),
        tables.cleaner,
    )
    return clean_df


def project_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 30 clean columns of the deduplicated records, without validating or writing them."""
    tables = Tables(spark, data_dir)
    return tables.cleaner.clean(tables.export).drop(ROW_ORDER)


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, flagging all but the first per account, timestamp and SKU as duplicates."""
    return duplicates.flag_duplicates(
        materialize(Tables(spark, data_dir).records(*_KEY_COLUMNS))
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per account, timestamp and SKU, with its duplicate count."""
    return duplicates.deduplicate(
        Tables(spark, data_dir).records(
            "usage_id", *_KEY_COLUMNS, "usage_seconds", "cost_clean"
        )
    )


def skew_hidden_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges that deduplication misses because clock skew gave them different timestamps."""
    clean_df = Tables(spark, data_dir).kept(
        *USAGE_GROUP, "ts_utc_corrected", "cost_inr", *duplicates.AMOUNT_COLUMNS
    )
    return duplicates.find_clock_skew_duplicates(clean_df)


def group_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage baseline (mean and sample standard deviation) per account and SKU, including duplicates."""
    return anomalies.baseline(
        anomalies.usage_moments(Tables(spark, data_dir).records(*_USAGE_COLUMNS))
    )


def attach_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's usage with the baseline for its account and SKU."""
    return anomalies.attach_baseline(
        materialize(Tables(spark, data_dir).records(*_USAGE_COLUMNS))
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's usage z-score and flag those more than three standard deviations from the baseline."""
    return anomalies.flag_anomalies(
        materialize(Tables(spark, data_dir).records(*_USAGE_COLUMNS))
    ).drop(*USAGE_GROUP)


def rolling_usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean record's usage against a rolling window of the preceding 30 days."""
    return anomalies.rolling_anomalies(
        Tables(spark, data_dir).kept(*_USAGE_COLUMNS, "ts_utc_corrected")
    )


def iterative_anomaly_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove anomalies iteratively until none remain, and return the removed records."""
    return trim_anomalies(Tables(spark, data_dir).records(*_USAGE_COLUMNS))


def fill_missing_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean records with no usable FX rate, converted at the last known rate for their currency."""
    clean_df = Tables(spark, data_dir).kept(
        "currency_clean", "ts_utc_corrected", "cost_clean", "fx_rate_clean"
    )
    return fill_missing_rates(clean_df)


def parse_freeform_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's free-form timestamp, and report how it was interpreted and any assumptions made."""
    return parse_freeform(Tables(spark, data_dir).export).select(
        ROW_ORDER, "ts", "ts_utc", "reading", "assumed"
    )
