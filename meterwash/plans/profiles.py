"""Exact and approximate data profiling of the export, before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from meterwash.jobs.cleaning import profile_export
from meterwash.operators import profile, sketches
from meterwash.operators.cleaner import Cleaner
from meterwash.plans.tables import Tables
from meterwash.schema import ROW_ORDER, TEXT_COLUMNS
from meterwash.sources.scratch import create_scratch_folder

# Matches email addresses and some surnames known to appear in tickets.
PII_SEARCH_PATTERN = "@|Quillomar|Varnavek|Wexundi"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of the export in its source schema."""
    return profile.table_shape(Tables(spark, data_dir).export_as_sent)


def profile_raw_billing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the export's shape, null counts per column, and raw account, unit, region and pricing type values."""
    tables = Tables(spark, data_dir)
    return profile_export(
        tables.export,
        output or create_scratch_folder(spark, "profile"),
        tables.export_as_sent.columns,
    )


def null_profile(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the columns of the clean table with the highest null counts."""
    tables = Tables(spark, data_dir)
    return profile.null_profile(
        tables.cleaner.clean(tables.export).drop(ROW_ORDER), top
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each canonical label. Owner tags are limited to the ten most frequent."""
    limits_by_column = {
        "free_tier_clean": None,
        "tag_owner_clean": 10,
        "tag_env_clean": None,
        "price_version_clean": None,
        "pricing_type_clean": None,
    }
    return profile.value_counts(
        Tables(spark, data_dir).records(*limits_by_column), limits_by_column
    )


def mapping_counts(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most frequent pairs of raw and clean region, for reviewing the mapping."""
    region_columns = ("region", "region_clean")
    return profile.get_top_pair_counts(
        Tables(spark, data_dir).records(*region_columns), *region_columns, top
    )


def distinct_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 distinct raw-to-clean SKU mappings and the first 15 incident ID mappings."""
    tables = Tables(spark, data_dir)
    sku_columns = ("sku", "sku_clean")
    incident_columns = ("incident_id", "incident_id_clean")
    return profile.get_first_distinct_pairs(
        tables.records(*sku_columns), *sku_columns, top=20
    ).unionByName(
        profile.get_first_distinct_pairs(
            tables.records(*incident_columns), *incident_columns, top=15
        )
    )


def sample_rows(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0
) -> DataFrame:
    """Return the raw timestamps of ``n`` random records. The sample is deterministic for a given seed."""
    return profile.sample_rows(Tables(spark, data_dir).records("ts"), n, seed)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return the first ``n`` records of the export, with usage and cost before and after cleaning."""
    columns = (
        "usage",
        "unit",
        "usage_seconds",
        "cost",
        "currency",
        "cost_clean",
        "currency_clean",
    )
    return Cleaner().standardize(
        profile.get_first_rows(Tables(spark, data_dir).export, n), columns
    )


def filter_large_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with more than a minute of clock skew, with their timestamps before and after correction."""
    large_skew_df = (
        Tables(spark, data_dir)
        .records("ts", "log_skew_seconds_clean", "large_skew")
        .filter("large_skew")
    )
    return Cleaner().standardize(
        large_skew_df, ["ts_utc", "log_skew_seconds_clean", "ts_utc_corrected"]
    )


def search_text(
    spark: SparkSession, data_dir: str, pattern: str = PII_SEARCH_PATTERN
) -> DataFrame:
    """Return the raw and masked ticket text of records whose raw text matches ``pattern``."""
    matched_df = profile.search_text(
        Tables(spark, data_dir).export, "ticket_text", pattern
    )
    return Cleaner().standardize(matched_df, ["ticket_text", "ticket_text_masked"])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column."""
    return sketches.estimate_distinct_counts(
        Tables(spark, data_dir).export, TEXT_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw accounts, SKUs, regions and resources that occur in at least 1% of records, with estimated counts."""
    return sketches.estimate_frequent_values(
        Tables(spark, data_dir).export, ["account", "sku", "region", "resource_id"]
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate usage quantiles per SKU, for evaluating the idle and anomaly thresholds."""
    return sketches.estimate_usage_quantiles(
        Tables(spark, data_dir).kept("sku_clean", "usage_seconds")
    )


def sampled_quality_estimate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the export's null, invalid and unallocated rates by cleaning only a sample."""
    export_df = Tables(spark, data_dir).export
    sample_df = Cleaner().standardize(
        sketches.bernoulli_sample(export_df, fraction, seed),
        [
            "ts_utc",
            "usage_seconds",
            "cost_clean",
            "resource_id_valid",
            "cost_allocation_valid",
        ],
    )
    metric_conditions = {
        "ts_null": isnull("ts_utc"),
        "usage_null": isnull("usage_seconds"),
        "cost_null": isnull("cost_clean"),
        "resource_invalid": ~col("resource_id_valid"),
        "unallocated": ~col("cost_allocation_valid"),
    }
    return sketches.estimate_proportions(export_df, sample_df, metric_conditions)
