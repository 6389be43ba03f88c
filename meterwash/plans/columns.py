"""Queries for individual cleaning rules. Each returns every record of the export, with its ``row_order``."""

from pyspark.sql import DataFrame, SparkSession

from meterwash.functions.vocabulary import PLACEHOLDERS
from meterwash.operators import standardize
from meterwash.operators.cleaner import Cleaner
from meterwash.plans.tables import Tables
from meterwash.schema import TEXT_COLUMNS


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export as string columns, converting common null markers to null."""
    return Tables(spark, data_dir).records(*TEXT_COLUMNS)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim values and replace placeholders with null or the column's missing-value label."""
    return standardize.normalize_nulls(Tables(spark, data_dir).records(*PLACEHOLDERS))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the plain numeric columns to double. Unparseable values become null."""
    columns = ("usage", "fx_rate", "log_skew_seconds", "meter_count")
    return standardize.coerce_numeric(
        Tables(spark, data_dir).records(*columns), columns
    )


def clean_account_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize account IDs to the canonical format, such as ``ACCT-042``."""
    return Tables(spark, data_dir).records("account_clean")


def clean_ticket_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize support ticket IDs to the canonical format, such as ``T-1204``."""
    return Tables(spark, data_dir).records("ticket_id_clean")


def clean_incident_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize incident IDs to the canonical format, such as ``INC-5310``."""
    return Tables(spark, data_dir).records("incident_id_clean")


def clean_resource_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize resource IDs to the canonical format and flag malformed ones."""
    return Tables(spark, data_dir).records("resource_id_clean", "resource_id_valid")


def flag_resource_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw resource ID is well formed. A missing ID counts as valid."""
    return Tables(spark, data_dir).records("resource_id", "resource_id_valid")


def canonicalize_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each SKU's canonical name in the catalog and flag whether it matched."""
    return Tables(spark, data_dir).records("sku_clean", "in_catalog")


def normalize_price_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize price list versions to the formats ``V1`` and ``2025-Q1``."""
    return Tables(spark, data_dir).records("price_version_clean")


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps in mixed formats and time zones to UTC, and flag parse failures."""
    return Tables(spark, data_dir).records("ts_utc", "ts_parse_failed")


def flag_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw timestamps that are present but cannot be parsed."""
    return Tables(spark, data_dir).records("ts", "ts_parse_failed")


def correct_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's timestamp before and after subtracting its logged clock skew."""
    return Tables(spark, data_dir).records(
        "ts_utc", "log_skew_seconds_clean", "ts_utc_corrected"
    )


def normalize_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert usage to whole seconds and flag records under five minutes as idle."""
    return Tables(spark, data_dir).records("usage_seconds", "is_idle_resource")


def flag_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's resource and usage, flagging usage below the idle threshold."""
    return Tables(spark, data_dir).records(
        "resource_id_clean", "usage_seconds", "is_idle_resource"
    )


def parse_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts in US or European number format to decimals, with their currency codes."""
    return Tables(spark, data_dir).records("cost_clean", "currency_clean")


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw currency names and symbols to currency codes."""
    return Tables(spark, data_dir).records("currency", "currency_clean")


def parse_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw FX rates to four decimal places."""
    return Tables(spark, data_dir).records("fx_rate", "fx_rate_clean")


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cost to INR using the record's own FX rate."""
    return Tables(spark, data_dir).records(
        "cost_clean", "currency_clean", "fx_rate_clean", "cost_inr"
    )


def normalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map region aliases and display names to canonical slugs."""
    return Tables(spark, data_dir).records("region_clean")


def tag_free_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as free tier, credit or neither."""
    return Tables(spark, data_dir).records("free_tier_clean")


def normalize_pricing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as on-demand, reserved or spot."""
    return Tables(spark, data_dir).records("pricing_type_clean")


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize owner and environment tags to their canonical values."""
    return Tables(spark, data_dir).records("tag_owner_clean", "tag_env_clean")


def normalize_tag_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw owner tags to the canonical format, such as ``team-anvil``."""
    return Tables(spark, data_dir).records("tag_owner", "tag_owner_clean")


def normalize_tag_env(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw environment tags to canonical labels."""
    return Tables(spark, data_dir).records("tag_env", "tag_env_clean")


def normalize_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw department names to canonical departments."""
    return Tables(spark, data_dir).records("department", "department_clean")


def normalize_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw project names to canonical projects."""
    return Tables(spark, data_dir).records("project", "project_clean")


def flag_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record's cost can be allocated to both a department and a project."""
    return Tables(spark, data_dir).records(
        "department_clean", "project_clean", "cost_allocation_valid"
    )


def parse_sla_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw SLA breach indicator to a boolean."""
    return Tables(spark, data_dir).records("sla_event_clean")


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask email addresses, phone numbers and names that follow an introductory phrase in ticket text."""
    return Tables(spark, data_dir).records("ticket_text_masked")


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize regions, departments, projects and usage with site lookup tables overriding the built-in mappings."""
    tables = Tables(spark, data_dir)
    columns = (
        "region_clean",
        "department_clean",
        "project_clean",
        "usage_seconds",
        "n_matched",
    )
    return Cleaner(site=tables.site).standardize(tables.export, columns)
