"""Spend and operations reports, built from the deduplicated records."""

from pyspark.sql import DataFrame, SparkSession

from meterwash.plans.tables import Tables
from meterwash.reports import operations, spend


def usage_by_account_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage seconds and cost by account and SKU."""
    clean_df = Tables(spark, data_dir).kept(
        "account_clean", "sku_clean", "usage_seconds", "cost_inr"
    )
    return spend.usage_by_account_sku(clean_df)


def monthly_account_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly spend in INR, with the month-over-month change."""
    clean_df = Tables(spark, data_dir).kept(
        "account_clean", "ts_utc_corrected", "free_tier_clean", "cost_inr"
    )
    return spend.monthly_account_spend(clean_df)


def department_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly chargeback by department and project, with subtotals."""
    columns = (
        "ts_utc_corrected",
        "department_clean",
        "project_clean",
        "cost_allocation_valid",
        "cost_inr",
    )
    return spend.department_chargeback(Tables(spark, data_dir).kept(*columns))


def pricing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage share by pricing type and the effective hourly rate, per SKU and price version."""
    group_keys = ("sku_clean", "price_version_clean", "pricing_type_clean")
    return spend.pricing_mix(
        Tables(spark, data_dir).kept(
            *group_keys, "free_tier_clean", "usage_seconds", "cost_inr"
        )
    )


def idle_resource_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resources that are billed while idle."""
    resource_columns = ("resource_id_clean", "resource_id_valid")
    usage_columns = ("usage_seconds", "is_idle_resource")
    return operations.idle_resources(
        Tables(spark, data_dir).kept(
            *resource_columns, *usage_columns, "ts_utc_corrected", "cost_inr"
        )
    )


def top_usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three usage anomalies by cost, with their baseline usage."""
    tables = Tables(spark, data_dir)
    return operations.top_usage_spikes(
        tables.cleaner.kept_and_scored(tables.export, ["ts_utc_corrected", "cost_inr"])
    )


def tag_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing owner and environment tags per account, and count resources with multiple owners."""
    resource_columns = ("resource_id_clean", "resource_id_valid")
    tag_columns = ("tag_owner_clean", "tag_env_clean")
    return operations.tag_compliance(
        Tables(spark, data_dir).kept(
            "account_clean", *resource_columns, *tag_columns, "cost_inr"
        )
    )


def clock_skew_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize meter clock skew per region. Duplicates are included because each is a separate clock reading."""
    records_df = Tables(spark, data_dir).records(
        "region_clean", "ts_utc", "log_skew_seconds_clean", "ts_utc_corrected"
    )
    return operations.clock_skew_by_region(records_df)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each incident's affected accounts, time range and cost billed under an SLA breach."""
    id_columns = ("incident_id_clean", "account_clean", "ticket_id_clean")
    clean_df = Tables(spark, data_dir).kept(
        *id_columns, "sla_event_clean", "ts_utc_corrected", "cost_inr"
    )
    return operations.incident_impact(clean_df)


def link_tickets_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets and incidents into support cases: the connected components formed by shared records."""
    return operations.support_cases(
        Tables(spark, data_dir).kept("ticket_id_clean", "incident_id_clean", "cost_inr")
    )
