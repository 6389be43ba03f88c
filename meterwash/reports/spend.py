"""Usage and spend reports by account, SKU, department and pricing type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    try_divide,
    when,
)

from meterwash.functions.amounts import sum_amount, sum_seconds
from meterwash.functions.text import all_not_null
from meterwash.functions.timestamps import utc_date, truncate_to_utc_month
from meterwash.functions.vocabulary import PAID
from meterwash.schema import MONEY_TOTAL_TYPE, USAGE_GROUP

SUBTOTAL_LABEL = "ALL"


def usage_by_account_sku(clean_df: DataFrame) -> DataFrame:
    """Aggregate usage seconds and INR cost per account and SKU. Nulls in either key form their own group."""
    return clean_df.groupBy(*USAGE_GROUP).agg(
        count("*").alias("n_rows"),
        count("usage_seconds").alias("n_measured"),
        sum_seconds("usage_seconds").try_cast("bigint").alias("seconds_total"),
        sum_amount("cost_inr").alias("inr_total"),
    )


def daily_account_spend(clean_df: DataFrame) -> DataFrame:
    """Aggregate usage seconds and INR cost per account and UTC usage date, excluding null timestamps."""
    timestamped_df = clean_df.filter(isnotnull("ts_utc_corrected"))
    return timestamped_df.groupBy(
        "account_clean", utc_date("ts_utc_corrected").alias("usage_day")
    ).agg(
        count("*").alias("n_rows"),
        sum_seconds("usage_seconds").alias("seconds_total"),
        sum_amount("cost_inr").alias("inr_total"),
    )


def monthly_account_spend(clean_df: DataFrame) -> DataFrame:
    """Aggregate paid, free tier and credit cost per account and month, with the month-over-month change."""
    tier = col("free_tier_clean")
    monthly_df = clean_df.groupBy(
        "account_clean",
        truncate_to_utc_month("ts_utc_corrected").alias("billing_month"),
    ).agg(
        count("*").alias("n_rows"),
        count_if(isnull("cost_inr")).alias("n_unpriced"),
        sum_amount("cost_inr", where=tier == PAID).alias("paid_inr"),
        sum_amount("cost_inr", where=tier == "FREE_TIER").alias("free_tier_inr"),
        sum_amount("cost_inr", where=tier == "CREDIT").alias("credit_inr"),
        sum_amount("cost_inr").alias("inr_total"),
    )
    account_window = Window.partitionBy("account_clean").orderBy("billing_month")
    has_previous_month = isnotnull("account_clean") & (
        lag("billing_month").over(account_window) == add_months("billing_month", -1)
    )
    monthly_change = col("inr_total") - lag("inr_total").over(account_window)
    return monthly_df.withColumn(
        "change_inr", when(has_previous_month, monthly_change).cast(MONEY_TOTAL_TYPE)
    )


def department_chargeback(clean_df: DataFrame) -> DataFrame:
    """Aggregate monthly cost per department and project, with subtotals and unallocated cost."""
    month = "billing_month"
    department = "department_clean"
    project = "project_clean"
    project_totals_df = clean_df.groupBy(
        truncate_to_utc_month("ts_utc_corrected").alias(month), department, project
    ).agg(
        count("*").alias("n_rows"),
        sum_amount("cost_inr").alias("inr_total"),
        sum_amount("cost_inr", where=~col("cost_allocation_valid")).alias(
            "unallocated_inr"
        ),
    )
    grouping_sets = [[month, department, project], [month, department], [month]]
    rollup_df = project_totals_df.groupingSets(
        grouping_sets, month, department, project
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        sum_amount("inr_total").alias("inr_total"),
        sum_amount("unallocated_inr").alias("unallocated_inr"),
    )
    month_total = F.max(when(isnull(department), col("inr_total"))).over(
        Window.partitionBy(month)
    )
    month_share = try_divide(
        col("inr_total").cast("double"), month_total.cast("double")
    )
    return rollup_df.withColumn("month_share", month_share).fillna(
        SUBTOTAL_LABEL, [department, project]
    )


def pricing_mix(clean_df: DataFrame) -> DataFrame:
    """Compute each pricing type's share of paid usage and hourly rate, per SKU and price version."""
    group_columns = ("sku_clean", "price_version_clean")
    is_paid_usage = (
        all_not_null("sku_clean", "cost_inr")
        & (col("usage_seconds") > 0)
        & (col("free_tier_clean") == PAID)
    )
    totals_df = (
        clean_df.filter(is_paid_usage)
        .groupBy(*group_columns, "pricing_type_clean")
        .agg(
            count("*").alias("n_rows"),
            sum_seconds("usage_seconds").alias("seconds_total"),
            sum_amount("cost_inr").alias("inr_total"),
        )
    )
    seconds = col("seconds_total").cast("double")
    return totals_df.withColumns(
        {
            "seconds_total": col("seconds_total").try_cast("bigint"),
            "inr_per_hour": 3600 * col("inr_total").cast("double") / seconds,
            "usage_share": seconds
            / F.sum(seconds).over(Window.partitionBy(*group_columns)),
        }
    )
