"""Data quality checks on the clean table, and audits of the cleaning results."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterwash.functions.vocabulary import CANONICAL_PATTERNS
from meterwash.operators import lookups, quality
from meterwash.plans.tables import Tables
from meterwash.reports import audits, drift, repairs
from meterwash.schema import CLEAN_COLUMNS, TEXT_COLUMNS
from meterwash.sources.scratch import materialize


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality checks on the clean table and return each one's observed value, threshold and status."""
    tables = Tables(spark, data_dir)
    return quality.clean_and_report(tables.export, tables.cleaner)


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five completeness checks per region, to identify which feed causes a failure."""
    columns = (quality.CHECKS[name].column for name in quality.COMPLETENESS_CHECKS)
    return quality.check_completeness(
        Tables(spark, data_dir).kept("region_clean", *columns), by="region_clean"
    )


def check_unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness of full records and usage IDs, before and after cleaning."""
    tables = Tables(spark, data_dir)
    raw_df = tables.export
    clean_df = materialize(tables.cleaner.clean(tables.export))
    check_results = [
        quality.check_unique(raw_df, TEXT_COLUMNS, "raw_record"),
        quality.check_unique(clean_df, CLEAN_COLUMNS, "clean_record"),
        quality.check_unique(
            raw_df.dropna(subset="usage_id"), ["usage_id"], "raw_usage_id"
        ),
        quality.check_unique(
            clean_df.dropna(subset="usage_id"), ["usage_id"], "clean_usage_id"
        ),
    ]
    return reduce(DataFrame.unionByName, check_results)


def check_pattern_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how many regions and IDs match their canonical pattern, before and after cleaning."""
    columns = (
        column for name in CANONICAL_PATTERNS for column in (name, f"{name}_clean")
    )
    return quality.check_patterns(Tables(spark, data_dir).kept(*columns))


def check_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each clean column has its declared type and that flag columns contain no nulls."""
    tables = Tables(spark, data_dir)
    return quality.check_column_types(tables.cleaner.clean(tables.export))


def check_no_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean records whose masked ticket text may still contain an email address or phone number."""
    return quality.find_unmasked_pii(
        Tables(spark, data_dir).kept("ticket_id_clean", "ticket_text_masked")
    )


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run metrics: how many records each cleaning step parsed, lost or flagged."""
    tables = Tables(spark, data_dir)
    return audits.compute_run_metrics(tables.export, tables.cleaner)


def cleaning_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per text column that cleaning left unchanged, rewrote, nulled or filled with a default."""
    return audits.change_audit(
        Tables(spark, data_dir).kept(
            *audits.REWRITTEN_COLUMNS, *audits.REWRITTEN_COLUMNS.values()
        )
    )


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that neither the catalog nor the built-in rules map, so the mappings can be extended."""
    tables = Tables(spark, data_dir)
    return audits.unmapped_values(tables.export, tables.cleaner)


def suggest_sku_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest canonical name, within an edit distance of two, for each SKU not in the catalog."""
    tables = Tables(spark, data_dir)
    return lookups.suggest_sku_matches(
        tables.records("sku_clean", "in_catalog"), tables.cleaner.catalog
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dropped duplicates as exact matches, spelling variants, amount conflicts or missing-key collisions."""
    tables = Tables(spark, data_dir)
    return audits.duplicate_conflicts(tables.export, tables.cleaner)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per currency: records and amounts read, dropped as duplicates and retained."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_totals(tables.export, tables.cleaner)


def fx_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost per currency that was converted to INR, passed through, or lost to a missing FX rate."""
    clean_df = Tables(spark, data_dir).kept(
        "currency_clean", "cost_clean", "fx_rate_clean", "cost_inr"
    )
    return audits.fx_conversion_audit(clean_df)


def org_master_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unallocated cost by department or project key, with the reason the allocation failed."""
    columns = (
        "department_key",
        "department_clean",
        "project_key",
        "project_clean",
        "cost_inr",
    )
    return audits.org_master_gaps(Tables(spark, data_dir).kept(*columns))


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of raw timestamps and numbers, with the parse failure count for each format."""
    return audits.value_shapes(
        Tables(spark, data_dir).records(
            *audits.PARSED_COLUMNS, *audits.PARSED_COLUMNS.values()
        )
    )


def site_table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many clean records, and how much INR cost, the site-specific lookup tables would affect."""
    tables = Tables(spark, data_dir)
    site_cleaner = replace(tables.cleaner, site=tables.site)
    return audits.rule_change_impact(
        tables.export, tables.cleaner, site_cleaner, list(tables.site.entries())
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift from the export per late delivery and column, including new and missing values."""
    tables = Tables(spark, data_dir)
    columns = (*drift.CATEGORICAL_COLUMNS, *drift.NUMERIC_COLUMNS)
    deliveries_df = tables.cleaner.standardize(
        tables.late_deliveries, ["delivery_no", *columns]
    )
    return drift.delivery_drift(tables.records(*columns), deliveries_df)


def implausible_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps inconsistent with their arrival time, and suggest a fix where day and month were swapped."""
    return repairs.implausible_times(Tables(spark, data_dir).export)


def misread_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find costs that are parsed incorrectly, such as ``1,200`` or ``(50.00)``, and suggest the likely amount."""
    return repairs.misread_costs(Tables(spark, data_dir).export)


def backfill_resource_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each missing tag or allocation of a clean record with the most common value for its resource."""
    clean_df = Tables(spark, data_dir).kept(
        "resource_id_clean", "resource_id_valid", *repairs.RESOURCE_LABELS
    )
    return repairs.backfill_labels(clean_df)
