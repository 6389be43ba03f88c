"""Queries that read or write files and persisted tables.

Results are written under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``
that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from meterwash.jobs import publishing
from meterwash.jobs.catalog_updates import RecleanedTable
from meterwash.jobs.cleaning import (
    annotate_exports,
    clean_and_reconcile,
    load_drop_folder,
)
from meterwash.jobs.deliveries import RECORD_ID, CleanTable, CurrentCharges
from meterwash.operators.cleaner import Cleaner
from meterwash.operators.profile import infer_types
from meterwash.plans.tables import Tables
from meterwash.reports.layouts import profile_layouts
from meterwash.sources.clean_csv import read_clean_csv, write_clean_csv
from meterwash.sources.drop_folder import parse_bodies, unpack_files
from meterwash.sources.scratch import materialize, create_scratch_folder, work_scope


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived CSV exports from a drop folder as string columns, quarantining malformed input."""
    return load_drop_folder(
        spark,
        _unpack_csv_archive(Tables(spark, data_dir)),
        output or create_scratch_folder(spark, "ingest"),
    ).records


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each archived CSV export."""
    return infer_types(
        parse_bodies(Tables(spark, data_dir).files).records, by="file_id"
    )


def annotate_billing_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile and lightly clean the archived CSV exports, flagging duplicates and usage anomalies."""
    tables = Tables(spark, data_dir)
    return annotate_exports(
        spark,
        _unpack_csv_archive(tables),
        output or create_scratch_folder(spark, "annotated"),
        tables.cleaner,
    )


def profile_export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source schema in the archived CSV exports, listing its columns and their missing values."""
    tables = Tables(spark, data_dir)
    return profile_layouts(
        spark, _unpack_csv_archive(tables), tables.read("billing_files")
    )


def cleaning_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and write the archived CSV exports, and return a reconciliation report of all files and records."""
    tables = Tables(spark, data_dir)
    return clean_and_reconcile(
        spark,
        _unpack_csv_archive(tables),
        output or create_scratch_folder(spark, "run"),
        tables.cleaner,
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean table as CSV and read it back. The timestamp is returned as the string that was written."""
    tables = Tables(spark, data_dir)
    output = output or create_scratch_folder(spark, "csv")
    write_clean_csv(tables.cleaner.clean(tables.export), f"{output}/clean")
    return read_clean_csv(spark, f"{output}/clean", time_as_text=True)


def publish_monthly_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str = "2025-03",
) -> DataFrame:
    """Write the clean table partitioned by month, overwrite the ``month`` partition, and return the stored totals."""
    tables = Tables(spark, data_dir)
    table_path = f"{output or create_scratch_folder(spark, 'monthly')}/months"
    with work_scope(spark):
        clean_df = materialize(tables.cleaner.clean(tables.export))
        publishing.publish_monthly_partitions(clean_df, table_path)
        publishing.publish_monthly_partitions(clean_df, table_path, month)
    return publishing.compute_monthly_totals(
        publishing.read_monthly_partitions(spark, table_path)
    )


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish clean records that pass all row-level checks, and return quarantined ones with their failure reasons."""
    tables = Tables(spark, data_dir)
    quarantined_df = publishing.quarantine_bad_rows(
        tables.export, tables.cleaner, output or create_scratch_folder(spark, "checked")
    )
    return quarantined_df.select("row_order", "usage_id", "reasons", "n_reasons")


def merge_late_billing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge each late delivery into the persisted clean table, and return the result."""
    tables = Tables(spark, data_dir)
    clean_table = CleanTable(
        spark, output or create_scratch_folder(spark, "merged"), tables.cleaner
    )
    clean_table.load_export(tables.export)
    clean_table.load_deliveries(tables.late_deliveries)
    output_columns = (
        "usage_id",
        "account_clean",
        "ts_utc",
        "ts_utc_corrected",
        "sku_clean",
        "usage_seconds",
        "cost_inr",
    )
    return clean_table.read().select(*RECORD_ID, *output_columns, "anomaly_flag")


def upsert_restated_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each late delivery into the current charges table, replacing earlier versions, and return the result."""
    tables = Tables(spark, data_dir)
    charges_table = CurrentCharges(
        spark, output or create_scratch_folder(spark, "charges"), tables.cleaner
    )
    charges_table.load_export(tables.export)
    charges_table.load_deliveries(tables.late_deliveries)
    return charges_table.read()


def reclean_after_catalog_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    starter: DataFrame | None = None,
) -> DataFrame:
    """Return the clean table's change log after ``sku_catalog`` replaces the ``starter`` or built-in catalog."""
    tables = Tables(spark, data_dir)
    recleaned_table = RecleanedTable(
        spark,
        output or create_scratch_folder(spark, "recleaned"),
        tables.export,
        Cleaner(starter),
    )
    recleaned_table.update(tables.cleaner.catalog)
    return recleaned_table.change_log()


def _unpack_csv_archive(tables: Tables) -> str:
    """Extract the archived CSV exports to a scratch directory and return its path."""
    exports_dir = f"{create_scratch_folder(tables.spark, 'drop')}/exports"
    unpack_files(tables.files, exports_dir)
    return exports_dir
