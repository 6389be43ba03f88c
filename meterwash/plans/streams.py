"""Queries that run the streaming jobs by replaying stored tables in micro-batches.

Each query returns the final contents of its job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from meterwash.operators.anomalies import baseline, usage_moments
from meterwash.plans.tables import Tables
from meterwash.sources.scratch import materialize, create_scratch_folder
from meterwash.streaming import records
from meterwash.streaming.feeds import replay_export, replay_in_order
from meterwash.streaming.files import FileIngestStream


def stream_clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stateless cleaning rules to each record as it arrives."""
    return _run_on_export(spark, data_dir, records.CleanStream)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per account, timestamp and SKU, no matter how late its duplicates arrive."""
    return _run_on_export(spark, data_dir, records.DeduplicateStream, in_order=True)


def stream_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the usage baseline per account and SKU incrementally with each micro-batch."""
    return _run_on_export(spark, data_dir, records.UsageStatsStream)


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated daily usage and cost per account, assigning late records to their event date."""
    return _run_on_export(spark, data_dir, records.DailySpendStream, in_order=True)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's data quality metrics per arrival date."""
    return _run_on_export(spark, data_dir, records.QualityMonitorStream)


def stream_score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score late delivery records as they arrive against a static usage baseline computed from the export."""
    tables = Tables(spark, data_dir)
    baseline_df = materialize(
        baseline(usage_moments(tables.cleaner.usage(tables.export)))
    )
    job = records.AnomalyScoreStream(
        spark, create_scratch_folder(spark, "stream"), tables.cleaner, baseline_df
    )
    return replay_export(tables.path("late_billing"), job)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV exports and return the ingestion log of loaded, duplicate and rejected files."""
    job = FileIngestStream(spark, create_scratch_folder(spark, "stream"))
    return replay_in_order(Tables(spark, data_dir).files, job, order="file_id")


def _run_on_export(
    spark: SparkSession,
    data_dir: str,
    job_type: type[records.RecordJob],
    in_order: bool = False,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    job = job_type(spark, create_scratch_folder(spark, "stream"), tables.cleaner)
    if in_order:
        return replay_in_order(tables.export.select(*job.raw_columns()), job)
    return replay_export(tables.path("raw_billing"), job)
