"""End-to-end jobs that clean and save an export, or annotate CSV exports without dropping rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, isnull, lit

from meterwash.operators import profile
from meterwash.operators.cleaner import ANNOTATIONS, Cleaner
from meterwash.operators.quality import quality_report
from meterwash.operators.reshape import unpivot
from meterwash.reports.audits import COUNTED_FLAGS, compute_run_metrics
from meterwash.schema import (
    CLEAN_COLUMNS,
    DUPLICATE_KEY,
    ROW_LOCAL_COLUMNS,
    ROW_ORDER,
    TEXT_COLUMNS,
)
from meterwash.sources.clean_csv import write_clean_csv
from meterwash.sources.drop_folder import (
    CsvLoadResult,
    read_csv_export,
    read_drop_folder,
)
from meterwash.sources.exports import read_parquet_export
from meterwash.sources.outputs import save_parquet, save_report
from meterwash.sources.scratch import materialize

log = logging.getLogger(__name__)

SourceFormat = Literal["parquet", "csv", "drop-folder"]


@dataclass(frozen=True)
class CleaningReport:
    """Metrics and quality check results for one cleaning run.

    ``set_aside`` counts the CSV files and records rejected on read. The metrics from ``unreadable_times``
    onward cover the saved rows; ``nulls`` has the null count of each column that contains nulls.
    """

    set_aside: int
    rows_read: int
    duplicates_removed: int
    rows_saved: int
    unreadable_times: int
    anomalies: int
    idle_rows: int
    nulls: dict[str, int]
    checks: list[dict]


def clean_export(
    spark: SparkSession,
    source: str,
    output_path: str,
    cleaner: Cleaner,
    source_format: SourceFormat = "parquet",
) -> tuple[DataFrame, CleaningReport]:
    """Clean the export at ``source``, run quality checks, and save the result even if checks fail.

    Writes the table as CSV to ``output_path/clean``, the report as JSON to ``output_path/report``, and CSV
    input that does not match its header to ``output_path/rejects``, overwriting previous output. Returns
    the clean records, including ``row_order``, and the report.
    """
    if source_format == "parquet":
        raw_df = read_parquet_export(spark, source)
        n_rejects = 0
    else:
        load_result = (read_csv_export if source_format == "csv" else read_drop_folder)(
            spark, source
        )
        raw_df = load_result.ordered_records()
        n_rejects = _save_rejects(load_result, output_path)
    materialized_df = materialize(cleaner.clean(raw_df, also=["ts_parse_failed"]))
    clean_df = materialized_df.drop("ts_parse_failed")
    write_clean_csv(clean_df, f"{output_path}/clean")

    flag_aggs = map(count_if, ("ts_parse_failed", "anomaly_flag", "is_idle_resource"))
    rows_saved, *flag_counts, non_null_counts = materialized_df.agg(
        F.count("*"), *flag_aggs, array(*map(F.count, CLEAN_COLUMNS))
    ).first()
    null_counts = {
        name: rows_saved - n_non_null
        for name, n_non_null in zip(CLEAN_COLUMNS, non_null_counts)
        if n_non_null < rows_saved
    }
    rows_read = raw_df.count()
    checks = [check.asDict() for check in quality_report(clean_df).collect()]
    report = CleaningReport(
        n_rejects,
        rows_read,
        rows_read - rows_saved,
        rows_saved,
        *flag_counts,
        null_counts,
        checks,
    )
    save_report(spark, asdict(report), f"{output_path}/report")

    log.info(
        "Read %d rows, removed %d duplicates, saved %d rows",
        rows_read,
        report.duplicates_removed,
        rows_saved,
    )
    for check in checks:
        level, status = (
            (logging.INFO, "passed") if check["passed"] else (logging.WARNING, "failed")
        )
        log.log(
            level,
            "Check %s %s: observed %s",
            check["check_name"],
            status,
            check["observed"],
        )
    return clean_df, report


def clean_and_reconcile(
    spark: SparkSession, input_path: str, output_path: str, cleaner: Cleaner
) -> DataFrame:
    """Clean the CSV exports in ``input_path`` and build a reconciliation report covering every file and record.

    Overwrites ``clean``, ``rejects`` and ``report`` under ``output_path`` and returns the report. Its sections
    ``files``, ``records``, ``flags`` (before deduplication) and ``nulls`` have a count ``n`` per ``item``;
    ``checks`` has ``observed`` and ``passed``. The cleaning rules run once, and all metrics are computed from
    the materialized result.
    """
    load_result = load_drop_folder(spark, input_path, output_path)
    columns = [*ROW_LOCAL_COLUMNS, *DUPLICATE_KEY, *COUNTED_FLAGS]
    standardized_df = materialize(
        cleaner.standardize(load_result.ordered_records(), columns)
    )
    clean_df = materialize(cleaner.clean(standardized_df))
    write_clean_csv(clean_df, f"{output_path}/clean")

    n_loaded, n_rejected = (
        coalesce(F.sum(name), lit(0)) for name in ("n_records", "n_rejected")
    )
    n_saved = lit(clean_df.count()).cast("bigint")
    file_counts = {"received": F.count("*"), "rejected": count_if(~col("accepted"))}
    record_counts = {
        "rejected": n_rejected,
        "duplicates": n_loaded - n_saved,
        "saved": n_saved,
    }

    def aggregate_counts(counts: Mapping[str, Column]) -> DataFrame:
        totals_df = load_result.files.agg(
            *(count.alias(item) for item, count in counts.items())
        )
        return unpivot(totals_df, "item", {item: {"n": col(item)} for item in counts})

    sections = {
        "files": aggregate_counts(file_counts),
        "records": aggregate_counts({"read": n_loaded + n_rejected, **record_counts}),
        "flags": compute_run_metrics(standardized_df, cleaner).selectExpr(
            "flag AS item", "n_true AS n"
        ),
        "nulls": profile.null_profile(clean_df.drop(ROW_ORDER)).selectExpr(
            "column_name AS item", "n_null AS n"
        ),
        "checks": quality_report(clean_df).selectExpr(
            "check_name AS item", "observed", "passed"
        ),
    }
    section_dfs = (
        df.select(lit(section).alias("section"), "*")
        for section, df in sections.items()
    )
    return save_parquet(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs),
        f"{output_path}/report",
    )


def annotate_exports(
    spark: SparkSession, input_path: str, output_path: str, cleaner: Cleaner
) -> DataFrame:
    """Profile the CSV exports in ``input_path``, then flag duplicates and usage anomalies across all of them.

    Writes ``rejects``, the outputs of :func:`profile_export`, ``annotated`` and a ``report`` of flag counts
    under ``output_path``, and returns the annotated records.
    """
    raw_df = load_drop_folder(spark, input_path, output_path).ordered_records()
    profile_export(raw_df, output_path)

    annotated_df = cleaner.annotate(raw_df).select(f"{ROW_ORDER}.*", *ANNOTATIONS)
    annotated_df = save_parquet(annotated_df, f"{output_path}/annotated")
    flags = {
        "unreadable_times": "ts_parse_failed",
        "without_usage": isnull("usage_seconds"),
        "duplicates": "duplicate_flag",
        "anomalies": "anomaly_flag",
    }
    counts = annotated_df.agg(
        *(count_if(flag).alias(name) for name, flag in flags.items())
    ).first()
    save_report(spark, counts.asDict(), f"{output_path}/report")
    log.info(
        "Found %d unreadable times, %d records without usage, %d duplicates and %d anomalies",
        *counts,
    )
    return annotated_df


def profile_export(
    raw_df: DataFrame,
    output_path: str,
    columns: Sequence[str] = TEXT_COLUMNS,
    seed: int = 0,
) -> DataFrame:
    """Save and return the ``profile`` of the raw records.

    Also writes an ``overview`` with the export's source ``columns`` and ten randomly sampled timestamps.
    """
    profile_df = save_parquet(profile.export_profile(raw_df), f"{output_path}/profile")
    sample_timestamps = [
        row.ts for row in profile.sample_rows(raw_df, seed=seed).select("ts").collect()
    ]
    save_report(
        raw_df.sparkSession,
        {"columns": list(columns), "sample_times": sample_timestamps},
        f"{output_path}/overview",
    )
    return profile_df


def load_drop_folder(
    spark: SparkSession, input_path: str, output_path: str
) -> CsvLoadResult:
    """Read the CSV exports in ``input_path`` and write rejected files and records to ``output_path/rejects``."""
    load_result = read_drop_folder(spark, input_path)
    _save_rejects(load_result, output_path)
    return load_result


def _save_rejects(load_result: CsvLoadResult, output_path: str) -> int:
    if n_rejects := save_parquet(
        load_result.rejects(), f"{output_path}/rejects"
    ).count():
        log.warning(
            "Set aside %d files and records in %s/rejects", n_rejects, output_path
        )
    return n_rejects
