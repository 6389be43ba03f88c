"""Streaming jobs on billing records."""

import logging
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from meterwash.functions.amounts import sum_amount
from meterwash.functions.text import all_of, all_not_null
from meterwash.functions.timestamps import SECONDS_PER_DAY, utc_date
from meterwash.operators.anomalies import baseline, score_usage, usage_moments
from meterwash.operators.cleaner import Cleaner
from meterwash.operators.joins import join_skew_aware
from meterwash.operators.quality import CHECKS
from meterwash.operators.standardize import get_raw_input_columns
from meterwash.reports.spend import daily_account_spend
from meterwash.schema import DUPLICATE_KEY, ROW_LOCAL_COLUMNS, ROW_ORDER, USAGE_GROUP
from meterwash.sources.batched import BatchedTable
from meterwash.sources.scratch import materialize, work_scope
from meterwash.streaming.base import StreamJob, deduplicate_keep_first

log = logging.getLogger(__name__)


class RecordJob(StreamJob):
    """Base class for streaming jobs on raw records that were loaded as text."""

    #: The raw and derived columns that the job requires.
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str, cleaner: Cleaner):
        super().__init__(spark, output)
        self.cleaner = cleaner

    def raw_columns(self) -> list[str]:
        """Return the columns required in the input stream."""
        return get_raw_input_columns([ROW_ORDER, *self.columns], self.cleaner.rules)


class CleanStream(RecordJob):
    """Applies the row-local cleaning rules and appends every record to ``output/table``."""

    columns = (*ROW_LOCAL_COLUMNS, "ts_utc", "ts_parse_failed")

    def writer(self, input_df: DataFrame) -> DataStreamWriter:
        cleaned_df = self.cleaner.standardize(input_df, self.columns)
        return cleaned_df.writeStream.format("parquet").option(
            "path", f"{self.output}/table"
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/table")


class StatefulJob(RecordJob):
    """Base class for stateful jobs that write the changed rows of each micro-batch to ``output/table``."""

    #: The upsert key of the output table; empty if the table is append-only.
    key: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, output: str, cleaner: Cleaner):
        super().__init__(spark, output, cleaner)
        self.table = BatchedTable(spark, f"{output}/table", self.key)

    @abstractmethod
    def changes(self, records_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation to standardized records and return an update-mode stream."""

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark commits state as ``changes_df`` is read, so consume it fully and only once."""
        self.table.write(batch_id, changes_df)

    def follow_up(self, batch_id: int) -> None:
        """Post-process a written batch. After a failure this may be called again for the same batch."""

    def writer(self, input_df: DataFrame) -> DataStreamWriter:
        changes_df = self.changes(self.cleaner.standardize(input_df, self.columns))
        return changes_df.writeStream.outputMode("update").foreachBatch(self._on_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _on_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            changes_df.write.format("noop").mode("overwrite").save()
        else:
            with work_scope(self.spark):
                self.store(changes_df, batch_id)
        self.follow_up(batch_id)


class DeduplicateStream(StatefulJob):
    """Keeps the first record per account, timestamp and product, no matter how late its duplicates arrive."""

    columns = ("account_clean", "ts_utc", "sku_clean", "usage_seconds", "cost_inr")

    def changes(self, records_df: DataFrame) -> DataFrame:
        return deduplicate_keep_first(records_df, DUPLICATE_KEY)


class UsageStatsStream(StatefulJob):
    """Incrementally updates the usage baseline for each account and product."""

    columns = (*USAGE_GROUP, "usage_seconds")
    key = USAGE_GROUP

    def changes(self, records_df: DataFrame) -> DataFrame:
        return baseline(usage_moments(records_df))


class DailySpendStream(StatefulJob):
    """Maintains daily usage and cost per account. Duplicates are dropped; late records count toward their event date."""

    columns = (*DUPLICATE_KEY, "ts_utc_corrected", "usage_seconds", "cost_inr")
    key = ("account_clean", "usage_day")

    def changes(self, records_df: DataFrame) -> DataFrame:
        return deduplicate_keep_first(records_df, DUPLICATE_KEY)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        daily_df = materialize(daily_account_spend(changes_df))
        if (existing_df := self.table.read(before=batch_id, keys=daily_df)) is not None:
            sums = (F.sum(name).alias(name) for name in ("n_rows", "seconds_total"))
            daily_df = (
                daily_df.unionByName(existing_df)
                .groupBy(*self.key)
                .agg(*sums, sum_amount("inr_total").alias("inr_total"))
            )
        self.table.write(batch_id, daily_df)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumn("seconds_total", col("seconds_total").try_cast("bigint"))
        )


class AnomalyScoreStream(StatefulJob):
    """Scores each incoming record against a static, precomputed baseline and writes anomalies to ``output/alerts``."""

    columns = (*USAGE_GROUP, "usage_seconds")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        cleaner: Cleaner,
        usage_baseline: DataFrame,
    ):
        super().__init__(spark, output, cleaner)
        self.usage_baseline = usage_baseline
        self.alerts = BatchedTable(spark, f"{output}/alerts")

    def changes(self, records_df: DataFrame) -> DataFrame:
        return deduplicate_keep_first(records_df, [ROW_ORDER])

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        scored_df = score_usage(
            join_skew_aware(materialize(changes_df), self.usage_baseline, USAGE_GROUP)
        )
        self.table.write(
            batch_id,
            scored_df.select(*changes_df.columns, "usage_zscore", "anomaly_flag"),
        )

    def follow_up(self, batch_id: int) -> None:
        self.alerts.write(batch_id, self.table.batch(batch_id).filter("anomaly_flag"))


class QualityMonitorStream(StatefulJob):
    """Monitors data quality per arrival day. Days that fail a check are logged and never stop the stream."""

    columns = (
        "received_at",
        *USAGE_GROUP,
        "ts_utc_corrected",
        "usage_seconds",
        "cost_clean",
        "region_clean",
    )
    key = ("arrival_day",)
    shares = {
        "ts_share": CHECKS["ts_present"],
        "usage_share": CHECKS["usage_present"],
        "cost_share": CHECKS["cost_present"],
        "region_share": CHECKS["region_slug"],
    }
    late_after_seconds = SECONDS_PER_DAY

    def changes(self, records_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("ts_utc_corrected")
        n_rows = count("*")
        pass_counts = {
            name: count_if(check.row_passes()) for name, check in self.shares.items()
        }
        return records_df.groupBy(utc_date("received_at").alias("arrival_day")).agg(
            n_rows.alias("n_rows"),
            count_if(~all_not_null(*USAGE_GROUP)).alias("n_missing_key"),
            count_if(delay_micros > self.late_after_seconds * 10**6).alias("n_late"),
            *(
                check.observed(pass_counts[name], n_rows).alias(name)
                for name, check in self.shares.items()
            ),
            all_of(
                [
                    check.passed(pass_counts[name], n_rows)
                    for name, check in self.shares.items()
                ]
            ).alias("shares_passed"),
        )

    def follow_up(self, batch_id: int) -> None:
        failed_days = (
            self.table.batch(batch_id)
            .filter("NOT shares_passed")
            .select("arrival_day")
            .collect()
        )
        if failed_days:
            log.warning(
                "Quality is below its thresholds on: %s",
                ", ".join(str(day) for (day,) in sorted(failed_days)),
            )
