"""A persisted clean table that is updated when the product catalog changes, with a change log per update."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from meterwash.functions.text import first_matching_case
from meterwash.operators.cleaner import Cleaner
from meterwash.operators.joins import broadcast_if_small
from meterwash.schema import CLEAN_COLUMNS, ROW_LOCAL_COLUMNS, ROW_ORDER
from meterwash.sources.batched import BatchedTable
from meterwash.sources.scratch import work_scope


class RecleanedTable:
    """The clean table for the raw ``records``, stored at ``path``.

    The SKU is part of both the deduplication key and the grouping key for anomaly detection, so a new
    catalog can change a record's SKU or anomaly flag, remove the record, or restore it. An update computes
    and logs this diff on a few columns. Only the changed records are then fully cleaned and written.
    """

    def __init__(
        self, spark: SparkSession, path: str, records: DataFrame, cleaner: Cleaner
    ):
        """``cleaner`` provides the initial catalog and the other cleaning rules, which stay fixed across updates."""
        self.spark = spark
        self.records = records
        self.cleaner = cleaner
        self._rows = BatchedTable(spark, f"{path}/rows", [ROW_ORDER])
        self._log = BatchedTable(spark, f"{path}/changes")

    def start(self) -> None:
        """Write the initial version of the table if it does not exist."""
        if not self._rows.has(0):
            with work_scope(self.spark):
                self._rows.write(
                    0,
                    self.cleaner.clean(self.records).withColumn(
                        "is_removed", lit(False)
                    ),
                )

    def update(self, catalog: DataFrame) -> None:
        """Update the table to match a full clean with ``catalog``. Any interrupted update is completed first."""
        self.start()
        with work_scope(self.spark):
            while self._log.has(version := max(self._rows.batches()) + 1):
                self._apply(version)
            self._log.write(
                version, self._changes(replace(self.cleaner, catalog=catalog))
            )
            self._apply(version)

    def read(self) -> DataFrame:
        """Return the table as of the last completed update."""
        return self._rows.read().filter("NOT is_removed").drop("is_removed")

    def change_log(self) -> DataFrame:
        """Return the records each update ``removed``, ``added`` or ``updated``, with old and new SKU and anomaly flag."""
        return self._log.read(before=max(self._rows.batches()) + 1)

    def _changes(self, cleaner: Cleaner) -> DataFrame:
        state = struct("account_clean", "sku_clean", "anomaly_flag", "cost_inr")
        old_df = self.read().select(ROW_ORDER, state.alias("old"))
        new_df = cleaner.kept_and_scored(self.records, ["cost_inr"]).select(
            ROW_ORDER, state.alias("new")
        )
        is_unchanged = expr(
            "old.sku_clean <=> new.sku_clean AND old.anomaly_flag = new.anomaly_flag"
        )
        change_type = first_matching_case(
            {
                "removed": isnull("new"),
                "added": isnull("old"),
                "updated": ~is_unchanged,
            },
            default=None,
        )
        changes_df = old_df.join(new_df, ROW_ORDER, "full").select(
            ROW_ORDER,
            change_type.alias("change"),
            coalesce("old.account_clean", "new.account_clean").alias("account_clean"),
            *(col(f"{side}.sku_clean").alias(f"{side}_sku") for side in ("old", "new")),
            *(
                col(f"{side}.anomaly_flag").alias(f"{side}_anomaly_flag")
                for side in ("old", "new")
            ),
            coalesce("old.cost_inr", "new.cost_inr").alias("cost_inr"),
        )
        return changes_df.dropna(subset="change")

    def _apply(self, version: int) -> None:
        updated_columns = {
            "sku_clean": col("new_sku"),
            "anomaly_flag": col("new_anomaly_flag"),
            "duplicate_flag": lit(False),
            "is_removed": col("change") == "removed",
        }
        updates_df = (
            self._log.batch(version)
            .withColumns(updated_columns)
            .select(ROW_ORDER, *updated_columns)
        )
        changed_df = self.records.join(broadcast_if_small(updates_df), ROW_ORDER)
        clean_df = self.cleaner.standardize(
            changed_df, [*ROW_LOCAL_COLUMNS, *updated_columns]
        )
        self._rows.write(
            version, clean_df.select(ROW_ORDER, *CLEAN_COLUMNS, "is_removed")
        )
