"""Persisted tables that are updated incrementally from late-arriving deliveries.

Both tables apply deliveries in ascending order and track which have been applied, so loads are
idempotent and an interrupted run can simply be restarted. Key lookups read only the days that a
delivery touches, and only new or changed rows are written.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from meterwash.functions.moments import (
    sample_stddev,
    has_anomaly,
    is_anomalous,
    merged,
    aggregate_moments,
    zscore,
)
from meterwash.functions.text import all_not_null
from meterwash.functions.vocabulary import ANOMALY_ZSCORE_THRESHOLD
from meterwash.operators.anomalies import flag_anomalies_from_moments, usage_moments
from meterwash.operators.cleaner import Cleaner
from meterwash.operators.duplicates import first_per_key
from meterwash.operators.joins import semi_join_null_safe, join_skew_aware
from meterwash.schema import (
    CLEAN_COLUMNS,
    DUPLICATE_KEY,
    MONEY_TOTAL_TYPE,
    ROW_LOCAL_COLUMNS,
    ROW_ORDER,
    USAGE_GROUP,
)
from meterwash.sources.batched import BatchedTable
from meterwash.sources.locations import get_size_bytes
from meterwash.sources.scratch import materialize, create_scratch_folder, work_scope

log = logging.getLogger(__name__)

INITIAL_DELIVERY_NO = 0
RECORD_ID = ("delivery_no", ROW_ORDER)

# Slightly below the anomaly threshold, so that rounding errors cannot filter out a true anomaly.
_CANDIDATE_ZSCORE_THRESHOLD = 0.99 * ANOMALY_ZSCORE_THRESHOLD
# Each write task creates a file per time partition, so use few tasks for small batches to limit small files.
_BYTES_PER_WRITER = 8 << 20


class IncrementalTable(ABC):
    """A table that is initialized from an export and then updated with numbered deliveries."""

    #: The clean columns that the table requires for each record.
    columns: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, cleaner: Cleaner, tables: Sequence[BatchedTable]
    ):
        """Each delivery is written to ``tables`` in order. The write to the last table commits the delivery."""
        self.spark = spark
        self.cleaner = cleaner
        self._parts = tables

    def deliveries(self) -> list[int]:
        """Return the numbers of the committed deliveries in ascending order."""
        return self._parts[-1].batches()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed delivery."""

    @abstractmethod
    def load_export(self, raw_df: DataFrame) -> None:
        """Load the main export as delivery 0, unless the table is already initialized."""

    def load_deliveries(self, raw_df: DataFrame) -> None:
        """Apply the pending deliveries in ``raw_df``. Rows are deduplicated by record ID."""
        delivery_no = col("delivery_no")
        pending = self._pending(
            {number for (number,) in raw_df.select(delivery_no).distinct().collect()}
        )
        if not pending:
            return
        pending_df = raw_df.filter(delivery_no.isin(pending))
        standardized_df = self.cleaner.standardize(
            pending_df, [*self.columns, "delivery_no"]
        )
        with work_scope(self.spark):
            self._apply_all(
                pending,
                _materialize_by(
                    "delivery_no", first_per_key(standardized_df, RECORD_ID)
                ),
            )

    @abstractmethod
    def _apply_all(self, delivery_nos: Sequence[int], deliveries_df: DataFrame) -> None:
        """Apply the given deliveries in order from a materialized DataFrame of standardized records."""

    def _pending(self, received: set[int]) -> list[int]:
        applied = set(self.deliveries())
        if not applied:
            raise ValueError("Load the export before any delivery")
        pending = sorted(received - (applied - {INITIAL_DELIVERY_NO}))
        partially_applied = sorted({*self._parts[0].batches()} - applied)
        if pending and pending[0] <= max(applied):
            raise ValueError(
                f"Delivery {pending[0]} cannot be applied after delivery {max(applied)}"
            )
        if pending and partially_applied and pending[0] != partially_applied[0]:
            raise ValueError(
                f"Delivery {partially_applied[0]} was stopped half way and must be applied next"
            )
        return pending

    def _as_first_delivery(self, raw_df: DataFrame) -> DataFrame:
        standardized_df = self.cleaner.standardize(raw_df, self.columns)
        return standardized_df.withColumn(
            "delivery_no", lit(INITIAL_DELIVERY_NO).cast("bigint")
        )


class CleanTable(IncrementalTable):
    """The clean table, deduplicated by keeping the first occurrence of each record.

    It always matches a full clean of all records received so far, including anomaly flags. Records
    are append-only; later flag changes are stored in a narrow side table. A new baseline affects
    all days, so finding those changes scans five columns of the whole table. Deliveries that are
    loaded together share both that scan and the key lookup.
    """

    columns = (*ROW_LOCAL_COLUMNS, "ts_utc")

    def __init__(self, spark: SparkSession, path: str, cleaner: Cleaner):
        self.records = BatchedTable(spark, f"{path}/records", time="ts_utc")
        self.changed_flags = BatchedTable(spark, f"{path}/changed_flags", RECORD_ID)
        self.usage = BatchedTable(spark, f"{path}/usage_moments", USAGE_GROUP)
        super().__init__(spark, cleaner, [self.usage, self.changed_flags, self.records])

    def read(self) -> DataFrame:
        next_delivery_no = max(self.deliveries()) + 1
        records_df = self.records.read(before=next_delivery_no)
        flag_changes_df = self.changed_flags.read(before=next_delivery_no)
        if flag_changes_df is None:
            return records_df
        joined_df = records_df.join(
            flag_changes_df.withColumnRenamed("anomaly_flag", "new_flag"),
            list(RECORD_ID),
            "left",
        )
        return joined_df.withColumn(
            "anomaly_flag", coalesce("new_flag", "anomaly_flag")
        ).drop("new_flag")

    def load_export(self, raw_df: DataFrame) -> None:
        if not self.deliveries():
            moments_df = usage_moments(self.cleaner.usage(raw_df))
            self.usage.write(
                INITIAL_DELIVERY_NO, moments_df.withColumn("earlier", _null_moments())
            )
            self._add_records(
                INITIAL_DELIVERY_NO, first_per_key(self._as_first_delivery(raw_df))
            )

    def _apply_all(self, delivery_nos: Sequence[int], deliveries_df: DataFrame) -> None:
        moments_df = _materialize_by(
            "as_of", self._moments_after(delivery_nos[0], deliveries_df)
        )
        new_df = _materialize_by(
            "delivery_no", self._new_records(delivery_nos, deliveries_df)
        )
        records_df = self.records.read(before=delivery_nos[0]).unionByName(
            new_df, allowMissingColumns=True
        )
        flag_changes_df = _materialize_by(
            "as_of", self._flags_that_change(records_df, moments_df)
        )
        n_writers = 1 + get_size_bytes(new_df) // _BYTES_PER_WRITER
        for delivery_no in delivery_nos:
            self.usage.write(
                delivery_no,
                moments_df.filter(col("as_of") == delivery_no).drop("as_of"),
            )
            self.changed_flags.write(
                delivery_no,
                flag_changes_df.filter(col("as_of") == delivery_no).drop("as_of"),
            )
            self._add_records(
                delivery_no,
                new_df.filter(col("delivery_no") == delivery_no).coalesce(n_writers),
            )
            log.info("Applied delivery %d", delivery_no)

    def _add_records(self, delivery_no: int, new_df: DataFrame) -> None:
        flagged_df = flag_anomalies_from_moments(
            new_df, self.usage.batch(delivery_no)
        ).withColumn("duplicate_flag", lit(False))
        self.records.write(
            delivery_no, flagged_df.select(*RECORD_ID, "ts_utc", *CLEAN_COLUMNS)
        )

    def _new_records(
        self, delivery_nos: Sequence[int], deliveries_df: DataFrame
    ) -> DataFrame:
        """Return the first record for each key not yet in the table, from the earliest delivery with that key."""
        existing_keys_df = self.records.read(
            before=delivery_nos[0], keys=deliveries_df
        ).select(*DUPLICATE_KEY)
        if len(delivery_nos) == 1:
            # Semi-join on a single delivery's keys first to avoid shuffling the stored side. Multiple
            # deliveries share that shuffle instead, so that no executor has to hold all of their keys.
            existing_keys_df = semi_join_null_safe(
                existing_keys_df, deliveries_df, DUPLICATE_KEY
            )
        # A struct key makes the join null-safe and lets it reuse the window's partitioning.
        join_key = struct(*DUPLICATE_KEY).alias("_key")
        deduplicated_df = first_per_key(
            deliveries_df.select("*", join_key).drop(*DUPLICATE_KEY),
            ["_key"],
            struct(*RECORD_ID),
        )
        return (
            deduplicated_df.join(existing_keys_df.select(join_key), "_key", "anti")
            .select("*", "_key.*")
            .drop("_key")
        )

    def _moments_after(
        self, first_delivery_no: int, deliveries_df: DataFrame
    ) -> DataFrame:
        """Return each affected group's ``earlier`` and updated ``moments`` per delivery (``as_of``) from ``first_delivery_no`` on."""
        if self.usage.has(first_delivery_no):
            # Resume an interrupted delivery from the moments that it already saved.
            saved_df = self.usage.batch(first_delivery_no).withColumn(
                "as_of", lit(first_delivery_no)
            )
            return saved_df.unionByName(
                self._moments_after(
                    first_delivery_no + 1,
                    deliveries_df.filter(col("delivery_no") > first_delivery_no),
                )
            )

        increments_df = deliveries_df.groupBy(
            *USAGE_GROUP, col("delivery_no").alias("as_of")
        ).agg(
            count("*").alias("n_rows"),
            aggregate_moments("usage_seconds").alias("moments"),
        )
        # Filter by account, since the deliveries' accounts are much cheaper to broadcast than their group keys.
        stored_df = self.usage.read(
            before=first_delivery_no,
            keys=materialize(deliveries_df.select("account_clean").distinct()),
        )
        # The stored moments have a null ``as_of``, so they sort first within their group.
        history_df = increments_df.unionByName(
            stored_df.select(*USAGE_GROUP, "moments"), allowMissingColumns=True
        )
        preceding_window = (
            Window.partitionBy(*USAGE_GROUP)
            .orderBy("as_of")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            history_df.withColumn(
                "earlier", collect_list("moments").over(preceding_window)
            )
            .dropna(subset="as_of")
            .withColumn("earlier", aggregate("earlier", _null_moments(), merged))
            .withColumn("moments", merged(col("earlier"), col("moments")))
        )

    @staticmethod
    def _flags_that_change(records_df: DataFrame, moments_df: DataFrame) -> DataFrame:
        """For each delivery (``as_of``), return the earlier records whose anomaly flag it changes, with the new flag."""
        usage_seconds = col("usage_seconds")
        old_moments = col("earlier")
        new_moments = col("moments")

        def compute_flag(moments: Column) -> Column:
            return is_anomalous(
                zscore(usage_seconds, moments["mean"], sample_stddev(moments))
            )

        def compute_bounds(n_stddevs: float) -> list[Column]:
            return [
                moments["mean"] + n_stddevs * sample_stddev(moments)
                for moments in (old_moments, new_moments)
            ]

        affected_groups_df = moments_df.filter(
            all_not_null(*USAGE_GROUP)
            & (has_anomaly(old_moments) | has_anomaly(new_moments))
        )
        # Usage within the normal range of all its group's baselines keeps its flag. Rescore only the rest against each.
        bounds_df = affected_groups_df.groupBy(*USAGE_GROUP).agg(
            F.max(greatest(*compute_bounds(-_CANDIDATE_ZSCORE_THRESHOLD))).alias("low"),
            F.min(least(*compute_bounds(_CANDIDATE_ZSCORE_THRESHOLD))).alias("high"),
        )
        usage_df = records_df.select(*RECORD_ID, *USAGE_GROUP, "usage_seconds")
        with_bounds_df = join_skew_aware(
            usage_df, materialize(bounds_df), USAGE_GROUP, "inner"
        )
        candidates_df = with_bounds_df.filter(
            (usage_seconds <= col("low")) | (usage_seconds >= col("high"))
        )
        with_moments_df = candidates_df.join(
            affected_groups_df, list(USAGE_GROUP)
        ).filter(col("delivery_no") < col("as_of"))
        changed_df = with_moments_df.filter(
            compute_flag(old_moments) != compute_flag(new_moments)
        )
        return changed_df.select(
            *RECORD_ID, compute_flag(new_moments).alias("anomaly_flag"), "as_of"
        )


class CurrentCharges(IncrementalTable):
    """The latest charge per account, timestamp and SKU, upserted from each delivery.

    ``n_versions`` counts the deliveries that contained the charge, and ``change_inr`` is the change in
    cost since the first version. Records with a null in any key column are written to a separate table.
    """

    columns = (*DUPLICATE_KEY, "usage_seconds", "cost_inr")

    def __init__(self, spark: SparkSession, path: str, cleaner: Cleaner):
        self.charges = BatchedTable(
            spark, f"{path}/charges", DUPLICATE_KEY, time="ts_utc"
        )
        self.set_aside = BatchedTable(spark, f"{path}/incomplete_keys")
        super().__init__(spark, cleaner, [self.set_aside, self.charges])

    def read(self) -> DataFrame:
        cost_change = (
            (col("cost_inr") - col("first_inr"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("change_inr")
        )
        return self.charges.read().select(
            "account_clean",
            "ts_utc",
            "sku_clean",
            *RECORD_ID,
            "usage_seconds",
            "cost_inr",
            "n_versions",
            cost_change,
        )

    def load_export(self, raw_df: DataFrame) -> None:
        if not self.deliveries():
            with work_scope(self.spark):
                self._apply(
                    INITIAL_DELIVERY_NO, materialize(self._as_first_delivery(raw_df))
                )

    def _apply_all(self, delivery_nos: Sequence[int], deliveries_df: DataFrame) -> None:
        for delivery_no in delivery_nos:
            self._apply(
                delivery_no, deliveries_df.filter(col("delivery_no") == delivery_no)
            )
            log.info("Applied delivery %d", delivery_no)

    def _apply(self, delivery_no: int, delivery_df: DataFrame) -> None:
        has_complete_key = all_not_null(*DUPLICATE_KEY)
        self.set_aside.write(delivery_no, delivery_df.filter(~has_complete_key))

        upserts_df = first_per_key(delivery_df.filter(has_complete_key))
        upserts_df = upserts_df.withColumns(
            {"n_versions": lit(1).cast("bigint"), "first_inr": col("cost_inr")}
        )
        if (
            stored_df := self.charges.read(before=delivery_no, keys=delivery_df)
        ) is not None:
            existing = col("known")
            history_df = stored_df.select(
                *DUPLICATE_KEY, struct("n_versions", "first_inr").alias("known")
            )
            history_columns = {
                "n_versions": coalesce(existing["n_versions"], lit(0)) + 1,
                "first_inr": when(existing.isNull(), col("cost_inr")).otherwise(
                    existing["first_inr"]
                ),
            }
            upserts_df = (
                upserts_df.join(history_df, list(DUPLICATE_KEY), "left")
                .withColumns(history_columns)
                .drop("known")
            )
        self.charges.write(delivery_no, upserts_df)


def _materialize_by(partition_column: str, df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table partitioned by ``partition_column``, to allow partition pruning."""
    scratch_path = create_scratch_folder(df.sparkSession, "deliveries")
    df.write.parquet(scratch_path, mode="append", partitionBy=partition_column)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def _null_moments() -> Column:
    """Return a null with the same type as the ``moments`` column."""
    return when(lit(False), col("moments"))
