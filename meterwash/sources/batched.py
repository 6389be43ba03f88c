"""Append-only Parquet tables written in numbered batches, with atomic and idempotent commits."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    greatest,
    isnull,
    least,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from meterwash.functions.timestamps import SECONDS_PER_DAY
from meterwash.operators.duplicates import first_per_key
from meterwash.operators.joins import can_broadcast, semi_join_null_safe, join_null_safe
from meterwash.sources.locations import glob, hadoop_path

_BATCH_COLUMN = "_batch"
_DAY_COLUMN = "_day"
_PART_COLUMN = "period"
_DAYS_PER_PARTITION = 32
# Epoch days are clamped to [0, _LAST_DAY] to bound their cardinality. Null timestamps map to _NO_DAY.
_LAST_DAY, _NO_DAY = 1 << 15, -1


@dataclass
class BatchedTable:
    """A table stored as one Parquet folder per batch. A batch is committed once its ``_SUCCESS`` marker exists.

    An interrupted job can safely retry a batch, and readers never see a partial write. With a ``key``,
    writes are upserts: only changed rows are written, regardless of table size, and they supersede
    earlier rows with the same key. Keyed tables also write a full snapshot every ``snapshot_every``
    batches to keep reads fast. Nothing is deleted automatically; batches older than a snapshot can be removed.

    With a ``time`` column, each batch is partitioned into 32-day periods and sorted by day within
    each partition, so reads of specific days benefit from partition pruning and Parquet page skipping.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    snapshot_every: int = 50
    time: str | None = None
    _schema: StructType | None = field(default=None, init=False, repr=False)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._complete("batch")

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self._is_complete(self._folder("batch", batch_id))

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed. For keyed tables, keys must be unique within the batch."""
        if self.has(batch_id):
            return
        self._save("batch", batch_id, df)
        if self.key and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self.snapshot(batch_id, self.read(before=batch_id + 1))

    def snapshot(self, batch_id: int, df: DataFrame) -> None:
        """Write a snapshot, unless it exists, that :meth:`read` uses instead of all batches up to ``batch_id``."""
        if not self._is_complete(self._folder("snapshot", batch_id)):
            self._save("snapshot", batch_id, df)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._as_written(self._load([self._folder("batch", batch_id)]))

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table, optionally as it was ``before`` a batch. Return None if nothing was committed by then.

        If ``keys`` (a materialized DataFrame) is given, filter to the keys and the ``time`` days that
        appear in it. If it has only some of the key columns, match on those.
        """
        folders = self._folders(before)
        if not folders:
            return None
        df = self._load(folders)
        if keys is not None and self.time:
            df = df.filter(self._on_days_of(keys))
        if keys is not None and self.key:
            df = semi_join_null_safe(
                df, keys, [name for name in self.key if name in keys.columns]
            )
        if self.key and len(folders) > 1:
            df = self._latest(df) if keys is not None else self._overlaid(folders)
        return self._as_written(df)

    def _overlaid(self, folders: list[str]) -> DataFrame:
        """Return the latest row per key, without shuffling the base data if the updated keys can be broadcast."""
        base_df = self._load(folders[:1])
        updates_df = self._load(folders[1:])
        updated_keys = updates_df.select(*self.key)
        if not can_broadcast(updated_keys):
            return self._latest(base_df.unionByName(updates_df))
        return join_null_safe(
            base_df, broadcast(updated_keys), self.key, "anti"
        ).unionByName(self._latest(updates_df))

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, desc(_BATCH_COLUMN))

    def _day(self) -> Column:
        day = least(
            greatest(floor(unix_seconds(self.time) / SECONDS_PER_DAY), lit(0)),
            lit(_LAST_DAY),
        )
        return when(isnull(self.time), _NO_DAY).otherwise(day).cast("int")

    def _on_days_of(self, df: DataFrame) -> Column:
        days = sorted(day for (day,) in df.select(self._day()).distinct().collect())
        return col(_PART_COLUMN).isin(
            {day // _DAYS_PER_PARTITION for day in days}
        ) & col(_DAY_COLUMN).isin(days)

    def _save(self, kind: str, batch_id: int, df: DataFrame) -> None:
        df = df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("bigint"))
        partition_cols = None
        if self.time:
            period = floor(self._day() / _DAYS_PER_PARTITION).cast("int")
            df = df.withColumns({_DAY_COLUMN: self._day(), _PART_COLUMN: period})
            partition_cols = [_PART_COLUMN]
            # Store the schema separately: an empty partitioned batch has no data files to infer it from.
            if not self._is_complete(self._layout):
                _write_parquet(df.limit(0), self._layout, None)
            df = df.sortWithinPartitions(_PART_COLUMN, _DAY_COLUMN)
        _write_parquet(df, self._folder(kind, batch_id), partition_cols)
        self._schema = df.schema

    def _load(self, folders: list[str]) -> DataFrame:
        self._schema = (
            self._schema
            or self.spark.read.parquet(self._layout if self.time else folders[0]).schema
        )
        return (
            self.spark.read.schema(self._schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*folders)
        )

    def _as_written(self, df: DataFrame) -> DataFrame:
        return (
            df.drop(_BATCH_COLUMN, _DAY_COLUMN, _PART_COLUMN)
            if self.time
            else df.drop(_BATCH_COLUMN)
        )

    def _folders(self, before: int | None) -> list[str]:
        snapshot_ids, batch_ids = (
            [
                batch_id
                for batch_id in self._complete(kind)
                if before is None or batch_id < before
            ]
            for kind in ("snapshot", "batch")
        )
        batch_folders = [
            self._folder("batch", batch_id)
            for batch_id in batch_ids
            if not snapshot_ids or batch_id > snapshot_ids[-1]
        ]
        return [
            self._folder("snapshot", batch_id) for batch_id in snapshot_ids[-1:]
        ] + batch_folders

    @property
    def _layout(self) -> str:
        return f"{self.path}/columns"

    def _folder(self, kind: str, batch_id: int | str) -> str:
        return f"{self.path}/{kind}_{batch_id}"

    def _is_complete(self, folder: str) -> bool:
        file_system, marker = hadoop_path(self.spark, f"{folder}/_SUCCESS")
        return file_system.exists(marker)

    def _complete(self, kind: str) -> list[int]:
        markers = glob(self.spark, f"{self._folder(kind, '*')}/_SUCCESS")
        return sorted(
            int(marker.getPath().getParent().getName().removeprefix(f"{kind}_"))
            for marker in markers
        )


def _write_parquet(
    df: DataFrame, folder: str, partition_cols: list[str] | None
) -> None:
    writer = df.write.options(partitionOverwriteMode="static")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder, "overwrite", partition_cols
    )
