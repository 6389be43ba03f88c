"""Shared support for streaming jobs: checkpointing, on-disk state and keep-first deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterwash.schema import ROW_ORDER
from meterwash.session import defaults_for, task_count

# State grows with every distinct key, so use RocksDB to keep it on disk instead of on the executor heap.
_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one ``output`` folder.

    When restarted with the same folder and source, a job resumes from its checkpoint without losing
    or duplicating rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer for a streaming DataFrame, without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table. Requires at least one processed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Run a micro-batch every ``trigger_interval``, or if unset, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
        )
        settings = {
            "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
        }
        with defaults_for(self.spark, settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()


def deduplicate_keep_first(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each key's first record once, in the micro-batch where it arrives. Null-safe; requires update mode.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates to one task.
    An aggregation keeps the smallest ``row_order`` and combines duplicates before the shuffle. It emits a
    key whenever a batch updates it, so the output is filtered to keys not seen in any earlier batch.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *key_cols
    )
    grouped = grouped.agg(
        *(
            min_by(name, ROW_ORDER).alias(name)
            for name in stream_df.columns
            if name not in key_cols
        ),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
    )
    return grouped.filter("_is_new").select(*stream_df.columns)
