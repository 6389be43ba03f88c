"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping

from meterwash.llm.tokens import Vocabulary
from meterwash.llm.workers import Batches, map_batches, slice_batches
from meterwash.sources.batched import BatchedTable
from meterwash.sources.scratch import materialize, work_scope

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_COUNT_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
_COUNT_COLUMNS = ("doc_id", *GROUP_COLUMNS, "n_tokens", "n_bytes")


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes`` per row and vocabulary.

    ``tokenizer`` is the vocabulary's version. Special tokens are not counted. A null or empty text
    has zero tokens and zero bytes.
    """
    vocabularies_by_version = {
        vocabulary.version: vocabulary for vocabulary in vocabularies
    }

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            for version, vocabulary in vocabularies_by_version.items():
                _, offsets = vocabulary.encoder().encode(batch["text"])
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in ("doc_id", "source", "lang")},
                        "tokenizer": pa.repeat(version, len(batch)),
                        "n_tokens": np.diff(offsets),
                        "n_bytes": pc.binary_length(batch["text"])
                        .fill_null(0)
                        .cast(pa.int64()),
                    }
                )

    string_columns = (col(name).cast("string") for name in ("source", "lang", "text"))
    return map_batches(
        docs.select(col("doc_id").cast("bigint"), *string_columns),
        count_partition_tokens,
        _COUNT_SCHEMA,
    )


class TokenLedger:
    """A journal of signed token counts and the totals after each batch, stored in ``folder``. Single writer only.

    An insert adds a count with weight +1, a delete retracts the recorded count with weight -1, and an update
    does both. New totals are the previous totals plus the batch's weighted sums, so no text is recounted.

    Every ``compact_every`` batches, the live counts are compacted into a snapshot sorted by ID. Later
    batches look up IDs in the snapshot, so their cost does not grow with the length of the history.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 50):
        if compact_every < 1:
            raise ValueError("The journal can be compacted after every batch at most")
        self.spark = spark
        self.compact_every = compact_every
        self._journal, self._totals = (
            BatchedTable(spark, f"{folder}/{name}") for name in ("journal", "totals")
        )

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch exactly once and return whether it was new. New batches must have increasing IDs.

        Each ``doc_id`` in ``deleted`` is removed for all tokenizers; unknown IDs are ignored. Then
        ``counts``, from :func:`count_tokens`, are upserted by ``doc_id`` and ``tokenizer``.

        Rows in a batch that share an ID are all counted, and are later updated or deleted together. Rows with
        a null ID are counted but can never be changed. A null source or language forms its own group. Commits
        are idempotent: retrying after a failure at any point gives the same totals as an uninterrupted run.
        """
        committed_ids = self._journal.batches()
        if batch_id not in committed_ids:
            if batch_id < max(committed_ids, default=0):
                raise ValueError(
                    f"Batch {batch_id} is new, but its number is lower than {max(committed_ids, default=0)}"
                )
            with work_scope(self.spark):
                self._journal.write(batch_id, self._changes(counts, deleted))
        self._roll_forward()
        self._compact_if_due()
        return batch_id not in committed_ids

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per non-empty group, as of the latest batch or ``as_of``."""
        batch_ids = [
            batch_id
            for batch_id in self._totals.batches()
            if as_of is None or batch_id <= as_of
        ]
        return (
            self._totals.batch(batch_ids[-1])
            if batch_ids
            else _compute_measure_deltas(self._no_changes())
        )

    def rollup(self) -> DataFrame:
        """Return :meth:`totals` plus per-tokenizer subtotals, flagged by ``all_sources`` and ``all_langs``."""
        grouping_sets = [
            GROUP_COLUMNS,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        subtotal_flags = (
            (grouping(name) == 1).alias(f"all_{name}s") for name in ("source", "lang")
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_COLUMNS)
            .agg(
                *subtotal_flags, *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
            )
        )

    def _changes(
        self, counts: DataFrame | None, deleted: DataFrame | None
    ) -> DataFrame:
        """Return the net ``weight`` of each count that the batch inserts or retracts."""
        changes = [self._no_changes()]
        if deleted is not None:
            deleted = materialize(
                deleted.select(col("doc_id").cast("bigint")).distinct()
            )
            changes.append(self._withdrawn(deleted))
        if counts is not None:
            counts = materialize(
                counts.groupBy(*_COUNT_COLUMNS).agg(count("*").alias("weight"))
            )
            upsert_keys = counts.select("doc_id", "tokenizer")
            if deleted is not None:
                upsert_keys = materialize(upsert_keys.join(deleted, "doc_id", "anti"))
            changes += [counts, self._withdrawn(upsert_keys)]
        return _consolidate_changes(reduce(DataFrame.unionByName, changes))

    def _withdrawn(self, keys: DataFrame) -> DataFrame:
        """Return the negated journal entries for the materialized ``keys``, skipping files outside their ID range."""
        journal = self._journal.read()
        if journal is None:
            return self._no_changes()
        min_id, max_id = keys.agg(F.min("doc_id"), F.max("doc_id")).first()
        entries = journal.filter(col("doc_id").between(min_id, max_id)).join(
            keys, keys.columns, "semi"
        )
        return entries.withColumn("weight", -col("weight"))

    def _roll_forward(self) -> None:
        """Write totals for any committed batches that are missing them."""
        for batch_id in sorted({*self._journal.batches()} - {*self._totals.batches()}):
            combined_df = self.totals(as_of=batch_id).unionByName(
                _compute_measure_deltas(self._journal.batch(batch_id))
            )
            totals = combined_df.groupBy(*GROUP_COLUMNS).agg(
                *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
            )
            self._totals.write(batch_id, totals.filter("n_docs != 0"))

    def _compact_if_due(self) -> None:
        batch_ids = self._journal.batches()
        if len(batch_ids) % self.compact_every == 0:
            self._journal.snapshot(
                batch_ids[-1],
                _consolidate_changes(self._journal.read()).orderBy(*_COUNT_COLUMNS),
            )

    def _no_changes(self) -> DataFrame:
        return self.spark.createDataFrame([], f"{_COUNT_SCHEMA}, weight bigint").limit(
            0
        )


def _consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the weights of identical count records and drop those that net to zero."""
    return (
        changes.groupBy(*_COUNT_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )


def _compute_measure_deltas(changes: DataFrame) -> DataFrame:
    """Return each signed count's contribution to its group's measures."""
    weight = col("weight")
    weighted_measures = (
        (weight * col(name)).alias(name) for name in ("n_tokens", "n_bytes")
    )
    return changes.select(*GROUP_COLUMNS, weight.alias("n_docs"), *weighted_measures)
