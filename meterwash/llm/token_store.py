"""Store a corpus as a single stream of bit-packed token ids, sharded for parallel reads and writes.

A store is a directory containing ``shards`` (see :mod:`meterwash.llm.token_shard`) and a Parquet
``manifest`` with each shard's offset in the stream. Only shards listed in the manifest are read,
so orphan files from failed or duplicate task attempts are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from meterwash.llm import files
from meterwash.llm.frames import row_hash
from meterwash.llm.token_shard import ShardReader, ShardWriter
from meterwash.llm.tokens import Vocabulary, to_binary_array
from meterwash.llm.workers import (
    Batches,
    map_batches,
    slice_batches,
    chunk_ranges_by_size,
)
from meterwash.operators.ordering import with_running_total
from meterwash.session import task_count
from meterwash.sources.locations import glob
from meterwash.sources.scratch import materialize

_SHARD_SCHEMA = "shard string, n_ids bigint, min_doc_id bigint, max_doc_id bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Token store rooted at ``folder``, which must be accessible from all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        shard_ids: int = 1 << 27,
        block_ids: int = 1 << 15,
    ) -> None:
        """Tokenize each text, append ``end_id``, and write the documents in ascending ``doc_id`` order.

        A shard rolls over soon after reaching ``shard_ids`` tokens; documents never span shards. A null or
        empty text produces only ``end_id``. No rows are dropped: null ids sort last, and duplicate ids are
        ordered by a hash of their text. Raises ``FileExistsError`` if the folder already contains a store.
        """
        if glob(self.spark, f"{self.folder}/manifest"):
            raise FileExistsError(f"{self.folder} already holds a store")
        shards_dir = files.ensure_directory(self.spark, f"{self.folder}/shards")
        width = max(vocabulary.encoder().largest_id, end_id, 1).bit_length()

        def write_shard(name: str, batches: Batches) -> pa.RecordBatch:
            doc_id_bounds = []
            with files.create(f"{shards_dir}/{name}") as stream:
                writer = ShardWriter(stream, width, block_ids)
                for batch in batches:
                    writer.add(
                        batch["doc_id"],
                        *vocabulary.encoder().encode(batch["text"], end_id),
                    )
                    doc_id_bounds.extend(pc.min_max(batch["doc_id"]).as_py().values())
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
            min_doc_id, max_doc_id = pc.min_max(
                pa.array(doc_id_bounds, pa.int64())
            ).values()
            return pa.record_batch(
                {
                    "shard": [name],
                    "n_ids": [writer.n_ids],
                    "min_doc_id": [min_doc_id],
                    "max_doc_id": [max_doc_id],
                }
            )

        def write_shards(batches: Batches) -> Batches:
            batches = slice_batches(batches, "text")
            for shard_idx, first_batch in enumerate(batches):
                yield write_shard(
                    f"{files.attempt_file_name(shard_idx)}.tokens",
                    chain([first_batch], batches),
                )

        df = docs_df.select(col("doc_id").cast("bigint"), col("text").cast("string"))
        # The input partition id spreads identical rows across partitions and is stable across task retries.
        df = df.select("*", row_hash(), spark_partition_id().alias("origin"))
        sort_keys = [asc_nulls_last("doc_id"), "row_hash", "origin"]
        sorted_df = (
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )
        shards_df = materialize(map_batches(sorted_df, write_shards, _SHARD_SCHEMA))
        manifest_df = with_running_total(shards_df, "end", col("n_ids"), ["shard"])
        manifest_df = manifest_df.select(
            *shards_df.columns, (col("end") - col("n_ids")).alias("start")
        )
        manifest_df.write.parquet(f"{self.folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return one row per ``shard`` with its ``n_ids``, document id range and ``start`` offset in the stream."""
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
            f"{self.folder}/manifest"
        )

    def read(self, doc_ids: range | None = None) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``token_ids`` (little-endian uint32).

        If a contiguous ``doc_ids`` range is given, only the blocks containing those documents are fetched.
        """
        shards_dir = files.qualify_path(self.spark, f"{self.folder}/shards")
        manifest_df = self.manifest()
        if doc_ids is not None:
            manifest_df = manifest_df.filter(
                (col("max_doc_id") >= doc_ids.start)
                & (col("min_doc_id") < doc_ids.stop)
            )

        def read_shards(batches: Batches) -> Batches:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with files.open_random_access(f"{shards_dir}/{entry['shard']}") as file:
                    yield from _documents(ShardReader(file), entry["start"], doc_ids)

        return map_batches(
            manifest_df.repartition(task_count(self.spark)),
            read_shards,
            _DOCUMENT_SCHEMA,
        )


def _documents(
    reader: ShardReader, shard_start: int, doc_ids: range | None
) -> Iterator[pa.RecordBatch]:
    low, high = 0, len(reader.doc_ids)
    if doc_ids is not None:
        low, high = np.searchsorted(
            reader.doc_ids.drop_null(), [doc_ids.start, doc_ids.stop]
        )
    for start, end in chunk_ranges_by_size(
        np.diff(reader.offsets)[low:high], _IDS_PER_READ
    ):
        offsets = reader.offsets[low + start : low + end + 1]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[low + start : low + end],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(
                    reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
