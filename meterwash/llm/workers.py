"""Utilities for running this package's Python code on the executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import meterwash
from meterwash.sources.locations import hadoop_path
from meterwash.sources.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 4 << 20
_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it runs from an archive already distributed with ``--py-files``."""
    context = spark.sparkContext
    package_dir = Path(meterwash.__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    archive_uri = (
        f"{get_shared_folder(spark).rstrip('/')}/meterwash-code-{uuid.uuid4().hex}.zip"
    )
    file_system, path = hadoop_path(spark, archive_uri)
    stream = file_system.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    context.addPyFile(archive_uri)
    _contexts_with_package.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive their tasks and would hold it while the JVM runs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches into slices with a few megabytes of ``column`` each, to limit memory use on long values."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_ranges_by_size(sizes, _SLICE_BYTES):
            yield batch.slice(start, end - start)


def chunk_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` index ranges whose total size exceeds ``target_size`` by at most one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one input array per row."""
    offsets = pa.array(
        sizes_to_offsets(np.array([len(array) for array in arrays])), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
