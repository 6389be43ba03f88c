"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is computed on the histogram of lengths.
The histogram has at most ``capacity`` entries regardless of corpus size, and yields one global packing
with no wasted space at partition boundaries. Each piece is then assigned a position by its rank among
pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from meterwash.llm.frames import pack_row, unpack_row
from meterwash.llm.tokens import Vocabulary, to_binary_array
from meterwash.llm.workers import Batches, map_batches, sizes_to_offsets, slice_batches
from meterwash.operators.joins import broadcast_if_small
from meterwash.operators.ordering import with_rank
from meterwash.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split only those longer than ``capacity``.

    The remainder comes first, followed by full-length pieces. Returns ``doc_id``, ``piece`` (0-based), ``start``
    (token offset in the document), ``length`` and ``token_ids`` (little-endian 32-bit integers).

    A null or empty text yields one piece containing only ``end_id``. Every row is processed, including
    duplicates and rows with a null id. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def split_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            token_ids, offsets = vocabulary.encoder().encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - sizes_to_offsets(n_pieces)[doc_index]
            )
            end = doc_lengths[doc_index] - capacity * (
                n_pieces[doc_index] - 1 - piece_index
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "token_ids": to_binary_array(
                        token_ids, sizes_to_offsets(end - start)
                    ),
                }
            )

    return map_batches(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string")),
        split_batches,
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of :func:`split_into_pieces` a 0-based ``sequence_id`` and an ``offset`` in it, without gaps.

    Only ``doc_id``, ``piece`` and ``length`` are sorted. Other columns, such as the token ids, are materialized and
    shuffled once. Pieces of equal length are assigned in document order. Duplicate rows each get
    their own position.
    """
    sort_columns = ["doc_id", "piece", "serial"]
    staged_df = materialize(
        pack_row(
            pieces,
            "length",
            "doc_id",
            "piece",
            monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(staged_df.groupBy("length").count().limit(capacity + 1).collect())
    slots = np.array(list(_generate_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = materialize(
        pieces.sparkSession.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))
    )

    index_in_slot = col("rank") - col("first_rank")
    ranked_df = with_rank(staged_df.drop("row"), "rank", sort_columns, ["length"]).join(
        broadcast_if_small(slots), "length"
    )
    assignments = ranked_df.filter(
        (index_in_slot >= 0) & (index_in_slot < col("n_pieces"))
    ).select(
        "serial",
        (
            col("first_sequence")
            + call_function("div", index_in_slot, col("per_sequence"))
        ).alias("sequence_id"),
        (
            col("first_offset") + index_in_slot % col("per_sequence") * col("length")
        ).alias("offset"),
    )
    assigned_pieces = staged_df.select("serial", "row").join(assignments, "serial")
    return unpack_row(
        assigned_pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack lengths into bins, yielding each packing pattern (a count per length) and the number of bins that use it.

    Each bin is filled greedily with the longest pieces that fit. Its shortest piece is then replaced
    by two unpacked pieces if they fill the freed space more tightly.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern, unpacked, free_space = Counter(), remaining.copy(), capacity
        while len(fitting_lengths := np.flatnonzero(unpacked[: free_space + 1])):
            length = int(fitting_lengths[-1])
            pattern[length] = min(int(unpacked[length]), free_space // length)
            unpacked[length] -= pattern[length]
            free_space -= length * pattern[length]
        shortest = min(pattern)
        if (
            free_space
            and sum(pair := _find_best_fit_pair(unpacked, free_space + shortest))
            > shortest
        ):
            pattern = pattern - Counter([shortest]) + Counter(pair)
        n_bins = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
        yield pattern, n_bins


def _find_best_fit_pair(unpacked: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``, or an empty tuple if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later bins.
    """
    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = lengths[lengths <= free_space // 2]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    feasible = np.flatnonzero((longer > shorter) | (unpacked[shorter] > 1))[::-1]
    if not len(feasible):
        return ()
    best_index = feasible[np.argmax((shorter + longer)[feasible])]
    return int(shorter[best_index]), int(longer[best_index])


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range of the pieces assigned to each length in each packing pattern; see ``_SLOT_COLUMNS``."""
    n_assigned, first_sequence = Counter(), 0
    for pattern, n_bins in pack_best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, n_assigned[
                length
            ] + 1, n_bins * count, count, first_sequence, offset
            n_assigned[length] += n_bins * count
            offset += length * count
        first_sequence += n_bins
