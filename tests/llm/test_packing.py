"""Test document splitting and sequence packing on synthetic documents and the sample data."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterwash.llm import queries
from meterwash.llm.packing import (
    assemble_sequences,
    pack_best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from meterwash.llm.tokens import Vocabulary
from meterwash.sources.scratch import materialize
from tests.llm.support import (
    Doc,
    documents,
    reference_token_ids,
    make_edge_case_docs,
    random_text,
)
from tests.support import assert_same_rows, collect_dicts


def reference_packing(docs: list[Doc], capacity: int) -> list[tuple]:
    pieces, (doc_ids, texts) = [], zip(*docs)
    for doc_id, token_ids in zip(
        doc_ids, reference_token_ids(Vocabulary.load(queries.BYTE_VOCABULARY), texts)
    ):
        token_ids = np.array([*token_ids, 0], "<u4")
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return pieces


def collect_contiguous_sequences(
    packed_pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert piece["offset"] + piece["length"] <= capacity
        sequences[piece["sequence_id"]].append(piece)
    return sequences


def test_best_two_fit_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone would need three bins: 5+4, 4+3+2 and 2.
    bins = [
        (sorted(pattern.elements()), n)
        for pattern, n in pack_best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    ]
    assert bins == [([2, 3, 5], 1), ([2, 4, 4], 1)]


def test_packs_entire_histogram_and_scales_to_large_counts():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        histogram = {
            rng.randint(1, capacity): rng.choice([1, 2, 3, 10**12])
            for _ in range(rng.randrange(12))
        }
        packed_counts = Counter()
        for pattern, n_bins in pack_best_two_fit(histogram, capacity):
            assert n_bins > 0 and sum(pattern.elements()) <= capacity
            packed_counts.update(
                {length: count * n_bins for length, count in pattern.items()}
            )
        assert packed_counts == Counter(histogram)
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        list(pack_best_two_fit({11: 1}, 10))


def test_edge_case_documents_round_trip_through_packing(spark, either_size):
    rng = random.Random(4)
    docs = (
        make_edge_case_docs(3000)
        + [(i, random_text(rng, i)) for i in range(60)]
        + [(99, " a" * 63)] * 40
    )
    pieces_df = split_into_pieces(
        documents(spark, docs),
        Vocabulary.load(queries.BYTE_VOCABULARY),
        capacity=64,
        end_id=0,
    )
    packed_df = materialize(pack_pieces(pieces_df, 64))
    packed_pieces = collect_dicts(packed_df)
    assert_same_rows(
        [tuple(piece.values())[:5] for piece in packed_pieces],
        reference_packing(docs, 64),
    )

    sequences = collect_contiguous_sequences(packed_pieces, 64)
    expected = {
        sequence_id: b"".join(piece["token_ids"] for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }
    assert {
        row["sequence_id"]: row["token_ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    } == expected


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(
        queries.build_sequence_pieces(documents(spark, [])), 2048
    ).isEmpty()


def test_packing_is_near_optimal_on_sample_data(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    docs = list(zip(table["doc_id"], table["text"]))
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_packing(docs, 2048)
    ]
    packed_pieces = collect_dicts(queries.packed_sequences(spark, medium_dir))
    assert_same_rows([tuple(piece.values())[:5] for piece in packed_pieces], expected)
    assert (
        len(collect_contiguous_sequences(packed_pieces, 2048))
        <= 1.01 * sum(piece["length"] for piece in packed_pieces) / 2048
    )
