"""Round-trip tests for bit-packed token files, using synthetic documents and one deliberately corrupted file."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterwash.llm import queries
from meterwash.llm.token_shard import ShardReader, ShardWriter, pack, unpack
from meterwash.llm.token_store import TokenStore
from meterwash.llm.tokens import Vocabulary
from meterwash.session import defaults_for
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_docs,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples


def expected_token_bytes(texts: list[str | None]) -> list[bytes]:
    vocabulary = Vocabulary.load(queries.WORD_VOCABULARY)
    return [
        np.array([*ids, 1], "<u4").tobytes()
        for ids in reference_token_ids(vocabulary, texts)
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_pack_produces_little_endian_bitstream(width):
    rng = random.Random(width)
    for count in (0, 1, 7, 8, 9, 100):
        ids = [rng.choice([2**width - 1, rng.getrandbits(width)]) for _ in range(count)]
        packed = pack(np.array(ids, np.uint32), width)
        assert packed == sum(id_ << i * width for i, id_ in enumerate(ids)).to_bytes(
            -(-count * width // 8), "little"
        )
        assert unpack(packed, width, count).tolist() == ids
    with pytest.raises(ValueError, match="cannot be stored"):
        pack(np.array([2**width]), width)


def test_range_read_only_requires_overlapping_blocks():
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, width=7, block_ids=10)
    writer.add(pa.array([4, 9]), np.arange(25), np.array([0, 3, 25]))
    writer.add(pa.array([None], pa.int64()), np.arange(25, 43), np.array([0, 18]))
    writer.finish()
    content = stream.getvalue().to_pybytes()

    corrupted = ShardReader(pa.BufferReader(b"\xff" + content[1:]))
    assert (corrupted.doc_ids.to_pylist(), corrupted.offsets.tolist()) == (
        [4, 9, None],
        [0, 3, 25, 43],
    )
    for start in range(10, 44):
        assert all(
            corrupted.read(start, end).tolist() == list(range(start, end))
            for end in range(start, 44)
        )
    with pytest.raises(ValueError, match="Block 0"):
        corrupted.read(9, 11)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_documents_form_contiguous_stream_across_shards(
    spark, tmp_path, as_if_large
):
    rng = random.Random(5)
    docs = make_edge_case_docs() + [(3 * i, random_text(rng, i)) for i in range(80)]
    store = TokenStore(spark, str(tmp_path / "my store"))
    vocabulary = Vocabulary.load(queries.WORD_VOCABULARY)
    with defaults_for(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        store.write(
            documents(spark, docs), vocabulary, end_id=1, shard_ids=500, block_ids=64
        )
    (tmp_path / "my store" / "shards" / "left-by-a-lost-task.tokens").write_bytes(
        b"made-up remains"
    )
    assert store.manifest().count() > 8

    rows = sorted(collect_tuples(store.read()), key=lambda row: row[1])
    doc_ids, texts = zip(*docs)
    assert_same_rows(
        [(row[0], row[3]) for row in rows], zip(doc_ids, expected_token_bytes(texts))
    )
    assert [row[0] for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row[1] for row in rows] == [0, *accumulate(row[2] for row in rows[:-1])]
    assert_same_rows(
        collect_tuples(store.read(range(10, 100))),
        [row for row in rows if row[0] in range(10, 100)],
    )
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), vocabulary, end_id=1)


def test_empty_store_returns_no_rows(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, []), Vocabulary.load(queries.WORD_VOCABULARY), end_id=1
    )
    assert collect_tuples(store.read()) == []


def test_token_files_match_reference_on_sample_data(spark, small_dir):
    table = (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    encoded = expected_token_bytes(table["text"])
    token_counts = [len(ids) // 4 for ids in encoded]
    expected = zip(
        table["doc_id"],
        [0, *accumulate(token_counts)],
        token_counts,
        map(zlib.crc32, encoded),
    )
    assert_same_rows(collect_tuples(queries.token_files(spark, small_dir)), expected)
