"""Shard file format for token ids, bit-packed at the minimum width that fits the vocabulary.

All numbers are little-endian. A file consists of:

1. blocks of ``block_ids`` bit-packed ids, least significant bit first (the last block may be shorter);
2. a block index with the byte offset, size and CRC-32 of each block;
3. a document index with each document's id and end offset in tokens;
4. a fixed-size trailer with the number of entries in each index.

This layout supports random access: reading a token range fetches only the blocks that overlap it.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from meterwash.llm.tokens import TOKEN_ID_DTYPE

_MAGIC = b"MWTOKEN1"
# Bits per id, ids per block, block count, document count, magic bytes.
_TRAILER = struct.Struct("<IIQQ8s")
_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("n_bytes", "<u4"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("lacks_id", "?")])

# A group of eight ids is byte-aligned at any width, so the n-th id of every group has the same bit shift.
_LANES = 8


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids using ``width`` bits each (1 to 32)."""
    if not 1 <= width <= 32 or int(ids.max(initial=0)) >> width:
        raise ValueError(f"The ids cannot be stored in {width} bits")
    groups = np.pad(ids, (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    rows = np.zeros((len(groups), width + 8), np.uint8)
    for lane in range(_LANES):
        window, shift = _lane_view(rows, lane * width)
        window |= groups[:, lane].astype(np.uint64) << shift
    return rows[:, :width].tobytes()[: -(-len(ids) * width // 8)]


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Decode ``count`` ids from the output of :func:`pack`."""
    n_groups = -(-count // _LANES)
    rows = np.zeros((n_groups, width + 8), np.uint8)
    rows[:, :width] = np.frombuffer(
        packed.ljust(n_groups * width, b"\0"), np.uint8
    ).reshape(-1, width)
    groups = np.empty((n_groups, _LANES), TOKEN_ID_DTYPE)
    for lane in range(_LANES):
        window, shift = _lane_view(rows, lane * width)
        groups[:, lane] = (window >> shift) & np.uint64((1 << width) - 1)
    return groups.ravel()[:count]


def _lane_view(rows: np.ndarray, bit_offset: int) -> tuple[np.ndarray, np.uint64]:
    """Return a uint64 view of each row starting at the byte containing ``bit_offset``, and the shift to that bit."""
    byte_offset, shift = divmod(bit_offset, 8)
    return rows[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], np.uint64(shift)


class ShardWriter:
    """Streaming shard writer that buffers less than one block of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, width: int, block_ids: int):
        self.n_ids = 0
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._blocks = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, where ``offsets`` gives the document boundaries in ``token_ids``."""
        columns = [doc_ids.fill_null(0), self.n_ids + offsets[1:], doc_ids.is_null()]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        self.n_ids += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the indexes and the trailer."""
        if len(self._waiting):
            self._write_block()
        documents = np.concatenate(self._documents)
        self._stream.write(
            np.array(self._blocks, _BLOCK_DTYPE).tobytes() + documents.tobytes()
        )
        self._stream.write(
            _TRAILER.pack(
                self._width, self._block_ids, len(self._blocks), len(documents), _MAGIC
            )
        )

    def _write_block(self) -> None:
        packed = pack(self._waiting[: self._block_ids], self._width)
        self._blocks.append((self._stream.tell(), len(packed), zlib.crc32(packed)))
        self._stream.write(packed)
        self._waiting = self._waiting[self._block_ids :]


class ShardReader:
    """Random-access shard reader. Document ``doc_ids[n]`` spans tokens ``offsets[n]`` to ``offsets[n + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        trailer = (
            file.read_at(_TRAILER.size, trailer_offset) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        self.width, self._block_ids, n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        index_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index_data = file.read_at(index_size, trailer_offset - index_size)
        self._blocks = np.frombuffer(index_data, _BLOCK_DTYPE, n_blocks)
        documents = np.frombuffer(
            index_data, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
        )
        self.offsets = np.append(0, documents["end"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``. Raises ``ValueError`` if a block is corrupt."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {end}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(block_idx)
            for block_idx in range(first_block, -(-end // self._block_ids))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            offset : offset + end - start
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        offset, n_bytes, crc32 = self._blocks[block_idx].tolist()
        packed = self._file.read_at(n_bytes, offset)
        if zlib.crc32(packed) != crc32:
            raise ValueError(f"Block {block_idx} of the token file is damaged")
        return unpack(
            packed,
            self.width,
            min(self._block_ids, int(self.offsets[-1]) - block_idx * self._block_ids),
        )
