"""Fast, cached batch tokenization with output identical to the ``tokenizers`` library.

A BPE tokenizer pre-tokenizes text into words and encodes each word independently. Text can therefore
be split into fragments at guaranteed word boundaries, and a worker only needs to encode each distinct
fragment once. All per-occurrence work runs in vectorized NumPy or Arrow kernels.
"""

import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterwash.llm.workers import sizes_to_offsets, chunk_ranges_by_size

# Token ids are stored in Spark binary columns as packed arrays of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 40 << 20
_BYTES_PER_CALL = 1 << 11

# Tokenizer pipeline steps that never merge text across the boundaries from `_mark_fragment_starts`.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Pre-tokenizers that always split at those boundaries.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a ``tokenizers`` JSON file. Serialized with each task, so executors do not need the file."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                f"Give the folder that holds {file_name}, or set TOKENIZER_DIR"
            )
        path = Path(folder, file_name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, so editing the file changes the version."""
        return f"{self.name}@{sha256(self.definition.encode()).hexdigest()[:12]}"

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose fragment cache is reused across tasks."""
        return _get_cached_encoder(self.definition)


class Encoder:
    """Batch text encoder that caches up to ``cache_bytes`` of fragments and their token ids.

    Falls back to encoding whole texts if the tokenizer is not known to split at fragment boundaries.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_fragment = _supports_fragment_splitting(json.loads(definition))
        self._memo_bytes = cache_bytes
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._fragments = pa.array([], pa.utf8())
        self._ids = self._encode_each(self._fragments)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text. Nulls are treated as empty.

        No special tokens are added, except ``end_id`` after each text if given.
        """
        # Arrow's memory pool would otherwise retain the buffers freed as the cache grows.
        pa.default_memory_pool().release_unused()
        texts = texts.cast(pa.utf8()).fill_null("")
        if self._by_fragment:
            fragments, fragment_offsets = _fragments(texts)
            dict_array = pc.dictionary_encode(fragments)
            encoded = self._recall(dict_array.dictionary).take(dict_array.indices)
            offsets = encoded.offsets.to_numpy()[fragment_offsets]
        else:
            encoded = self._encode_each(texts)
            offsets = encoded.offsets.to_numpy()
        ids = encoded.values.to_numpy().astype(TOKEN_ID_DTYPE)
        offsets = offsets.astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct fragments in the cache, encoding and caching any misses."""
        input_positions = (
            pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(input_positions >= 0)
        slots = np.full(len(fragments), -1)
        slots[input_positions[hit_slots]] = hit_slots
        miss_positions = np.flatnonzero(slots < 0)
        slots[miss_positions] = len(self._fragments) + np.arange(len(miss_positions))

        new_fragments = fragments.take(miss_positions)
        ids = pa.concat_arrays([self._ids, self._encode_each(new_fragments)])
        all_fragments = pa.concat_arrays([self._fragments, new_fragments])
        # Frequent fragments tend to appear early, so evict the newer half when the cache is full.
        n_retained = (
            len(all_fragments) // 2
            if all_fragments.nbytes + ids.nbytes > self._memo_bytes
            else len(all_fragments)
        )
        self._fragments, self._ids = all_fragments[:n_retained], ids[:n_retained]
        return ids.take(slots)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        min_dtype = np.min_scalar_type(self.largest_id)
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids = [np.empty(0, min_dtype)]
        lengths = []
        for start, end in chunk_ranges_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                strings[start:end], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), min_dtype))
            lengths.extend(map(len, id_lists))
        return pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(np.array(lengths)), pa.int32()),
            np.concatenate(ids),
        )


def to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` into an Arrow binary array, with each slice stored as ``TOKEN_ID_DTYPE``."""
    byte_offsets = pa.array(offsets * TOKEN_ID_DTYPE.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@lru_cache(maxsize=2)
def _get_cached_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _supports_fragment_splitting(definition: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens_supported = all(
        re.fullmatch(r"[^\s.,]+", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", [])
    )
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS) for step in normalizers + pre_tokenizers[1:]
        )
        and added_tokens_supported
        and not definition["model"].get("dropout")
    )


def _fragments(texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy fragments. Return the fragments and each text's offset into them."""
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, texts.offset * 4
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]
    is_start = np.append(_mark_fragment_starts(data), True)
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.utf8(), len(starts) - 1, buffers), np.searchsorted(
        starts, text_offsets
    )


def _mark_fragment_starts(data: np.ndarray) -> np.ndarray:
    """Mark each space or newline after a visible character, and each period or comma after an ASCII letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    after_visible = _in_range(prev1, 0x21, 0x7E) | _in_range(prev2, 0xC3, 0xDF)
    after_visible |= (prev3 == 0xE0) | _in_range(prev3, 0xE4, 0xEE)
    after_letter = _in_range(prev1 | 0x20, ord("a"), ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    return is_space & after_visible | is_punct & after_letter


def _in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)
