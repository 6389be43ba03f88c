"""Word shingling, fast similarity sketches, and exact Jaccard comparison within a block of bounded size.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from meterwash.llm.workers import sizes_to_offsets

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
# Sketch values store the round number above this many hash bits, so a bin's minimum comes from its earliest round.
_HASH_BITS = 48
_EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts are linked if their Jaccard similarity is at least ``min_percent``.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` consecutive
    words; a shorter text is a single shingle. Two sets are a candidate pair when their sketches match in
    all ``band_rows`` values of any of the ``bands``. With the defaults, the false negative rate is about
    1 in 8 million at exactly 80% similarity, and 1 in 15 billion at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and the similarity from 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of :meth:`shingles`."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = _mix_bits(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of the set's sketch, or no keys for an empty set."""
        if not len(hashes):
            return np.empty(0, np.int64)
        sketch_size = self.bands * self.band_rows
        values = _mix_bits(
            fast_sketch(hashes, sketch_size)
            + np.arange(sketch_size, dtype=np.uint64) * _GOLDEN
        )
        return values.reshape(self.bands, self.band_rows).sum(axis=1).view(np.int64)

    def links(
        self, texts: Sequence[bytes], labels: np.ndarray, probes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield enough ``(probe, neighbor)`` index pairs to connect each probe text to all texts similar to it.

        Texts with the same label are already in the same connected component. Overlaps are computed on
        the full shingle sets, and the number of edges never exceeds the number of texts.
        """
        shingle_ids = defaultdict(count().__next__)
        block = _InvertedIndexBlock(
            [
                np.fromiter(map(shingle_ids.__getitem__, self.shingles(text)), np.int64)
                for text in texts
            ]
        )
        labels = labels.copy()
        for probe in np.flatnonzero(
            probes & (100 * block.n_shared >= self.min_percent * block.sizes)
        ):
            overlaps = block.overlaps(probe)
            is_similar = 100 * overlaps >= self.min_percent * (
                block.sizes + block.sizes[probe] - overlaps
            )
            neighbors = np.flatnonzero(is_similar & (labels != labels[probe]))
            merged_labels, first_indices = np.unique(
                labels[neighbors], return_index=True
            )
            labels[np.isin(labels, merged_labels)] = labels[probe]
            yield from ((probe, neighbor) for neighbor in neighbors[first_indices])


class _InvertedIndexBlock:
    """Inverted index over sets of small integers, for computing one set's overlap with all others in one pass.

    Each set is delta-encoded against the majority: its departures are the rare elements it contains and the
    majority elements it lacks. Two sets differ exactly where their deltas do, and near-duplicates have small deltas.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        set_ids, elements = np.repeat(np.arange(len(sets)), self.sizes), np.concatenate(
            sets
        )
        frequencies = np.bincount(elements)
        self.n_shared = np.bincount(
            set_ids[frequencies[elements] > 1], minlength=len(sets)
        )

        majority = np.flatnonzero(2 * frequencies > len(sets))
        is_majority = 2 * frequencies[elements] > len(sets)
        is_missing = np.ones((len(sets), len(majority)), bool)
        is_missing[
            set_ids[is_majority], np.searchsorted(majority, elements[is_majority])
        ] = False
        missing_set_ids, missing_indices = np.nonzero(is_missing)
        set_ids, elements = np.append(
            set_ids[~is_majority], missing_set_ids
        ), np.append(elements[~is_majority], majority[missing_indices])

        self._departures = elements[np.argsort(set_ids, kind="stable")]
        self._owners = set_ids[np.argsort(elements)]
        self._n_departures = np.bincount(set_ids, minlength=len(sets))
        self._n_owners = np.bincount(elements)
        self._first_departures, self._first_owners = sizes_to_offsets(
            self._n_departures
        ), sizes_to_offsets(self._n_owners)

    def overlaps(self, set_id: int) -> np.ndarray:
        """Return the intersection size of the given set with every set in the block."""
        deltas = self._departures[
            self._first_departures[set_id] : self._first_departures[set_id + 1]
        ]
        posting_lengths = self._n_owners[deltas]
        offsets = np.repeat(
            self._first_owners[deltas] - sizes_to_offsets(posting_lengths)[:-1],
            posting_lengths,
        )
        n_shared_deltas = np.bincount(
            self._owners[offsets + np.arange(len(offsets))], minlength=len(self.sizes)
        )
        n_differences = self._n_departures + len(deltas) - 2 * n_shared_deltas
        return (self.sizes + self.sizes[set_id] - n_differences) // 2


def fast_sketch(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sketch a non-empty set as ``size`` values. Each matches between two sets with their Jaccard similarity as probability.

    In each of the first ``size`` rounds, every element is hashed to a bin, and each bin keeps the minimum
    value from the earliest round that reached it. Round ``size + n`` assigns all elements to bin ``n``, so
    no bin stays empty. Iteration stops once all bins are filled, after about ``size * log(size)`` hashes or
    one per element. The fraction of matching values satisfies the Chernoff bounds of independent MinHashes.
    """
    sketch = np.full(size, _EMPTY_SLOT, np.uint64)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(hashes))
    for start_round in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start_round, min(start_round + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        round_hashes = _mix_bits(hashes + (rounds + 1) * _GOLDEN)
        bins = np.where(rounds < size, (round_hashes >> 32) * size >> 32, rounds - size)
        values = rounds << _HASH_BITS | (round_hashes * _GOLDEN) >> (64 - _HASH_BITS)
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() != _EMPTY_SLOT:
            break
    return sketch


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
