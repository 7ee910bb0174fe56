"""Word shingle sets, circulant MinHash signatures and exact Jaccard threshold checks."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from formbook.llm.ragged import sizes_to_offsets, concat_ranges
from formbook.llm.words import HASH_BASE, SpanHasher, Words

_POSITION_BITS = 20
_MAX_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their Jaccard similarity is at least ``threshold``.

    The signature uses enough bands of ``band_rows`` rows that a pair exactly at the threshold has
    a false negative probability of at most ``miss_rate``. This drops sharply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")

    @property
    def bands(self) -> int:
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so floating-point error cannot reject a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def reached(self, intersection_size, union_size):
        """Return whether the similarity meets the threshold. Accepts scalars, arrays or columns."""
        return (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit fingerprints of each text's distinct ``size``-word shingles.

    Only ASCII letters are lowercased. A text shorter than ``size`` words yields one shingle, and a
    text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = SpanHasher(words.hashes())(starts, np.repeat(lengths, counts))
    offsets = sizes_to_offsets(counts).tolist()
    return [
        _dedupe_sorted(shingles[start:end]) for start, end in zip(offsets, offsets[1:])
    ]


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which needs only two permutations for any signature length.

    Shingles are hashed to positions, which the first permutation shuffles. Coordinate ``k`` is the
    minimum over those positions of the second permutation, circularly shifted by ``k``. All shifts
    for one position therefore form a contiguous slice of that permutation.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self.coordinates = similarity.bands * similarity.band_rows

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The two permutations, regenerated from the seed in each task.

        Uses ``RandomState`` because its stream is stable across NumPy versions.
        """
        rng = np.random.RandomState(self._similarity.seed)
        first, second = (
            rng.permutation(1 << _POSITION_BITS).astype(np.int32) for _ in range(2)
        )
        return first, second

    @cached_property
    def _shifts(self) -> np.ndarray:
        _, second = self.permutations
        wrapped = np.append(second, second[: self.coordinates - 1])
        return sliding_window_view(wrapped, self.coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.permutations[0][
            shingles.view(np.uint64) >> np.uint64(64 - _POSITION_BITS)
        ]
        min_hashes = np.full(self.coordinates, 1 << _POSITION_BITS, np.int32)
        for start in range(0, len(positions), _MAX_SHINGLES_PER_BATCH):
            values = self._shifts[positions[start : start + _MAX_SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Hash each band's index and coordinates into a 64-bit LSH bucket key, one row per set."""
        bands = self._similarity.bands
        band_rows = self._similarity.band_rows
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = np.arange(1, bands + 1, dtype=np.uint64)
        for coordinate in signatures.reshape(len(sets), bands, band_rows).transpose(
            2, 0, 1
        ):
            keys = keys * np.uint64(HASH_BASE) + coordinate
        return keys.view(np.int64)
