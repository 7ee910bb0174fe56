"""Tokenize batches of text into word arrays and fingerprint word windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.llm.ragged import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

# Words are delimited by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def normalize_whitespace(text: Column | str) -> Column:
    """Trim and collapse whitespace to single spaces, without allocating a string per word."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", " "))


def count_words(normalized: Column) -> Column:
    """Count the words in text already processed by ``normalize_whitespace``."""
    num_spaces = F.octet_length(normalized) - F.octet_length(
        F.replace(normalized, F.lit(" "))
    )
    return (num_spaces + (normalized != "").cast("int")).cast("long")


def join_strings(strings: pa.Array) -> str:
    """Concatenate the array into a single space-separated string."""
    return pc.binary_join(list_array(np.array([0, len(strings)]), strings), " ")[
        0
    ].as_py()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``n`` consists of the words ``distinct[codes[offsets[n]:offsets[n + 1]]]``. Values that
    depend only on the word are computed once per entry in ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize the texts on ASCII whitespace, treating nulls as empty."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_nonempty).dictionary_encode()
        offsets = sizes_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.codes
        ]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and flat start offset of every ``size``-word window in a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return parent_indices(counts), concat_ranges(self.offsets[:-1], counts)

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the space-joined spans of ``sizes`` words at the flat offsets ``starts``."""
        words = self.distinct.take(self.codes[concat_ranges(starts, sizes)])
        return pc.binary_join(list_array(sizes_to_offsets(sizes), words), " ")

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Flag words covered by a window that repeats within the same text. Matching is exact."""
        window_ids, starts = self.windows(size)
        for step in range(size):
            window_ids, _ = pd.factorize(
                window_ids * len(self.distinct) + self.codes[starts + step]
            )
        repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
        is_covered = np.zeros(len(self.codes), bool)
        for step in range(size):
            is_covered[repeated_starts + step] = True
        return is_covered


class SpanHasher:
    """Polynomial rolling hash, modulo 2**64, for arbitrary spans of a sequence of word hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.full(len(hashes), HASH_BASE, np.uint64).cumprod()
        self._totals = np.append(np.uint64(0), (hashes * powers).cumsum())
        self._inverses = np.full(
            len(hashes), pow(HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        span_sums = self._totals[starts + sizes] - self._totals[starts]
        return (span_sums * self._inverses[starts]).view(np.int64)
