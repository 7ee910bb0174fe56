"""Compute line-level metrics and features for a batch of texts."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.ragged import (
    flat_bytes,
    sizes_to_offsets,
    parent_indices,
    segment_sums,
)
from formbook.llm.words import Words

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?!\"')"
REPEAT_WINDOW = 3


def byte_mask(characters: str) -> np.ndarray:
    """Return a boolean lookup table marking the byte values of the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


class Lines:
    """The non-blank lines in a batch of texts; text ``n`` spans ``offsets[n]:offsets[n + 1]``.

    Each metric is an array with one value per line.
    """

    def __init__(self, texts: pa.Array) -> None:
        raw_lines = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
        line_words = Words.of(raw_lines.values)
        raw_offsets = raw_lines.offsets.to_numpy()
        has_words = line_words.counts > 0
        self.offsets = sizes_to_offsets(has_words)[raw_offsets]
        self.texts = raw_lines.values.filter(has_words)
        self.word_counts = line_words.counts[has_words]
        self._words = Words(
            line_words.distinct, line_words.codes, line_words.offsets[raw_offsets]
        )
        self._word_offsets = sizes_to_offsets(self.word_counts)
        self._bytes, self._byte_offsets = flat_bytes(line_words.distinct)

    def per_text(self, metric: np.ndarray) -> np.ndarray:
        return segment_sums(metric, self.offsets)

    @cached_property
    def characters(self) -> np.ndarray:
        """Number of code points in each line's words."""
        return self._over_words(pc.utf8_length(self._words.distinct).to_numpy())

    @cached_property
    def symbols(self) -> np.ndarray:
        return self._count(SYMBOLS)

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """Number of words per line covered by a word n-gram that repeats within the same text."""
        return segment_sums(
            self._words.in_repeated_window(REPEAT_WINDOW), self._word_offsets
        )

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        return pd.Index(
            parent_indices(np.diff(self.offsets)) * len(codes) + codes
        ).duplicated()

    def features(self) -> dict[str, np.ndarray]:
        """Return language-agnostic features for boilerplate detection, scaled to roughly [0, 1]."""
        last_word = self._words.codes[self._word_offsets[1:] - 1]
        last_byte = self._bytes[self._byte_offsets[last_word + 1] - 1]
        line_idx = np.arange(len(self.texts))
        return {
            "bias": np.ones(len(line_idx)),
            "length": np.minimum(np.log1p(self.characters) / 6, 1),
            "symbols": self.symbols / self.characters,
            "exclamations": self._count("!") / self.characters,
            "capitals": self._count(string.ascii_uppercase) / self.characters,
            "digits": self._count(string.digits) / self.characters,
            "repeated_words": self.repeated_words / self.word_counts,
            "is_duplicate": self.is_duplicate,
            "ends_sentence": byte_mask(SENTENCE_ENDS)[last_byte],
            "is_first": np.isin(line_idx, self.offsets),
            "is_last": np.isin(line_idx + 1, self.offsets),
        }

    def _count(self, characters: str) -> np.ndarray:
        return self._over_words(
            segment_sums(byte_mask(characters)[self._bytes], self._byte_offsets)
        )

    def _over_words(self, distinct_word_values: np.ndarray) -> np.ndarray:
        return segment_sums(distinct_word_values[self._words.codes], self._word_offsets)
