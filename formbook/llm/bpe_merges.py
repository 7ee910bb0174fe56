"""Apply BPE merges using contiguous arrays of tokens and adjacent-pair ranks."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from formbook.llm.ragged import list_array, sizes_to_offsets, concat_ranges

# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
MAX_SHORT_WORD_LENGTH = 64
_NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """BPE merge rules mapping token pairs to merged tokens, in priority order."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(list(merges.values()), np.int32)
        self._rank_of: dict[int, int] = {}

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge each word's single-byte tokens into BPE tokens. Ties merge leftmost first."""
        tokens = symbols.copy()
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        long_words = np.flatnonzero(sizes > MAX_SHORT_WORD_LENGTH)
        self._merge_short(tokens, starts, sizes)
        for word_idx in long_words:
            merged = self._merge_long(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            tokens[starts[word_idx] : starts[word_idx] + len(merged)] = merged
            sizes[word_idx] = len(merged)
        return list_array(sizes_to_offsets(sizes), tokens[concat_ranges(starts, sizes)])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        # Missing pairs have index -1, which wraps to _NO_MERGE when cast to uint32.
        return indices.astype(np.uint32).reshape(left.shape)

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges to short words, updating ``tokens`` and ``sizes`` in place.

        Words with the same token count form the rows of a matrix, with a second matrix for their
        pair ranks. Each iteration merges the lowest-ranked pair in each row and updates the two
        adjacent ranks. The rows, now one token shorter, are batched with words of that length.
        """
        max_width = int(sizes[sizes <= MAX_SHORT_WORD_LENGTH].max(initial=1))
        word_idx = np.empty(0, np.int64)
        parts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            columns = np.arange(width)
            new_word_idx = np.flatnonzero(sizes == width)
            new_parts = tokens[starts[new_word_idx, None] + columns]
            word_idx = np.append(word_idx, new_word_idx)
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_idx)), merge_pos]
            done = min_ranks == _NO_MERGE
            tokens[starts[word_idx[done], None] + columns] = parts[done]
            sizes[word_idx[done]] = width

            keep_mask = (columns != merge_pos[:, None]) & ~done[:, None]
            word_idx = word_idx[~done]
            merge_pos = merge_pos[~done]
            min_ranks = min_ranks[~done]
            parts = parts[keep_mask].reshape(len(word_idx), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(word_idx), width - 2)
            parts[np.arange(len(word_idx)), merge_pos] = self._merged[min_ranks]
            for neighbour in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                col = neighbour[row]
                ranks[row, col] = self._ranks(parts[row, col], parts[row, col + 1])
        tokens[starts[word_idx]] = parts[:, 0]
        sizes[word_idx] = 1

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        if not self._rank_of:
            self._rank_of = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
        end = len(parts)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def get_rank(left: int) -> int | None:
            if left < 0 or next_idx[left] == end or parts[left] is None:
                return None
            return self._rank_of.get(parts[left] << 32 | parts[next_idx[left]])

        heap = sorted(
            (rank, left) for left in range(end) if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            parts[left], parts[right] = int(self._merged[rank]), None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for neighbour in (prev_idx[left], left):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [part for part in parts if part is not None]
