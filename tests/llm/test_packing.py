"""Tests that sequence packing is lossless, gapless and near-optimal in sequence count."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formbook.llm import queries
from formbook.llm.packing import tokenize_and_chunk, pack_pieces, assemble_sequences
from formbook.llm.packing_plan import best_fit_decreasing, fit_patterns, plan_slots
from tests.llm.corpus import BLANK_TEXTS, documents, generate_prose, table
from tests.llm.test_bpe import WORD_LEVEL, reference_token_ids, tokenizers_for


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def get_placements(rows):
    return [(row.sequence_id, row.offset, row.length) for row in rows]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=30))
def test_plan_assigns_every_chunk_a_slot_for_any_histogram(counts):
    placements = [
        (sequence_id + n // copies, offset + n % copies * length, length)
        for length, start, end, sequence_id, copies, offset in plan_slots(
            np.array([0, *counts])
        )
        for n in range(end - start)
    ]
    count_gapless_sequences(placements, len(counts))
    lengths = [length for _, _, length in placements]
    assert [lengths.count(length) for length in range(1, len(counts) + 1)] == counts


def test_pattern_fitting_uses_fewer_sequences_than_best_fit_alone():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = 6 * 10**9, 12 * 10**9
    layouts, residual = fit_patterns(histogram)
    assert (
        sum(layout.repeats for layout in layouts + best_fit_decreasing(residual))
        == 6 * 10**9
    )
    assert sum(layout.repeats for layout in best_fit_decreasing(histogram)) == 7 * 10**9


def test_edge_case_documents_round_trip_through_packing(spark):
    vocabulary, tokenizer = tokenizers_for(WORD_LEVEL)
    rows = [
        *enumerate([*BLANK_TEXTS, "a " * 63, "a " * 64, generate_prose(20_000, 1)]),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"length": F.lit(-1), "tokens": F.lit("mine")}
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(docs_df, vocabulary, capacity=64), capacity=64
    )
    chunks = packed_df.collect()
    count_gapless_sequences(get_placements(chunks), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda row: row.piece):
        assert chunk.start == 64 * chunk.piece == len(tokens_by_doc[chunk.doc_id])
        tokens = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        tokens_by_doc[chunk.doc_id] += tokens.tolist()
    expected = reference_token_ids(tokenizer, [text for _, text in rows])
    assert tokens_by_doc == {
        doc_id: [*ids, 0] for (doc_id, _), ids in zip(rows, expected)
    }


def test_handles_duplicates_invalid_lengths_and_column_name_collisions(spark):
    rows = [(1, 0, 5)] * 300 + [(2, 0, None), (3, 0, 0), (4, 0, 11)]
    extra_cols = {
        "offset": F.lit("mine"),
        "shard": F.lit("a"),
        "row": F.lit("b"),
        "number": F.lit("c"),
    }
    chunks_df = table(spark, "doc_id long, piece int, length long", rows).withColumns(
        extra_cols
    )
    packed = pack_pieces(chunks_df, capacity=10).collect()
    assert (
        count_gapless_sequences(
            get_placements(row for row in packed if row.doc_id == 1), 10
        )
        == 150
    )
    assert [(row.sequence_id, row.offset) for row in packed if row.doc_id > 1] == [
        (None, None)
    ] * 3
    assert {(row.shard, row.row, row.number) for row in packed} == {("a", "b", "c")}


def test_empty_input_returns_no_rows(spark):
    vocabulary, _ = tokenizers_for(WORD_LEVEL)
    assert (
        pack_pieces(tokenize_and_chunk(documents(spark, []), vocabulary)).collect()
        == []
    )


def test_query_matches_reference_tokens_with_near_optimal_packing(spark, medium_tables):
    _, tokenizer = tokenizers_for(WORD_LEVEL)
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    expected = []
    for doc_id, ids in zip(
        docs["doc_id"], reference_token_ids(tokenizer, docs["text"])
    ):
        for start in range(0, len(ids) + 1, 2048):
            chunk = np.array([*ids, 0][start : start + 2048], "<u4")
            expected.append(
                (doc_id, start // 2048, start, len(chunk), zlib.crc32(chunk))
            )
    packed = queries.packed_pieces(spark, medium_tables).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    min_sequences = math.ceil(sum(row.length for row in packed) / 2048)
    assert (
        count_gapless_sequences(get_placements(packed), 2048) <= 1.005 * min_sequences
    )
