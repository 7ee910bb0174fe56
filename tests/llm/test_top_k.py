"""Tests that histogram-based top-k selection matches a full sort of the scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from formbook.llm import queries, queries_sql
from formbook.llm.top_k import quantize, top_k
from tests.compare import assert_same_rows
from tests.llm.corpus import run_corpus_sql, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


def test_multiple_blocks_with_many_ties_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-4, 4) if n % 3 else 3 for _ in range(4)]) for n in range(240)
    ]
    query_rows = rows[::7]
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    result_df = top_k(
        table(spark, VECTORS_SCHEMA, query_rows),
        vectors_df,
        k=5,
        bins=6,
        block_values=64,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, rows, 5
    )


def test_handles_edge_cases_and_scores_exceeding_double_precision(spark):
    valid_rows = [
        (1, [2**28 + 1, 1]),
        (2, [2**28 + 1, 2]),
        (3, [2**28 + 1]),
        (4, []),
        (5, [-7, 0, 9]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None])]
    extra_cols = {"score": F.lit("mine"), "block": F.lit(1), "floor": F.lit(2)}
    vectors_df = table(
        spark, VECTORS_SCHEMA, valid_rows + valid_rows[:2] + invalid_rows
    ).withColumns(extra_cols)
    result_df = top_k(vectors_df, vectors_df, k=9, bins=2**15)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )


def test_raises_when_scores_could_overflow(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k(vectors_df, vectors_df, k=1)


def test_empty_input_returns_no_rows(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert (
        top_k(vectors_df, empty_df, k=3).collect()
        == top_k(empty_df, vectors_df, k=3).collect()
        == []
    )


def test_quantize_floors_values_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [],
    ]
    embeddings_df = table(
        spark, "vec_id long, embedding array<float>", enumerate(embeddings)
    )
    assert sorted(map(tuple, quantize(embeddings_df).collect())) == [
        (0, [128, -1]),
        (6, []),
    ]


def test_query_matches_sql(spark, medium_tables):
    actual = queries.nearest_embeddings(spark, medium_tables).toArrow()
    assert_same_rows(
        actual, run_corpus_sql(queries_sql.NEAREST_EMBEDDINGS, medium_tables)
    )
