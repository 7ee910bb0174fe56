"""Tests for k-nearest-neighbour quality scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm import queries
from formbook.llm.quality_neighbours import fit_neighbour_model, score_quality
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    generate_prose,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_spam(num_words: int, seed: int) -> str:
    """Generate synthetic spam text."""
    return "!! ".join(generate_words(num_words, seed)).upper()


def test_scores_match_brute_force_cosine_weighted_vote(spark):
    docs_df = documents(
        spark,
        [
            (n, f"{generate_prose(20 + n, n)} {generate_spam(n % 7, n)}")
            for n in range(40)
        ],
    )
    model = fit_neighbour_model(
        docs_df, table(spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(40)])
    )
    results = collect_by_id(score_quality(docs_df, model, neighbours=4))
    for doc_id, similarities in enumerate(model.examples @ model.examples.T):
        nearest_indices = np.argsort(-similarities)[:4]
        expected = np.average(
            model.labels[nearest_indices], weights=similarities[nearest_indices]
        )
        assert results[doc_id].score == pytest.approx(expected)


def test_handles_edge_cases_column_name_collisions_and_max_examples(spark):
    rows = [
        (n, generate_prose(80, n) if n % 2 else generate_spam(80, n)) for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(61)] + [
        (1, 1),
        (None, 1),
        (70, 0),
        (71, None),
        (72, 5),
    ]
    train_df = documents(
        spark, [*rows, *rows[:3], (60, None), (71, "a"), (72, "b"), (None, "c")]
    )
    model = fit_neighbour_model(
        train_df, table(spark, LABELS_SCHEMA, labels), max_examples=50
    )
    assert len(model.examples) == 50

    texts = [
        *BLANK_TEXTS,
        generate_spam(50, 99),
        generate_prose(50, 99),
        generate_prose(50, 99),
        generate_prose(200_000, 98),
    ]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "score", F.lit("mine")
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = documents(spark, [(n, "the same text") for n in range(4)])
    model = fit_neighbour_model(
        docs_df, table(spark, LABELS_SCHEMA, enumerate([1, 1, 1, 0]))
    )
    assert {
        row.score for row in score_quality(docs_df, model, neighbours=1).collect()
    } == {0.75}


def test_handles_empty_inputs(spark):
    model = fit_neighbour_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert score_quality(documents(spark, [(1, "words")]), model).first().score == 0
    assert score_quality(documents(spark, []), model).collect() == []


def test_query_has_high_per_class_recall_on_held_out_documents(spark, medium_tables):
    labels_df = queries.read_corpus_table(spark, medium_tables, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = held_out_df.groupBy("quality").agg(
        F.avg(F.expr("CAST(predicted = quality AS int)"))
    )
    assert [recall > 0.9 for _, recall in recall_df.collect()] == [True, True]
