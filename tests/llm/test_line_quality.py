"""Tests for exact quality metrics and line-level boilerplate classification."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formbook.llm import queries
from formbook.llm.crf import ChainCrf, fit_crf
from formbook.llm.line_quality import PRIOR, fit_line_model, assess_quality
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    generate_prose,
    split_words,
    table,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    half_repeated = " ".join(generate_words(15, 1) * 2 + generate_words(30, 2))
    texts = [
        *BLANK_TEXTS,
        "a a a a",
        "a b\n\n \n \na b\na b\r\n<é|中> a\xa0b\x0cc",
        half_repeated,
        half_repeated,
        generate_prose(49, 3),
        generate_prose(50, 3),
        generate_prose(150_000, 4),
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    results = assess_quality(
        docs_df.withColumns({"kept": F.lit("mine"), "n_words": F.lit(0.5)})
    ).collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in results] == list(
        map(brute_force, texts)
    )
    assert [row.kept for row in results] == [False] * 5 + [
        True,
        True,
        False,
        True,
        True,
    ]


def test_filters_documents_by_content_ratio(spark):
    def make_nav_menu(num_lines):
        return "\n".join(
            " | ".join(generate_words(15, seed)) for seed in range(num_lines)
        )

    rows = [
        (1, f"{make_nav_menu(1)}\n{generate_prose(60, 7)}"),
        (2, f"{make_nav_menu(5)}\n{generate_prose(60, 7)}"),
    ]
    results = collect_by_id(assess_quality(documents(spark, rows)))
    assert results[1].boilerplate == [True, False, False, False]
    assert results[2].boilerplate == [True] * 5 + [False] * 3
    assert [(row.base_failed, row.kept) for row in results.values()] == [
        (False, True),
        (False, False),
    ]


def test_crf_labels_ambiguous_line_from_adjacent_lines():
    crf = ChainCrf(np.ones(1), np.array([[0.0, -1.0], [-1.0, 0.0]]))
    features = np.array([[5, -0.5, 5, -5, 0.5, -5, 0.0]]).T
    assert crf.decode(features, np.array([0, 3, 6, 7])).tolist() == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_fit_crf_maximizes_brute_force_log_posterior():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 5, 2))
    states = (features[:, :, 0] + rng.normal(size=(40, 1)) > 0).astype(np.int64)
    paths = np.array(list(itertools.product((0, 1), repeat=5)))

    def log_posterior(parameters):
        crf = ChainCrf.of(parameters)
        scores = features @ crf.weights @ paths.T + crf.steps[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        true_path_scores = scores[np.arange(40), states @ 2 ** np.arange(4, -1, -1)]
        return (
            true_path_scores - np.logaddexp.reduce(scores, axis=1)
        ).sum() - parameters @ parameters / 2

    training_data = features.reshape(-1, 2), states.ravel(), np.arange(0, 201, 5)
    fitted_params = fit_crf(
        *training_data, prior=ChainCrf.of(np.zeros(6)), pull=1
    ).parameters
    for delta in 1e-4 * np.eye(6):
        gradient = (
            log_posterior(fitted_params + delta) - log_posterior(fitted_params - delta)
        ) / 2e-4
        assert gradient == pytest.approx(0, abs=0.01)


def test_handles_empty_inputs(spark):
    labels_df = table(spark, "doc_id long, label int", [(1, None), (None, 1), (2, 0)])
    model = fit_line_model(documents(spark, [(1, "words"), (2, None)]), labels_df)
    assert model is PRIOR
    assert assess_quality(documents(spark, []), model).collect() == []


def test_query_matches_brute_force_metrics_and_held_out_labels(spark, medium_tables):
    results = collect_by_id(
        queries.quality_verdicts(spark, medium_tables).select("*", queries.held_out())
    )
    for doc in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist():
        assert tuple(
            results[doc["doc_id"]][name] for name in METRIC_COLUMNS
        ) == brute_force(doc["text"])
    label_matches = [
        row.kept == label["quality"]
        for label in pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
        if (row := results[label["doc_id"]]).held_out and not row.base_failed
    ]
    assert np.mean(label_matches) > 0.97
