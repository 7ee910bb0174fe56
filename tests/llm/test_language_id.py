"""Tests for language identification by script and spelling, and mixed-language segmentation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm import queries, viterbi
from formbook.llm.language_id import fit_language_model, identify_languages
from formbook.llm.ragged import sizes_to_offsets
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    table,
)

# Synthetic languages: two share the Latin script, and only one uses Cyrillic.
ALPHABETS = {"aa": "abcdefgh", "bb": "aeiklmno", "cy": "абвгдежз"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_prose(600, seed, ALPHABETS[lang]))
        for lang in ALPHABETS
        for seed in range(3)
    ]
    invalid_rows = [
        (None, generate_prose(99, 1, "xyz")),
        ("und", "xyz"),
        ("aa", None),
        ("digits", "12 34"),
    ]
    return fit_language_model(table(spark, LABELLED_SCHEMA, rows + invalid_rows))


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(np.array([3, 0, 6, 1, 5]))
    scores = rng.normal(size=(3, 8))
    observations = rng.integers(0, 8, offsets[-1])
    weights = rng.normal(size=(3, 3))
    for transitions, transition_fn in (
        (np.eye(3) - 1, viterbi.switch_penalty_transition(3, 1)),
        (weights, viterbi.weighted_transition(weights)),
    ):
        decoded = viterbi.decode_best_paths(
            scores, observations, offsets, transition_fn
        )
        for start, end in itertools.pairwise(offsets):
            paths = np.array(
                [decoded[start:end], *itertools.product(range(3), repeat=end - start)],
                int,
            )
            path_scores = scores[paths, observations[start:end]].sum(1) + transitions[
                paths[:, :-1], paths[:, 1:]
            ].sum(1)
            assert path_scores[0] == pytest.approx(path_scores.max())


def test_segments_mixed_language_text_and_smooths_single_word_outlier(spark, model):
    aa, bb, cy = (
        generate_prose(count, 9, ALPHABETS[lang])
        for lang, count in zip(ALPHABETS, (60, 20, 1))
    )
    rows = [(1, f"{aa} {bb} {cy}"), (2, f"{aa} kilomono {aa}")]
    results = collect_by_id(identify_languages(documents(spark, rows), model))
    assert model.languages == ("aa", "bb", "cy")
    assert list(map(tuple, results[1].spans)) == [
        (0, 60, "aa"),
        (60, 20, "bb"),
        (80, 1, "cy"),
    ]
    letter_counts = [sum(map(str.isalpha, text)) for text in (aa, bb, cy)]
    assert (results[1].lang_pred, results[1].score) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert list(map(tuple, results[2].spans)) == [(0, 121, "aa")]


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    texts = [
        *BLANK_TEXTS,
        "12 + 3 = ½ !",
        "中文 文字",
        generate_prose(30_000, 4, ALPHABETS["bb"]),
        "ж",
        "ж",
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    results = identify_languages(
        docs_df.withColumns({"score": F.lit("mine"), "lang": F.lit("aa")}), model
    ).collect()
    assert [(row.lang_pred, row.score, len(row.spans)) for row in results] == [
        *[("und", 0.0, 0)] * 4,
        ("aa", 0.0, 1),
        ("bb", 1.0, 1),
        *[("cy", 1.0, 1)] * 2,
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        table(spark, LABELLED_SCHEMA, [("zz", "same words"), ("yy", "same words")])
    )
    (result,) = identify_languages(
        documents(spark, [(1, "words")]), tied_model
    ).collect()
    assert (result.lang_pred, result.score) == ("yy", 0.5)


def test_handles_empty_inputs(spark, model):
    empty_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(documents(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_tables):
    docs_df = queries.read_corpus_table(spark, medium_tables, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_tables)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        held_out_df.agg(F.avg(F.expr("CAST(lang = lang_pred AS int)"))).first()[0]
        > 0.98
    )
