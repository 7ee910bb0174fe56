"""Tests that substring deduplication matches a brute-force sliding-window search."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from formbook.llm import queries, queries_sql, substring_dedup
from formbook.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    generate_words,
    run_corpus_sql,
    split_words,
)


def brute_force_dedup(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(i, i + window))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def count_dedup_results(rows):
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in rows
    )


@pytest.mark.parametrize(("window", "broadcast"), [(2, 1000), (7, 0)])
def test_ngram_graph_with_branches_and_cycles_matches_brute_force(
    spark, monkeypatch, window, broadcast
):
    monkeypatch.setattr(substring_dedup, "BROADCAST_KEYS", broadcast)
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 30)))) for n in range(60)]
    results = remove_repeated_spans(documents(spark, rows), window).collect()
    assert count_dedup_results(results) == brute_force_dedup(rows, window)


def test_handles_edge_cases_and_column_name_collisions(spark):
    passage = generate_words(60, 1)
    long_passage = generate_words(120_000, 2)
    rows = [
        (1, "  opening\t" + " ".join(passage) + "\n"),
        (2, "é 中\n" + "\r\n".join(passage[:50]) + "  closing\x0bwords "),
        (3, " ".join(passage[:49])),
        (4, " ".join(passage).upper()),
        (5, " ".join(generate_words(55, 3) * 2)),
        (6, " ".join(passage)),
        (6, " ".join(passage)),
        (6, " ".join(generate_words(70, 4))),
        (None, " ".join(passage)),
        (-7, " ".join(long_passage)),
        (8, " ".join([*long_passage[:30_000], "edited", *long_passage[30_001:]])),
        *enumerate(BLANK_TEXTS, 10),
    ]
    extra_cols = {
        "n_words": F.lit("mine"),
        "_spans": F.lit(1),
        "version": F.lit(2),
        "_pieces": F.lit(3),
    }
    results = remove_repeated_spans(
        documents(spark, rows).withColumns(extra_cols)
    ).collect()
    assert count_dedup_results(results) == brute_force_dedup(rows, 50)
    texts = {row.doc_id: row.text for row in results}
    assert texts[2] == "é 中\nclosing\x0bwords "
    assert [texts[1], texts[10], texts[11], texts[12]] == [rows[0][1], *BLANK_TEXTS]
    assert {(row["_spans"], row["version"], row["_pieces"]) for row in results} == {
        (1, 2, 3)
    }


def test_merges_shared_passage_into_single_span_with_source(spark):
    passage = generate_words(400, 0)
    rows = [
        (n, " ".join(generate_words(n, n) + passage + [f"end{n}"]))
        for n in range(1, 40)
    ]
    spans = find_repeated_spans(documents(spark, rows)).drop("version").collect()
    assert sorted(map(tuple, spans)) == [(n, n, 400, 1, 1) for n in range(2, 40)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_tables):
    actual = queries.substring_dedup(spark, medium_tables).toArrow()
    assert_same_rows(actual, run_corpus_sql(queries_sql.SUBSTRING_DEDUP, medium_tables))
