"""Tests that each pipeline stage takes effect and leaves clean documents unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from formbook.llm.staging import staged
from tests.llm.corpus import BLANK_TEXTS, generate_prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_labels(spark, folder):
    table(spark, "doc_id long, quality int", []).write.parquet(
        str(folder / "labels.parquet")
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_prose(200, n) for n in range(8)} | {
        8: generate_prose(40_000, 8),
        None: generate_prose(200, 9),
    }
    clean_texts[7] += "\n" + generate_prose(160, 7, "абвгд")
    unique_text = generate_prose(100, 50)
    texts = clean_texts | dict(
        enumerate([*BLANK_TEXTS, "1 2 3", generate_prose(90, 1, "абвгд")], 10)
    )
    texts |= {
        20: generate_prose(30, 20),
        21: generate_prose(200, 21).replace(" ", " $$$ "),
    }
    texts |= {30: clean_texts[0], 31: clean_texts[1] + " One more."}
    texts |= {40: f"{generate_prose(60, 2)}\n{unique_text}", 41: generate_prose(100, 3)}
    rows = [
        (n, text, "aa" if n in range(6) else None, None, None)
        for n, text in texts.items()
    ]
    extra_cols = {
        name: F.lit("mine") for name in ("score", "kept", "row", "n_words", "a.b")
    }
    docs_df = table(spark, DOCUMENTS_SCHEMA, [*rows, rows[4]]).withColumns(extra_cols)
    write_labels(spark, tmp_path)

    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    dropped_ids_by_stage = [{10, 11, 12, 13, 14}, {20, 21}, {30, 31}, {41}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = staged(stage(spark, docs_df, str(tmp_path)))
        results, remaining_ids = docs_df.collect(), remaining_ids - dropped_ids
        assert (docs_df.dtypes, {row.doc_id for row in results}) == (
            expected_dtypes,
            remaining_ids,
        ), name
        assert {row[column] for row in results for column in extra_cols} == {"mine"}
    assert len(results) == len(remaining_ids)
    assert {row.doc_id: row.text for row in results} == clean_texts | {40: unique_text}
    assert {row.n_chars for row in results} == {None, len(unique_text)}
    chunks = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in chunks} == remaining_ids


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_labels(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
