"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formbook.llm import bpe, queries
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    generate_prose,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "It's THEY'LL 'd ''s 12,345.6 a\x1cb \xa0x\u2028y\x85z \x00",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ß e\u0301 \u0301e 한글 中文 👩‍👩‍👧 ½ ² ٣",
    "a" * 63 + " " + "a" * 64 + " " + "a" * 65 + " " + "!" * 5000,
    "".join(generate_words(4000, 1)),
    generate_prose(100_000, 2),
]


@cache
def tokenizers_for(name: str) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_handles_edge_cases_and_column_name_collisions(spark, name):
    vocabulary, tokenizer = tokenizers_for(name)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    extra_cols = {"token_ids": F.lit("mine"), "decoded": F.lit(0), "_fields": F.lit(1)}
    docs_df = documents(spark, rows).withColumns(extra_cols)
    results = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.text, row["_fields"]) for row in results] == [
        (*r, 1) for r in rows
    ]
    expected = reference_token_ids(tokenizer, [text for _, text in rows])
    assert [row.token_ids for row in results] == expected
    assert [row.decoded for row in results] == tokenizer.decode_batch(expected, False)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("ab 'sé1.\n"), min_size=1, max_size=5))
def test_token_ids_match_reference_for_arbitrary_text(texts):
    for name in (WORD_LEVEL, BYTE_LEVEL):
        vocabulary, tokenizer = tokenizers_for(name)
        encoded = vocabulary.encode(pa.array(texts))
        assert encoded.to_pylist() == reference_token_ids(tokenizer, texts)
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_token_ids_match_reference_for_latin_characters():
    vocabulary, tokenizer = tokenizers_for(WORD_LEVEL)
    texts = [f"{c}a{c}1{c}.{c}{c}'{c}" for c in map(chr, range(0x300))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_decoding_skips_null_and_unknown_ids():
    vocabulary, _ = tokenizers_for(WORD_LEVEL)
    ids = pa.array([[0, None, -1, 10**6, 1], None, []], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == ['! "', "", ""]


def test_rejects_unsupported_vocabulary(tmp_path):
    spec = json.loads((Path(os.environ["TOKENIZER_DIR"]) / WORD_LEVEL).read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "vocabulary.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary(tmp_path / "vocabulary.json")


def test_empty_input_returns_no_rows(spark):
    vocabulary, _ = tokenizers_for(WORD_LEVEL)
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_query_digests_match_reference(spark, medium_tables):
    _, tokenizer = tokenizers_for(WORD_LEVEL)
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    results = collect_by_id(queries.bpe_round_trip(spark, medium_tables))
    for doc_id, ids in zip(
        docs["doc_id"], reference_token_ids(tokenizer, docs["text"]), strict=True
    ):
        texts = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert tuple(results[doc_id]) == (doc_id, len(ids), *digests)
