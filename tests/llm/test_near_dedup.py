"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formbook.llm import queries
from formbook.llm.near_dedup import find_near_duplicates
from formbook.llm.shingles import CirculantMinHash, SimilarityConfig, shingle_sets
from tests.llm.corpus import BLANK_TEXTS, documents, generate_words, split_words

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text):
    words = split_words((text or "").translate(_LOWER))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(rows, threshold_pct):
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (
            doc_id,
            len(get_shingles(text)),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, text in rows
    )


def edited(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


def test_transitive_and_large_groups_near_threshold_match_brute_force(spark):
    rng = random.Random(0)
    texts, passage = [generate_words(90, 0)], generate_words(70, 1)
    for _ in range(200):
        texts.append(edited(rng.choice(texts[:25]), rng.choice([1, 1, 2, 3]), rng))
    texts += [
        passage + generate_words(rng.randint(1, 20), seed) for seed in range(2, 80)
    ]
    rng.shuffle(texts)
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85), block_shingles=2000
    )
    expected = brute_force_dedup(rows, 85)
    assert Counter(map(tuple, result_df.collect())) == expected
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200


def test_small_groups_colliding_in_many_bands_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        edited(generate_words(150, group_id), rng.choice([0, 1, 1, 3]), rng)
        for group_id in range(120)
        for _ in range(2 + group_id % 3)
    ]
    rng.shuffle(texts)
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    rows += rows[:40]
    result_df = find_near_duplicates(documents(spark, rows), SimilarityConfig(0.85))
    assert Counter(map(tuple, result_df.collect())) == brute_force_dedup(rows, 85)


def test_handles_edge_cases_and_column_name_collisions(spark):
    words = generate_words(104, 1)
    long_passage = generate_words(150_000, 2)
    rows = [
        *enumerate(
            [
                *BLANK_TEXTS,
                *BLANK_TEXTS,
                "One two",
                "one\tTWO ",
                "one two one",
                "É",
                "é",
            ]
        ),
        (20, " ".join(words)),
        (21, " ".join(words[:89])),
        (21, " ".join(words[:89])),
        (22, " ".join(words[16:])),
        (None, " ".join(words)),
        (30, " ".join(long_passage)),
        (-31, " ".join(long_passage[1000:])),
        (32, " ".join(long_passage[:100_000])),
    ]
    extra_cols = {"kept": F.lit("mine"), "bucket": F.lit(1), "group": F.lit(2)}
    results = find_near_duplicates(
        documents(spark, rows).withColumns(extra_cols), SimilarityConfig(0.85)
    ).collect()
    assert Counter(map(tuple, results)) == brute_force_dedup(rows, 85)
    assert {row.doc_id for row in results if not row.kept} == {7, 21, 30}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_signature_is_minimum_per_circular_shift():
    minhash = CirculantMinHash(SimilarityConfig())
    initial_perm, circulant_perm = minhash.permutations
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    positions = initial_perm[
        shingles.view(np.uint64) // np.uint64(2**64 // len(initial_perm))
    ]
    expected = [
        np.roll(circulant_perm, -shift)[positions].min()
        for shift in range(minhash.coordinates)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_band_collision_rate_matches_jaccard_prediction():
    config = SimilarityConfig(0.85)
    texts = [
        " ".join(generate_words(size, seed))
        for seed in range(400)
        for size in (104, 89)
    ]
    keys = CirculantMinHash(config).band_keys(shingle_sets(pa.array(texts), 5))
    collisions = keys[::2] == keys[1::2]
    assert collisions.mean() == pytest.approx(0.85**config.band_rows, abs=0.02)
    assert collisions.any(axis=1).all()


def test_query_matches_brute_force(spark, medium_tables):
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    results = queries.near_duplicate_groups(spark, medium_tables).collect()
    assert Counter(map(tuple, results)) == brute_force_dedup(
        list(zip(docs["doc_id"], docs["text"])), 85
    )
