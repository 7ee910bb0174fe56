"""Score document quality by k-nearest-neighbour voting over labelled examples.

Texts are embedded with latent semantic analysis (LSA): hashed term counts are TF-IDF weighted and
projected onto the leading singular vectors of the labelled sample. Each word contributes two terms,
the word itself and its shape, so similarity reflects both topic and writing style.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formbook.llm.batches import Columns, map_batches, with_computed_columns
from formbook.llm.lines import REPEAT_WINDOW, SYMBOLS, byte_mask
from formbook.llm.ragged import binary_array, flat_bytes, parent_indices
from formbook.llm.staging import sample_labelled_docs
from formbook.llm.words import Words

MAX_EXAMPLES = 6000
DIMENSIONS = 48
NEIGHBOURS = 9

# A word's shape is a bitmask of the character classes it contains, plus one bit for whether it
# is part of a repeated phrase.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    SYMBOLS,
    "@=+_/\\~^{}[]",
)
_NUM_WORD_SHAPES = 2 << len(_CHARACTER_CLASSES)
_NUM_WORD_BUCKETS = 512
_NUM_TERMS = _NUM_WORD_SHAPES + _NUM_WORD_BUCKETS
_MAX_TEXTS_PER_BATCH = 2000
_MAX_PRODUCTS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class NeighbourModel:
    """IDF weights, the LSA projection, and the L2-normalized example embeddings with labels."""

    rarity: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Fit the model on at most ``max_examples`` documents whose ``label`` is 0 or 1.

    The limit bounds both the data collected to the driver (one row of term counts per example)
    and the size of the model that is later broadcast.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    term_counts = map_batches(
        sample.selectExpr("CAST(doc_id AS long)", "label", "text"),
        "doc_id long, label int, counts binary",
        _count_sample_terms,
    )
    table = term_counts.toArrow().sort_by("doc_id")
    counts = (
        flat_bytes(table["counts"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _NUM_TERMS)
    )
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tf_idf = _apply_tf_idf(counts, idf)
    _, eigenvectors = np.linalg.eigh(tf_idf.T @ tf_idf)
    projection = eigenvectors[:, ::-1][:, : min(dimensions, len(counts))].copy()
    examples = _normalize_rows(tf_idf @ projection)
    return NeighbourModel(idf, projection, examples, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, replacing any existing ``score`` column.

    The model is broadcast, and cosine similarity between every text and example is computed in
    blocks. The score is the similarity-weighted mean label of the ``neighbours`` nearest examples.
    Examples tied with the last neighbour are included, and only positive similarities count.

    A text with no such neighbour scores 0. This covers null and empty texts, and all texts if the
    model has no examples. Rows are scored independently without a shuffle, so duplicate rows get
    identical scores and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> Columns:
        predict = partial(
            _compute_knn_scores,
            model=NeighbourModel(**broadcast_model.value),
            neighbours=neighbours,
        )
        starts = range(0, len(texts), _MAX_TEXTS_PER_BATCH)
        return {
            "score": np.concatenate(
                [predict(texts.slice(start, _MAX_TEXTS_PER_BATCH)) for start in starts]
            )
        }

    return with_computed_columns(docs, "text", "score double", score_batch)


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    data, offsets = flat_bytes(words.distinct)
    byte_classes = sum(
        byte_mask(chars) << bit for bit, chars in enumerate(_CHARACTER_CLASSES, 1)
    )
    word_classes = np.bitwise_or.reduceat(byte_classes[data], offsets[:-1])
    shapes = word_classes[words.codes] | words.in_repeated_window(REPEAT_WINDOW)
    lowercased = Words(pc.utf8_lower(words.distinct), words.codes, words.offsets)
    buckets = _NUM_WORD_SHAPES + (
        lowercased.hashes().view(np.int64) & _NUM_WORD_BUCKETS - 1
    )

    bincount = partial(np.bincount, minlength=len(texts) * _NUM_TERMS)
    row_offsets = parent_indices(words.counts) * _NUM_TERMS
    return (
        (bincount(row_offsets + shapes) + bincount(row_offsets + buckets))
        .astype(np.float32)
        .reshape(-1, _NUM_TERMS)
    )


def _count_sample_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
    counts = binary_array(
        np.arange(len(batch) + 1) * _NUM_TERMS, _count_terms(batch["text"]).ravel()
    )
    yield {"doc_id": batch["doc_id"], "label": batch["label"], "counts": counts}


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute sqrt(TF) * IDF, normalizing shape and word features separately for equal weight."""
    return np.hstack(
        [
            _normalize_rows(part)
            for part in np.hsplit(np.sqrt(counts) * idf, [_NUM_WORD_SHAPES])
        ]
    )


def _compute_knn_scores(
    texts: pa.Array, model: NeighbourModel, neighbours: int
) -> np.ndarray:
    scores = np.zeros(len(texts))
    num_examples = len(model.examples)
    if not num_examples:
        return scores
    vectors = _normalize_rows(
        _apply_tf_idf(_count_terms(texts), model.rarity) @ model.projection
    )
    block_size = max(1, _MAX_PRODUCTS_PER_BATCH // num_examples)
    kth_idx = max(0, num_examples - neighbours)
    for start in range(0, len(texts), block_size):
        similarities = vectors[start : start + block_size] @ model.examples.T
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, [kth_idx]]
        # Use a tolerance so floating-point error does not exclude tied examples.
        row_idx, example_idx = np.nonzero(
            similarities > np.maximum(kth_similarity - 1e-12, 1e-12)
        )
        weights = similarities[row_idx, example_idx]
        sum_by_row = partial(np.bincount, row_idx, minlength=len(similarities))
        votes = sum_by_row(weights * model.labels[example_idx])
        scores[start : start + block_size] = votes / np.maximum(
            sum_by_row(weights), 1e-12
        )
    return scores.round(9)
