"""Assess document quality by labelling each line as content or boilerplate.

Boilerplate such as menus, footers and spam tends to span consecutive lines, so a linear-chain
conditional random field (CRF) combines each line's features with the labels of adjacent lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import Columns, map_batches, with_computed_columns
from formbook.llm.crf import ChainCrf, fit_crf
from formbook.llm.lines import Lines
from formbook.llm.ragged import list_array, parent_indices, concat_ranges, runs
from formbook.llm.staging import sample_labelled_docs, staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
MAX_TRAINING_DOCS = 4000
MAX_TRAINING_LINES = 50_000

# Line feature weights before training. Positive values indicate boilerplate.
_PRIOR_WEIGHTS = {
    "bias": 0.0,
    "length": -3.0,
    "symbols": 40.0,
    "exclamations": 15.0,
    "capitals": 4.0,
    "digits": 4.0,
    "repeated_words": 4.0,
    "is_duplicate": 3.0,
    "ends_sentence": -1.0,
    "is_first": 0.0,
    "is_last": 0.0,
}
PRIOR = ChainCrf(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.0, -1.0], [-1.0, 0.0]])
)
_PRIOR_PRECISION = 0.5
# A template line must appear in at least this many distinct texts and this fraction of the sample.
_MIN_TEMPLATE_DOCS = 4
_MIN_TEMPLATE_SHARE = 0.005

_SAMPLE_LINE_SCHEMA = """
    doc_id long, version long, number int, line string, junk boolean, features array<double>
"""
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    boilerplate array<boolean>, content_share double
"""


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_lines: int = MAX_TRAINING_LINES,
) -> ChainCrf:
    """Train a line classifier from documents whose ``label`` is 1 (high quality) or 0 (low).

    No line-level labels exist, so training uses weak supervision. Lines in low-quality documents,
    duplicate lines within a text and template lines shared by many texts count as boilerplate.
    Training uses at most ``max_lines`` lines from at most ``max_docs`` documents. It starts from
    ``PRIOR``, which is returned unchanged if there are no labels.
    """
    sample_df = sample_labelled_docs(docs, labels, max_docs)
    lines_df = staged(
        map_batches(
            sample_df.selectExpr(
                "CAST(doc_id AS long)", "label", "text", "xxhash64(text) AS version"
            ),
            _SAMPLE_LINE_SCHEMA,
            _sample_lines,
        )
    )
    min_doc_freq = max(_MIN_TEMPLATE_DOCS, _MIN_TEMPLATE_SHARE * sample_df.count())
    template_flags_df = lines_df.groupBy("line").agg(
        (F.count_distinct("version") >= min_doc_freq).alias("common")
    )
    training_data = (
        lines_df.join(staged(template_flags_df.filter("common")), "line", "left")
        .selectExpr(
            "doc_id",
            "number",
            "features",
            "CAST(junk OR common IS TRUE AS long) AS state",
        )
        .orderBy(F.xxhash64("doc_id"), "number")
        .limit(max_lines)
        .toArrow()
    )
    features = training_data["features"].combine_chunks().flatten().to_numpy()
    return fit_crf(
        features.reshape(-1, len(_PRIOR_WEIGHTS)),
        training_data["state"].to_numpy(),
        runs(training_data["doc_id"].to_numpy()),
        PRIOR,
        _PRIOR_PRECISION,
    )


def assess_quality(
    docs: DataFrame,
    model: ChainCrf = PRIOR,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics and flags for the full ``text``, replacing columns with the same names.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a word trigram that repeats in the text;
    - ``boilerplate``: the Viterbi label of each non-blank line; ties resolve to content;
    - ``content_share``: the fraction of ``word_chars`` in non-boilerplate lines;
    - ``base_failed``: fewer than 50 words, or more than half of them repeated;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    Null and empty texts have zero-valued metrics and ``kept`` set to false. Rows are scored
    independently without a shuffle, so duplicate rows get identical results and empty input returns
    an empty DataFrame.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return with_computed_columns(
        docs, "text", _METRICS_SCHEMA, partial(_compute_quality_metrics, model=model)
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("content_share") >= min_content_share),
        }
    )


def _build_feature_matrix(lines: Lines) -> np.ndarray:
    features = lines.features()
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _sample_lines(batch: pa.RecordBatch) -> Iterator[Columns]:
    lines = Lines(batch["text"])
    line_counts = np.diff(lines.offsets)
    features = _build_feature_matrix(lines)
    doc_idx = parent_indices(line_counts)
    yield {
        "doc_id": batch["doc_id"].take(doc_idx),
        "version": batch["version"].take(doc_idx),
        "number": concat_ranges(np.zeros_like(line_counts), line_counts),
        "line": lines.texts,
        "junk": (batch["label"].to_numpy()[doc_idx] == 0) | lines.is_duplicate,
        "features": list_array(
            np.arange(len(doc_idx) + 1) * features.shape[1], features.ravel()
        ),
    }


def _compute_quality_metrics(texts: pa.Array, model: ChainCrf) -> Columns:
    lines = Lines(texts)
    is_boilerplate = model.decode(_build_feature_matrix(lines), lines.offsets) == 1
    word_chars = lines.per_text(lines.characters)
    content_chars = lines.per_text(lines.characters * ~is_boilerplate)
    return {
        "n_words": lines.per_text(lines.word_counts),
        "word_chars": word_chars,
        "n_symbols": lines.per_text(lines.symbols),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": lines.per_text(lines.repeated_words),
        "boilerplate": list_array(lines.offsets, is_boilerplate),
        "content_share": content_chars / np.maximum(word_chars, 1),
    }
