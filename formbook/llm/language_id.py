"""Span-level language identification.

A word's candidate languages are those that use its script. Each candidate is scored by character
n-gram likelihood. Viterbi decoding then selects the best label sequence for the text, with a
penalty for each language switch so that isolated outlier words do not start a new span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm import viterbi
from formbook.llm.batches import Columns, limit_batch_size, with_computed_columns
from formbook.llm.ragged import list_array, parent_indices, runs
from formbook.llm.words import HASH_BASE, Words, join_strings

UNDETERMINED = "und"
SWITCH_PENALTY = 30.0

# Unicode ranges of the major scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
# A language uses a script if at least this fraction of its words start in that script.
_MIN_SCRIPT_SHARE = 0.02

_NGRAM_HASH_BITS = 16
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
# Probability mass distributed uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
# Cap on the log-likelihood penalty one word can give a language that uses its script.
_MAX_EVIDENCE = 10.0
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and a script mask, each with one row per language."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    written_in: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram and script counts of ``text``, grouped by ``lang``.

    Rows with a null in either column, rows labelled ``und`` and languages with no letters are
    ignored. Counts are pre-aggregated per partition, and the driver collects one row per language
    and feature. Raises ValueError if there are more than 256 languages.
    """
    limit_batch_size(docs.sparkSession)
    counts = (
        docs.select(F.col("lang").cast("string"), "text")
        .filter(F.col("lang") != UNDETERMINED)
        .mapInArrow(_count_features, "lang string, feature int, n double")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(counts["lang"]).sort()
    _validate_language_count(len(languages))
    count_matrix = np.zeros((len(languages), _NUM_NGRAM_BUCKETS + _NUM_SCRIPTS))
    lang_idx = pc.index_in(counts["lang"], languages).to_numpy()
    count_matrix[lang_idx, counts["feature"].to_numpy()] = counts["n"].to_numpy()
    ngram_probs, script_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(count_matrix, [_NUM_NGRAM_BUCKETS])
    )
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _NUM_NGRAM_BUCKETS).astype(
            np.float32
        ),
        script_probs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add language predictions for the full ``text``, replacing columns with the same names.

    ``spans`` holds the ``start``, word count (``words``) and ``lang`` of each single-language span.
    ``lang_pred`` is the language whose spans contain the most letters. ``score`` is those spans'
    fraction of the text's letters, multiplied by the probability that they are in that language.
    Letters in scripts unknown to the model lower the score.

    Null texts and texts without letters are labelled ``und``, with score 0 and no spans, as are all
    texts if the model is empty. Ties go to the language that sorts first. Rows are labelled
    independently without a shuffle, so duplicate rows get identical results and empty input returns
    an empty DataFrame.
    """
    span_type = "struct<start int, words int, lang string>"
    schema = f"lang_pred string, score double, spans array<{span_type}>"
    return with_computed_columns(
        docs,
        "text",
        schema,
        partial(_predict_languages, model=model, penalty=switch_penalty),
    )


@dataclass(frozen=True)
class _CharNgrams:
    """Three hashed n-grams and a word index per letter, plus a letter count and script per word."""

    grams: np.ndarray
    word: np.ndarray
    letters: np.ndarray
    script: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _CharNgrams:
        code_points = np.frombuffer(
            f" {join_strings(pc.utf8_lower(words))} ".encode("utf-32-le"), np.uint32
        )
        script_ids = _lookup_script_ids(code_points)
        letter_idx = np.flatnonzero(script_ids >= 0)
        word_idx = (code_points == ord(" ")).cumsum()[letter_idx] - 1
        # Treat every non-letter as a word boundary.
        chars = np.where(script_ids >= 0, code_points, 1).astype(np.uint64)
        unigrams = chars[letter_idx]
        bigrams = chars[letter_idx - 1] << np.uint64(21) | unigrams
        ngrams = np.stack(
            [unigrams, bigrams, chars[letter_idx + 1] << np.uint64(42) | bigrams]
        )
        ngrams *= np.uint64(HASH_BASE)
        ngrams >>= np.uint64(64 - _NGRAM_HASH_BITS)

        word_scripts = np.zeros(len(words), np.int64)
        word_starts = runs(word_idx)[:-1]
        word_scripts[word_idx[word_starts]] = script_ids[letter_idx[word_starts]]
        return cls(
            ngrams.view(np.int64),
            word_idx,
            np.bincount(word_idx, minlength=len(words)),
            word_scripts,
        )


def _lookup_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return the script ID of each code point, or -1 for non-letters."""
    lookup = np.full(code_points.max() + 1, _NUM_SCRIPTS - 1, np.int8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            lookup[first : last + 1] = script_id
    unique_code_points = np.flatnonzero(np.bincount(code_points)).tolist()
    lookup[[cp for cp in unique_code_points if not chr(cp).isalpha()]] = -1
    return lookup[code_points]


def _validate_language_count(num_langs: int) -> None:
    if num_langs > viterbi.MAX_STATES:
        raise ValueError(f"cannot learn more than {viterbi.MAX_STATES} languages")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_NGRAM_BUCKETS + _NUM_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique():
            words = Words.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            ngrams, word_freqs = _CharNgrams.of(words.distinct), np.bincount(
                words.codes
            )
            counts, weights = counts_by_lang[language.as_py()], word_freqs[
                ngrams.word
            ].astype(np.float64)
            counts[:_NUM_NGRAM_BUCKETS] += sum(
                np.bincount(g, weights, _NUM_NGRAM_BUCKETS) for g in ngrams.grams
            )
            counts[_NUM_NGRAM_BUCKETS:] += np.bincount(
                ngrams.script, word_freqs * (ngrams.letters > 0), _NUM_SCRIPTS
            )
            _validate_language_count(len(counts_by_lang))
    for language, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )


def _score_words(
    ngrams: _CharNgrams, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word score matrix and a mask of words with any candidate language."""
    is_candidate = model.written_in[:, ngrams.script] & (ngrams.letters > 0)
    scores = np.full(is_candidate.shape, -np.inf, np.float32)
    for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
        letter_scores = model.gram_scores[lang_idx].take(ngrams.grams).sum(axis=0)
        word_scores = np.bincount(ngrams.word, letter_scores, len(ngrams.letters))
        np.copyto(scores[lang_idx], word_scores, where=is_candidate[lang_idx])
    has_candidate = is_candidate.any(axis=0)
    scores[:, ~has_candidate] = 0
    clipped_scores = np.maximum(scores - scores.max(axis=0), -_MAX_EVIDENCE)
    return (
        np.where(
            is_candidate | ~has_candidate, clipped_scores, np.float32(_EXCLUDED_SCORE)
        ),
        has_candidate,
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Columns:
    num_docs = len(texts)
    num_langs = len(model.languages)
    if not num_langs:
        return {
            "lang_pred": [UNDETERMINED] * num_docs,
            "score": [0.0] * num_docs,
            "spans": [[]] * num_docs,
        }
    words = Words.of(texts)
    ngrams = _CharNgrams.of(words.distinct)
    scores, has_candidate = _score_words(ngrams, model)
    path = viterbi.decode_best_paths(
        scores,
        words.codes,
        words.offsets,
        viterbi.switch_penalty_transition(num_langs, penalty),
    )

    doc_idx = parent_indices(words.counts)
    letter_counts = np.bincount(doc_idx, ngrams.letters[words.codes], num_docs)
    letters_per_lang = np.bincount(
        doc_idx * num_langs + path,
        (ngrams.letters * has_candidate)[words.codes],
        num_docs * num_langs,
    )
    letters_per_lang = letters_per_lang.reshape(num_docs, num_langs)
    top_lang = letters_per_lang.argmax(axis=1)
    is_top_lang = path == top_lang[doc_idx]
    top_doc_idx = doc_idx[is_top_lang]
    top_codes = words.codes[is_top_lang]
    lang_scores = np.array(
        [np.bincount(top_doc_idx, score[top_codes], num_docs) for score in scores]
    )
    likelihoods = np.exp(lang_scores - lang_scores.max(axis=0))
    confidence = likelihoods[top_lang, np.arange(num_docs)] / likelihoods.sum(axis=0)

    labels = pa.array([*model.languages, UNDETERMINED])
    span_offsets = runs(doc_idx, path)
    doc_has_letters = letter_counts[doc_idx[span_offsets[:-1]]] > 0
    starts = span_offsets[:-1][doc_has_letters]
    sizes = np.diff(span_offsets)[doc_has_letters]
    span_fields = [
        starts - words.offsets[doc_idx[starts]],
        sizes,
        labels.take(path[starts]),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "words", "lang"])
    return {
        "lang_pred": labels.take(np.where(letter_counts > 0, top_lang, num_langs)),
        "score": confidence
        * letters_per_lang.max(axis=1)
        / np.maximum(letter_counts, 1),
        "spans": list_array(
            np.searchsorted(doc_idx[starts], np.arange(num_docs + 1)), spans
        ),
    }
