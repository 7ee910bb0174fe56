"""Deduplicate substrings across documents using a compacted word-level De Bruijn graph.

Every window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its
last ``k - 1``, and a document is a walk through that graph.

1. Prefilter. Most of the graph is unique to one document and is never built. Equal nodes have the
   same anchor (minimizer), their short n-gram with the lowest hash, so a duplicate edge can only
   occur in a stretch: a run of nodes whose anchors appear in multiple documents.
2. Compact. A node is a junction unless all its visits share one incoming and one outgoing edge.
   Joining the junctions to the walks splits the walks into unitigs: nonbranching paths that are
   always traversed in full. A passage of any length thus becomes one row per document containing it.
3. Verify. The graph stores only 64-bit fingerprints, so the words of each visit are reread. A visit
   counts as a duplicate of the unitig's first visit only if their SHA-256 digests match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import Columns, map_batches, unique_column_name
from formbook.llm.ragged import (
    flat_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from formbook.llm.staging import staged, stage_result
from formbook.llm.words import (
    HASH_BASE,
    SPACE,
    WORD,
    SpanHasher,
    Words,
    count_words,
    normalize_whitespace,
)

WINDOW = 50
# Maximum number of 64-bit keys to broadcast; larger key sets use a shuffle join.
BROADCAST_KEYS = 1_000_000

# ``version`` distinguishes different texts that share an id.
_DOCUMENT = ["doc_id", "version"]
_STRETCH = [*_DOCUMENT, "stretch"]
_DOCUMENT_FIELDS = "doc_id long, version int"


def find_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find spans of at least ``window`` words that also occur under a smaller ``doc_id``.

    Each row has ``doc_id``, ``version`` (a hash of the text), the span's ``start`` and ``length``
    in words, and the ``source_id`` and ``source_start`` of its first occurrence. A document's spans
    may overlap, and together they cover all of its duplicate windows.
    """
    if window < 2:
        raise ValueError("a window needs two words or more")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    ).dropna()
    stretches = staged(_find_shared_stretches(texts, window))
    visits = staged(_build_unitig_visits(stretches, window))
    first_visits = staged(
        visits.groupBy("unitig", "digest")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("source"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("source.doc_id < last_id")
        .selectExpr(
            "unitig",
            "digest",
            "source.doc_id AS source_id",
            "source.start AS source_start",
        )
    )
    duplicates = visits.join(first_visits, ["unitig", "digest"]).filter(
        "source_id < doc_id"
    )
    return duplicates.select(*_DOCUMENT, "start", "length", "source_id", "source_start")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from ``text`` every word window that also occurs under a smaller ``doc_id``.

    Duplicates are detected on the original input. Words are removed with their trailing whitespace,
    and texts without duplicates are unchanged. All rows are returned with ``n_words`` (counted
    before removal) and ``n_removed``, overwriting any existing columns with those names.

    Null and empty texts have no words, and long texts are never truncated. Rows with a null id are
    excluded from matching. Duplicates within a document, or between rows with the same id, are
    kept. Empty input returns no rows.
    """
    spans_col, tokens_col, normalized_col = (
        unique_column_name(docs, name) for name in ("_spans", "_pieces", "_spaced")
    )
    doc_spans = stage_result(
        docs.sparkSession, partial(_aggregate_spans_by_document, docs, window)
    )
    doc_spans = _prevent_broadcast(doc_spans.withColumnRenamed("spans", spans_col))
    join_condition = (docs["doc_id"] == doc_spans["doc_id"]) & (
        F.hash(docs["text"]) == doc_spans["version"]
    )
    joined = docs.join(doc_spans, join_condition, "left").drop(
        *(doc_spans[name] for name in _DOCUMENT)
    )

    no_duplicates = F.col(spans_col).isNull()
    words = F.regexp_extract_all("text", F.lit(f"{SPACE}*+{WORD}{SPACE}*"), 0)
    remaining_words = _words_outside_spans(F.col(tokens_col), F.col(spans_col))
    output_columns = {
        "n_words": count_words(F.col(normalized_col)),
        "n_removed": F.when(no_duplicates, 0)
        .otherwise(F.size(tokens_col) - F.size(remaining_words))
        .cast("long"),
        "text": F.when(no_duplicates, F.col("text")).otherwise(
            F.array_join(remaining_words, "")
        ),
    }
    tokenized = joined.withColumns(
        {
            tokens_col: F.when(~no_duplicates, words),
            normalized_col: normalize_whitespace("text"),
        }
    )
    return tokenized.withColumns(output_columns).drop(
        spans_col, tokens_col, normalized_col
    )


def _aggregate_spans_by_document(docs: DataFrame, window: int) -> DataFrame:
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    sorted_spans = F.sort_array(F.collect_set(span)).alias("spans")
    return find_repeated_spans(docs, window).groupBy(*_DOCUMENT).agg(sorted_spans)


def _words_outside_spans(words: Column, spans: Column) -> Column:
    """Return the words not covered by ``spans``, whose starts and ends must both be ascending."""
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], F.size(words))
    return F.flatten(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(
                words, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
    )


def _find_shared_stretches(texts: DataFrame, window: int) -> DataFrame:
    """Find maximal runs of nodes with shared anchors, as ``text`` and start offset ``stretch``."""
    anchors = staged(
        map_batches(
            texts,
            f"{_DOCUMENT_FIELDS}, anchor long, start int, nodes int",
            partial(_extract_anchor_runs, node_size=window - 1),
        )
    )
    shared_runs = (
        anchors.join(
            _find_multi_valued_keys(anchors, "anchor", "doc_id"), "anchor", "left_semi"
        )
        .groupBy(*_DOCUMENT)
        .agg(F.collect_set(F.struct("start", "nodes")).alias("runs"))
    )
    return map_batches(
        texts.join(_prevent_broadcast(staged(shared_runs)), _DOCUMENT),
        f"{_DOCUMENT_FIELDS}, stretch int, text string",
        partial(_extract_stretches, node_size=window - 1),
    )


def _build_unitig_visits(stretches: DataFrame, window: int) -> DataFrame:
    """Compact the graph into one row per unitig visit, keying each unitig by its first edge."""
    nodes = map_batches(
        stretches,
        f"{_DOCUMENT_FIELDS}, stretch int, position int, node long, edges long",
        partial(_extract_node_visits, node_size=window - 1),
    )
    junctions = (
        nodes.join(_find_multi_valued_keys(nodes, "node", "edges"), "node", "left_semi")
        .groupBy(*_STRETCH)
        .agg(F.collect_set("position").alias("junctions"))
    )
    return map_batches(
        stretches.join(junctions, _STRETCH, "left"),
        f"{_DOCUMENT_FIELDS}, start int, length int, unitig long, digest binary",
        partial(_extract_unitigs, node_size=window - 1),
    )


def _find_multi_valued_keys(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return keys with more than one distinct ``value``. A hot key shuffles one row per task."""
    flagged_keys = rows.groupBy(key).agg((F.min(value) < F.max(value)).alias("several"))
    keys = staged(flagged_keys.filter("several").select(key))
    return keys.hint("broadcast" if keys.count() <= BROADCAST_KEYS else "merge")


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join: decoded position arrays far exceed Spark's on-disk size estimate."""
    return df.hint("merge")


def _take_columns(batch: pa.RecordBatch, names: list[str], rows: np.ndarray) -> Columns:
    return {name: batch[name].take(rows) for name in names}


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_anchor_runs(batch: pa.RecordBatch, node_size: int) -> Iterator[Columns]:
    """Emit one row per run of nodes with the same anchor: about one per 16 words by default."""
    words = Words.of(batch["text"])
    ngram_size = max(1, node_size * 2 // 5)
    ngram_hashes = SpanHasher(words.hashes())(
        np.arange(len(words.codes) - ngram_size + 1), ngram_size
    )
    row, node_starts = words.windows(node_size)
    anchor = _sliding_minimum(ngram_hashes, node_size - ngram_size + 1)[node_starts]
    offsets = runs(row, anchor)
    run_starts = offsets[:-1]
    yield {
        **_take_columns(batch, _DOCUMENT, row[run_starts]),
        "anchor": anchor[run_starts],
        "start": node_starts[run_starts] - words.offsets[row[run_starts]],
        "nodes": np.diff(offsets),
    }


def _extract_stretches(batch: pa.RecordBatch, node_size: int) -> Iterator[Columns]:
    words = Words.of(batch["text"])
    run_starts, run_sizes = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    is_shared = np.zeros(len(words.codes), bool)
    run_rows = parent_indices(batch["runs"].value_lengths().to_numpy())
    is_shared[concat_ranges(words.offsets[run_rows] + run_starts, run_sizes)] = True

    row = parent_indices(words.counts)
    offsets = runs(row, is_shared)
    has_edge = is_shared[offsets[:-1]] & (np.diff(offsets) > 1)
    stretch_starts = offsets[:-1][has_edge]
    node_counts = np.diff(offsets)[has_edge]
    yield {
        **_take_columns(batch, _DOCUMENT, row[stretch_starts]),
        "stretch": stretch_starts - words.offsets[row[stretch_starts]],
        "text": words.spans(stretch_starts, node_counts + node_size - 1),
    }


def _extract_node_visits(batch: pa.RecordBatch, node_size: int) -> Iterator[Columns]:
    """Emit one row per node visit; ``edges`` hashes the previous and next words (0 if absent)."""
    words = Words.of(batch["text"])
    hashes = words.hashes()
    row, node_starts = words.windows(node_size)
    position = node_starts - words.offsets[row]
    node_ends = node_starts + node_size
    prev_hash = hashes[node_starts - 1] * (position > 0)
    next_hash = hashes.take(node_ends, mode="clip") * (
        node_ends < words.offsets[row + 1]
    )
    yield {
        **_take_columns(batch, _STRETCH, row),
        "position": position,
        "node": SpanHasher(hashes)(node_starts, node_size),
        "edges": (prev_hash * np.uint64(HASH_BASE) + next_hash).view(np.int64),
    }


def _extract_unitigs(batch: pa.RecordBatch, node_size: int) -> Iterator[Columns]:
    words = Words.of(batch["text"])
    junctions = batch["junctions"]
    junction_rows = parent_indices(junctions.value_lengths().fill_null(0).to_numpy())
    is_junction = np.zeros(len(words.codes), bool)
    is_junction[words.offsets[junction_rows] + junctions.flatten().to_numpy()] = True

    row, edge_starts = words.windows(node_size + 1)
    offsets = runs(row, is_junction[edge_starts].cumsum())
    row = row[offsets[:-1]]
    unitig_starts = edge_starts[offsets[:-1]]
    length = np.diff(offsets) + node_size
    yield {
        **_take_columns(batch, _DOCUMENT, row),
        "start": batch["stretch"].to_numpy()[row] + unitig_starts - words.offsets[row],
        "length": length,
        "unitig": SpanHasher(words.hashes())(unitig_starts, node_size + 1),
        "digest": _compute_span_digests(batch["text"], words, unitig_starts, length),
    }


def _compute_span_digests(
    texts: pa.Array, words: Words, first_word: np.ndarray, length: np.ndarray
) -> list[bytes]:
    """Compute each span's SHA-256 without copying. ``texts`` must be whitespace-normalized."""
    data, _ = flat_bytes(texts)
    byte_lengths = np.diff(flat_bytes(words.distinct)[1])[words.codes]
    byte_starts = sizes_to_offsets(byte_lengths + 1)[:-1] - parent_indices(words.counts)
    last_word = first_word + length - 1
    bounds = zip(
        byte_starts[first_word].tolist(),
        (byte_starts[last_word] + byte_lengths[last_word]).tolist(),
    )
    return [hashlib.sha256(data[start:end]).digest() for start, end in bounds]
