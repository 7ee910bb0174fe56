"""Exact top-k inner product search using histogram selection instead of sorting all scores.

Queries and candidates are grouped into blocks. A tile pairs a query block with a candidate block
and is scored with one matrix product; the score matrix is never shuffled. Each pass builds a
histogram over the range containing a query's k-th best score, sums the counts across tiles, and
narrows the range to one bin. Once the bin width is 1, a final pass keeps the candidates that meet
that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.batches import Columns, map_batches
from formbook.llm.staging import staged

# Target number of vector components per block (2 MB).
BLOCK_VALUES = 262_144
BINS = 512

_MAX_SCORES_PER_BATCH = 1_000_000
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**61
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = BINS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and an integer ``vector``, and neither is broadcast or collected.
    Other columns are ignored. A candidate with the same id as the query is excluded, ties are
    broken by smaller id, and a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, vector or component are dropped. The rest are deduplicated by id, keeping
    the lexicographically smallest vector. Shorter vectors are zero-padded. If either input is
    empty, no rows are returned. Raises ValueError if the vector norms are large enough for a score
    to overflow.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be positive, and there must be two bins or more")
    query_blocks, num_query_blocks, query_norm = _assign_blocks(queries, block_values)
    candidate_blocks, num_candidate_blocks, candidate_norm = _assign_blocks(
        candidates, block_values
    )
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    if score_bound > _MAX_SCORE:
        raise ValueError("the scores of these vectors may not fit in 64 bits")
    grouped_candidates = _group_by_block(
        candidate_blocks, "candidate", ["vec_id", "vector"]
    )
    candidate_tiles = staged(grouped_candidates).withColumn(
        "query_block", _explode_range(num_query_blocks)
    )

    def build_tiles(lower_bounds: DataFrame) -> DataFrame:
        grouped_queries = _group_by_block(
            query_blocks.join(lower_bounds, "vec_id"),
            "query",
            ["vec_id", "vector", "floor"],
        )
        query_tiles = grouped_queries.withColumn(
            "candidate_block", _explode_range(num_candidate_blocks)
        )
        return query_tiles.hint("merge").join(
            candidate_tiles, ["query_block", "candidate_block"]
        )

    lower_bounds = query_blocks.select(
        "vec_id", F.lit(-score_bound).cast("long").alias("floor")
    )
    width = 2 * score_bound + 1
    while width > 1:
        width = -(-width // bins)
        build_histograms = partial(_build_score_histograms, k=k, bins=bins, width=width)
        histograms = map_batches(
            build_tiles(lower_bounds),
            "vec_id long, floor long, scores long",
            build_histograms,
        )
        lower_bounds = staged(_find_kth_bin_floor(histograms, k))

    select_top = partial(_select_top_candidates, k=k)
    top_candidates = map_batches(
        build_tiles(lower_bounds), "query_id long, vec_id long, score long", select_top
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _assign_blocks(
    vectors: DataFrame, block_values: int
) -> tuple[DataFrame, int, float]:
    """Return the valid, deduplicated vectors with a ``block``, the block count and the max norm."""
    valid_vectors = staged(
        vectors.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)")
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_values, max_norm = valid_vectors.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)",
        "sqrt(max(aggregate(vector, 0D, (total, x) -> total + pow(x, 2))))",
    ).first()
    num_blocks = max(1, math.ceil(num_values / block_values))
    return (
        valid_vectors.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(num_blocks))),
        num_blocks,
        max_norm or 0.0,
    )


def _group_by_block(vectors: DataFrame, side: str, columns: list[str]) -> DataFrame:
    block = F.col("block").alias(f"{side}_block")
    return vectors.groupBy(block).agg(F.collect_list(F.struct(*columns)).alias(side))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _find_kth_bin_floor(histograms: DataFrame, k: int) -> DataFrame:
    """Return the ``floor`` of each query's lowest bin with fewer than ``k`` scores above it."""
    descending_window = Window.partitionBy("vec_id").orderBy(F.desc("floor"))
    return (
        histograms.groupBy("vec_id", "floor")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(descending_window) - F.col("scores"))
        .filter(F.col("above") < k)
        .groupBy("vec_id")
        .agg(F.min("floor").alias("floor"))
    )


def _build_score_histograms(
    tiles: pa.RecordBatch, k: int, bins: int, width: int
) -> Iterator[Columns]:
    """Build score histograms starting at each query's lower bound, with an extra overflow bin.

    Bins with at least ``k`` higher scores in the tile cannot contain the k-th best and are pruned.
    """
    for query_ids, lower_bounds, _, scores in _scored(tiles):
        row, column = np.nonzero(scores >= lower_bounds[:, None])
        bin_index = np.minimum((scores[row, column] - lower_bounds[row]) // width, bins)
        counts = np.bincount(
            row * (bins + 1) + bin_index, minlength=len(lower_bounds) * (bins + 1)
        )
        counts = counts.reshape(len(lower_bounds), bins + 1)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        row, bin_index = np.nonzero((counts > 0) & (counts_above < k))
        yield {
            "vec_id": query_ids[row],
            "floor": lower_bounds[row] + bin_index * width,
            "scores": counts[row, bin_index],
        }


def _select_top_candidates(tiles: pa.RecordBatch, k: int) -> Iterator[Columns]:
    """Select candidates above the k-th best score, plus each tile's first ``k`` ties by id."""
    for query_ids, thresholds, candidate_ids, scores in _scored(tiles):
        ties = scores == thresholds[:, None]
        row, column = np.nonzero(
            (scores > thresholds[:, None]) | ties & (ties.cumsum(axis=1) <= k)
        )
        yield {
            "query_id": query_ids[row],
            "vec_id": candidate_ids[column],
            "score": scores[row, column],
        }


def _scored(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Score tiles in chunks, yielding query ids, lower bounds, sorted candidate ids and scores."""
    for query_block, candidate_block in zip(tiles["query"], tiles["candidate"]):
        queries = query_block.values
        candidates = candidate_block.values.sort(by="vec_id")
        query_ids = queries.field("vec_id").to_numpy()
        lower_bounds = queries.field("floor").to_numpy()
        candidate_ids = candidates.field("vec_id").to_numpy()
        query_matrix, candidate_matrix = _to_matrices(
            queries.field("vector"), candidates.field("vector")
        )
        chunk_size = max(1, _MAX_SCORES_PER_BATCH // max(len(candidate_matrix), BINS))
        for start in range(0, len(query_matrix), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores = (query_matrix[chunk] @ candidate_matrix.T).astype(np.int64)
            scores[query_ids[chunk, None] == candidate_ids] = _NO_SCORE
            yield query_ids[chunk], lower_bounds[chunk], candidate_ids, scores


def _to_matrices(*vector_arrays: pa.ListArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width, using float64 for speed if products stay exact."""
    sizes = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
    columns = np.arange(max(size.max() for size in sizes))
    matrices = [
        np.zeros((len(vectors), len(columns)), np.int64) for vectors in vector_arrays
    ]
    for matrix, vectors, size in zip(matrices, vector_arrays, sizes):
        matrix[columns < size[:, None]] = vectors.flatten().to_numpy()
    score_bound = len(columns) * math.prod(
        int(abs(matrix).max(initial=0)) for matrix in matrices
    )
    return (
        [m.astype(np.float64) for m in matrices]
        if score_bound < _MAX_EXACT_DOUBLE_INT
        else matrices
    )
