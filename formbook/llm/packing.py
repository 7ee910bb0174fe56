"""Pack tokenized documents into training sequences with minimal padding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.batches import Columns, map_batches
from formbook.llm.bpe import Vocabulary
from formbook.llm.packing_plan import MAX_CAPACITY, Slot, plan_slots
from formbook.llm.ragged import (
    binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from formbook.llm.staging import staged
from formbook.sources.sizes import SHUFFLE_PARTITIONS_SETTING

CAPACITY = 2048


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split it only if it exceeds ``capacity``.

    Output columns are ``doc_id``, ``piece`` (index within the document), ``start`` (token offset),
    ``length`` and ``tokens`` (little-endian uint32 ids). Other input columns are ignored. A null or
    empty text yields only the end token. Duplicate rows and null ids are processed normally.
    """
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        "doc_id long, piece int, start long, length long, tokens binary",
        partial(_cut, vocabulary=vocabulary, capacity=capacity, end_id=end_id),
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any columns with those names.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through.
    Only the length histogram is collected to the driver. Patterns of up to three lengths that
    exactly fill a sequence are fitted to it by non-negative least squares and rounded, and the
    remaining pieces are packed by best-fit decreasing. The plan, whose size is bounded by
    ``capacity``, is broadcast and joined on each piece's length and its index within that length.

    Sequence ids are contiguous from 0. Ties are broken by a hash of ``doc_id`` and ``piece``, and
    duplicate rows each get their own position. A piece whose length is null, below 1 or above
    ``capacity`` gets nulls. Empty input returns no rows.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY}")
    spark = pieces.sparkSession
    length = F.col("length").cast("long")
    num_shards = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    sharded_pieces = staged(
        pieces.select(
            F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
            F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards)).alias("shard"),
            F.struct("*").alias("row"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in (
        sharded_pieces.filter("length > 0").groupBy("length").count().collect()
    ):
        histogram[size] = count
    plan = np.array(plan_slots(histogram), np.int64).reshape(-1, len(Slot._fields))
    slots = spark.createDataFrame(pa.table(dict(zip(Slot._fields, plan.T))))

    join_condition = F.expr(
        "size = slot.length AND number >= slot.first AND number < slot.end"
    )
    assignments = (
        _number_pieces_by_size(sharded_pieces)
        .join(F.broadcast(slots).alias("slot"), join_condition, "left")
        .selectExpr(
            "row",
            "first_sequence + (number - first) DIV copies AS sequence_id",
            "first_offset + (number - first) % copies * slot.length AS offset",
        )
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return assignments.select(*input_cols, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``tokens`` with its pieces' document ids and offsets."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    grouped = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(pieces.tokens, X'', (all, next) -> concat(all, next)) AS tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _number_pieces_by_size(sharded_pieces: DataFrame) -> DataFrame:
    """Number the pieces of each ``size`` from 0, using shards to avoid skew from common sizes."""
    shard_sizes = sharded_pieces.groupBy("length", "shard").count()
    offset_window = Window.partitionBy("length").orderBy("shard")
    shard_offsets = shard_sizes.withColumn(
        "before", F.sum("count").over(offset_window) - F.col("count")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    piece_index = F.col("before") + F.row_number().over(shard_window) - 1
    return sharded_pieces.join(shard_offsets, ["length", "shard"]).select(
        "row", F.col("length").alias("size"), piece_index.alias("number")
    )


def _cut(
    batch: pa.RecordBatch, vocabulary: Vocabulary, capacity: int, end_id: int
) -> Iterator[Columns]:
    encoded = vocabulary.encode(batch["text"])
    offsets = encoded.offsets.to_numpy()
    tokens = np.insert(encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    row_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
    yield {
        "doc_id": batch["doc_id"].take(row_idx),
        "piece": piece_idx,
        "start": piece_idx * capacity,
        "length": lengths,
        "tokens": binary_array(sizes_to_offsets(lengths), tokens),
    }
