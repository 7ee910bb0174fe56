"""Group near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Groups are what is wanted, not pairs, so a bucket is never expanded into its pairs:

1. Documents with the same shingle set are represented by one of them.
2. Each member of a bucket is compared with the bucket's most central member. That joins up a group
   of near copies of any size at a cost in proportion to its size.
3. A bucket of three or more that still holds several groups is open. A member leaves it if too few
   of its shingles occur in any other group, which proves that it has no link there. That clears the
   buckets which only a common passage fills.
4. What remains is compared in tiles of bounded size, which report only links that join two groups.

No step drops a link: two documents that share a bucket and are alike end up in one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import Columns, map_batches
from formbook.llm.ragged import binary_array, flat_bytes, list_array, sizes_to_offsets
from formbook.llm.shingles import (
    CirculantMinHash,
    SimilarityConfig,
    set_digest,
    shingle_sets,
)
from formbook.llm.staging import staged, stage_result
from formbook.operators.components import connected_components

# The shingles in each of the two blocks of a tile.
BLOCK_SHINGLES = 100_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """For each row, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that a chain of links reaches, and that document is
    ``kept``. Every link is confirmed on the full sets of whole texts, and a pair on the threshold
    is linked. Columns other than ``doc_id`` and ``text`` are ignored.

    A text that is null or has no words is linked with nothing. Rows of one id are one document:
    each comes back, and they should be copies. A row without an id is linked with nothing, has a
    null component and is kept. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return stage_result(
        docs.sparkSession,
        partial(_cluster_documents, texts, similarity, block_shingles),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row with the smallest id of each group, and all rows without an id."""
    dropped = find_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    has_id = F.col("doc_id").isNotNull()
    kept = (
        docs.where(has_id)
        .join(dropped, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return docs.where(~has_id).unionByName(kept)


def _cluster_documents(
    texts: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    sketches = staged(
        map_batches(
            texts,
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
            partial(
                _compute_sketches,
                similarity=similarity,
                minhash=CirculantMinHash(similarity),
            ),
        )
    )
    copies = _with_representatives(sketches)
    members = _bucket_members(sketches, copies)
    sets = staged(
        map_batches(
            texts.join(
                staged(members.select("doc_id").distinct()), "doc_id", "left_semi"
            ),
            "doc_id long, shingles binary",
            partial(_compute_shingle_sets, similarity=similarity),
        )
    )
    groups = _find_components(_link_to_bucket_centres(members, sets, similarity))
    # In a bucket of two, the comparison with the centre was the only one to make.
    unsettled = members.where("size > 2")
    contenders = _filter_link_candidates(
        _assign_groups(unsettled, "doc_id", groups), sets, similarity
    )
    further = _find_components(
        _find_cross_group_links(contenders, sets, similarity, block_shingles)
    )

    grouped = _assign_groups(
        _assign_groups(copies, "representative", groups), "group", further
    )
    kept = F.col("doc_id").eqNullSafe(F.col("group"))
    return grouped.select(
        "doc_id", "n_shingles", F.col("group").alias("component_id"), kept.alias("kept")
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Each row with the smallest id that has the same set, if it can be linked, or else its own."""
    linkable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = staged(
        sketches.where(linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
    )
    representative = F.coalesce(F.when(linkable, F.col("first_id")), "doc_id")
    joined = sketches.join(firsts, "digest", "left")
    return joined.select("doc_id", "n_shingles", representative.alias("representative"))


def _bucket_members(sketches: DataFrame, copies: DataFrame) -> DataFrame:
    """Each representative in each ``bucket`` that it shares, and the ``size`` of that bucket."""
    entries = (
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        .join(staged(copies.where("doc_id <> representative")), "doc_id", "left_anti")
        .select("doc_id", F.explode("buckets").alias("bucket"))
    )
    shared = staged(
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            (F.min("doc_id") < F.max("doc_id")).alias("several"),
        )
        .where("several")
        .drop("several")
    )
    return staged(entries.join(shared, "bucket"))


def _link_to_bucket_centres(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The member that is in the fullest buckets has most in common with the others."""
    reach = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    centres = staged(
        members.join(reach, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "doc_id"))["doc_id"].alias("centre"))
    )
    pairs = (
        members.join(centres, "bucket")
        .where("doc_id <> centre")
        .select("doc_id", "centre")
    )
    # The centre comes last, when the rows of a hot one are large enough to be seen and split.
    compared = (
        pairs.distinct()
        .join(sets, "doc_id")
        .join(sets.toDF("centre", "centre_shingles"), "centre")
    )
    return map_batches(
        compared, "a long, b long", partial(_verify_pairs, similarity=similarity)
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Each ``node`` that has a link, with the ``smallest`` node that it reaches."""
    components = staged(connected_components(links))
    smallest = staged(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return staged(components.join(smallest, "component").select("node", "smallest"))


def _assign_groups(rows: DataFrame, node: str, groups: DataFrame) -> DataFrame:
    """Set ``group`` to the group of the column ``node``, which is its own if it has no link."""
    joined = rows.join(groups, F.col(node) == F.col("node"), "left")
    return joined.withColumn("group", F.coalesce("smallest", node)).drop(
        "node", "smallest"
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    several = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    return members.join(staged(several.where("several")), "bucket", "left_semi")


def _filter_link_candidates(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The members of open buckets that could be linked with another group, and their set sizes.

    A link needs an intersection of at least the threshold times either set, and every shingle of
    that intersection occurs in two groups.
    """
    members = staged(
        _filter_unresolved_buckets(members).select("bucket", "doc_id", "group")
    )
    shingles = map_batches(
        members.select("doc_id", "group").distinct().join(sets, "doc_id"),
        "doc_id long, group long, n_shingles long, shingle long",
        _explode_shingles,
    )
    several = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    possible = staged(
        shingles.join(staged(several.where("several")), "shingle", "left_semi")
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("common"))
        .where(similarity.reached(F.col("common"), F.col("n_shingles")))
        .drop("common")
    )
    return staged(members.join(possible, "doc_id"))


def _find_cross_group_links(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Links between the groups of each bucket.

    The members of a bucket's largest group need no comparing with each other. So a tile is one
    block of the members outside that group, and one block of all the members. Similar documents
    meet in many bands, so of the buckets that have the same members only one is tiled.
    """
    weights = members.groupBy("bucket", "group").agg(
        F.sum("n_shingles").alias("weight"),
        F.sum(F.xxhash64("doc_id").cast("decimal(38, 0)")).alias("membership"),
    )
    layouts = staged(
        weights.groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "group")).alias("largest"),
            F.sum("weight").alias("total"),
            F.sum("membership").alias("membership"),
        )
        .where("largest.weight < total")
        .dropDuplicates(["largest", "total", "membership"])
        .selectExpr(
            "bucket",
            "largest.group AS largest",
            f"ceil((total - largest.weight) / {block_shingles}) AS height",
            f"ceil(total / {block_shingles}) AS width",
        )
    )
    tiles = """
        explode(array_union(
            transform(sequence(0, height - 1), row -> row * width + pmod(draw, width)),
            IF(group = largest, array(),
               transform(sequence(0, width - 1), column -> pmod(draw, height) * width + column))
        ))
    """
    placed = members.join(layouts, "bucket").withColumn("draw", F.xxhash64("doc_id"))
    filled = (
        placed.select("bucket", "doc_id", "group", F.expr(tiles).alias("tile"))
        .join(sets, "doc_id")
        .groupBy("bucket", "tile")
        .agg(F.collect_list(F.struct("group", "shingles")).alias("members"))
    )
    return map_batches(
        filled, "a long, b long", partial(_verify_tiles, similarity=similarity)
    )


def _compute_sketches(
    batch: pa.RecordBatch, similarity: SimilarityConfig, minhash: CirculantMinHash
) -> Iterator[Columns]:
    sets = shingle_sets(batch["text"], similarity.shingle_words)
    keys = minhash.band_keys(sets).ravel()
    yield {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [set_digest(shingles) for shingles in sets],
        "buckets": list_array(np.arange(len(sets) + 1) * similarity.bands, keys),
    }


def _compute_shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    sets = shingle_sets(batch["text"], similarity.shingle_words)
    packed = binary_array(
        sizes_to_offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
    )
    yield {"doc_id": batch["doc_id"], "shingles": packed}


def _unpack_shingle_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(sets)
    return data.view(np.int64), offsets // 8


def _explode_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
    shingles, offsets = _unpack_shingle_sets(batch["shingles"])
    sizes = np.diff(offsets)
    keys = {
        name: np.repeat(batch[name].to_numpy(), sizes) for name in ("doc_id", "group")
    }
    yield {**keys, "n_shingles": np.repeat(sizes, sizes), "shingle": shingles}


def _verify_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    alike = np.zeros(len(batch), bool)
    for row, pair in enumerate(zip(batch["shingles"], batch["centre_shingles"])):
        one, other = (
            np.frombuffer(shingles.as_buffer(), np.int64) for shingles in pair
        )
        common = len(np.intersect1d(one, other, assume_unique=True))
        alike[row] = similarity.reached(common, len(one) + len(other) - common)
    yield {"a": batch["doc_id"].filter(alike), "b": batch["centre"].filter(alike)}


def _verify_tiles(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    links = [
        link
        for tile in batch["members"]
        for link in _find_spanning_links(tile.values, similarity)
    ]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    yield {"a": a, "b": b}


def _find_spanning_links(
    members: pa.StructArray, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Compare each member outside the tile's largest group with all, merging groups on the way."""
    shingles, offsets = _unpack_shingle_sets(members.field("shingles"))
    codes, distinct = pd.factorize(shingles)
    sizes = np.diff(offsets)
    group = members.field("group").to_numpy().copy()
    names, counts = np.unique(group, return_counts=True)
    for member in np.flatnonzero(group != names[counts.argmax()]):
        own = np.zeros(len(distinct), np.int32)
        own[codes[offsets[member] : offsets[member + 1]]] = 1
        common = np.add.reduceat(own.take(codes), offsets[:-1], dtype=np.int64)
        alike = similarity.reached(common, sizes + sizes[member] - common)
        reached = np.unique(group[alike & (group != group[member])])
        yield from ((group[member], other) for other in reached)
        group[np.isin(group, reached)] = group[member]
