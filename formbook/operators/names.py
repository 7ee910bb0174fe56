"""Fuzzy-match opponent names to the roster, since misspellings split records and ratings."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.results import row_count
from formbook.operators.joins import join_null_safe
from formbook.sources.workspace import checkpoint, checkpoint_table


def normalize_name(name: Column) -> Column:
    """Apply Unicode NFKC normalization, convert to lowercase, and collapse and trim whitespace.

    Spark has no built-in Unicode normalization, so this uses a UDF. Apply it to distinct names only.
    """

    @F.arrow_udf("string")
    def normalize_unicode(names: pa.Array) -> pa.Array:
        texts = names.to_pylist()
        normalized = [
            text and unicodedata.normalize("NFKC", text).lower() for text in texts
        ]
        return pa.array(normalized, pa.string())

    return F.trim(F.regexp_replace(normalize_unicode(name), r"(?U)\s+", " "))


def resolve_opponents(
    matches: DataFrame, roster: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each opponent name to the closest roster entry within ``max_edits``, if any.

    Names are normalized, then compared by Levenshtein distance. Ties resolve to the smallest
    ``opponent_id`` and are flagged as ``ambiguous``.

    To avoid a cross join, each roster name is split into ``max_edits + 1`` segments. A matching
    name must contain one segment unchanged and near its original position (Pass-Join, Li et al.
    2011), so an equi-join on the segments finds every candidate.
    """
    input_names = checkpoint(
        matches.filter(F.isnotnull("opponent"))
        .groupBy("opponent")
        .agg(row_count("matches"), F.count_distinct("team_id").alias("teams"))
        .withColumn("typed", normalize_name(F.col("opponent")))
    )
    num_segments = max_edits + 1
    roster_segments = (
        roster.select("opponent_id", "opponent_name")
        .withColumn("known", normalize_name(F.col("opponent_name")))
        .withColumn("length", F.length("known"))
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("text", _name_segment("known", num_segments))
    )
    # Some unchanged segment has at most `segment_index` edits before it and the rest after it.
    segment_index = F.col("piece")
    length_diff = F.length("typed") - F.col("length")
    probes = (
        input_names.select("typed")
        .distinct()
        .withColumn(
            "length",
            _explode_range(
                F.length("typed") - max_edits, F.length("typed") + max_edits
            ),
        )
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("shift", _explode_range(-segment_index, segment_index))
        .filter(F.abs(length_diff - F.col("shift")) <= max_edits - segment_index)
        .withColumn("text", _name_segment("typed", num_segments, F.col("shift")))
    )
    distance = F.levenshtein("typed", "known").alias("distance")
    best_candidates = (
        probes.join(roster_segments, ["length", "piece", "text"])
        .select("typed", distance, "opponent_id", "opponent_name")
        .filter(F.col("distance") <= max_edits)
        .groupBy("typed")
        .agg(
            F.min(F.struct("distance", "opponent_id", "opponent_name")).alias("best"),
            F.expr("max_by(opponent_id, struct(-distance, opponent_id)) AS last"),
        )
    )
    return input_names.join(best_candidates, "typed", "left").select(
        "opponent",
        "matches",
        "teams",
        "best.opponent_id",
        "best.opponent_name",
        "best.distance",
        (~F.col("best.opponent_id").eqNullSafe(F.col("last"))).alias("ambiguous"),
    )


def with_roster_names(
    matches: DataFrame, roster: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Replace opponent names with canonical roster names, unless unmatched or ambiguous."""
    resolved = resolve_opponents(matches, roster, max_edits)
    unambiguous = resolved.filter("opponent_id IS NOT NULL AND NOT ambiguous")
    name_lookup = checkpoint_table(
        unambiguous.selectExpr("opponent", "opponent_name AS _spelling")
    )
    joined = join_null_safe(matches, name_lookup, ["opponent"])
    return joined.withColumn("opponent", F.coalesce("_spelling", "opponent")).drop(
        "_spelling"
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _name_segment(name: str, num_segments: int, shift: Column | int = 0) -> Column:
    """Extract segment ``piece`` of ``name``, using bounds from ``length`` offset by ``shift``."""
    start, end = (
        F.floor(F.col("length") * (F.col("piece") + n) / num_segments) for n in (0, 1)
    )
    return F.substr(name, (start + shift + 1).cast("int"), (end - start).cast("int"))
