"""Sketch-based approximate aggregations for tables too large for exact sorts or distinct counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.dates import truncate_to_month
from formbook.functions.results import row_count
from formbook.operators.calibration import filter_binary_pairs
from formbook.operators.joins import join_null_safe
from formbook.operators.leagues import with_league
from formbook.operators.match_log import MatchLog
from formbook.sources.workspace import checkpoint_table

# The relative rank error of a quantile sketch is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The count error of a frequent-items sketch tracking m items is at most this factor * rows / m.
_FREQUENCY_ERROR = 3.5 * 0.75


def approx_decile_reliability(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a reliability table over approximate deciles, with exact counts and means per bin."""
    pairs_df = filter_binary_pairs(pairs_df)
    inner_edges = F.percentile_approx(
        "p", [n / 10 for n in range(1, 10)], _QUANTILE_ACCURACY
    )
    # Sketch results depend on merge order, so checkpoint the bin edges before reusing them.
    edges_df = checkpoint_table(
        pairs_df.groupBy(*by).agg(
            row_count("total"),
            F.concat(F.array(F.min("p")), inner_edges, F.array(F.max("p"))).alias(
                "edges"
            ),
        )
    )
    decile = 1 + sum((F.col("p") > F.col("edges")[n]).cast("int") for n in range(1, 10))
    bin_stats_df = (
        join_null_safe(pairs_df, edges_df, by)
        .groupBy(*by, decile.alias("decile"))
        .agg(row_count("n"), F.avg("p").alias("p_mean"), F.avg("y").alias("win_rate"))
    )
    deciles_df = edges_df.withColumn(
        "decile", F.explode(F.sequence(F.lit(1), F.lit(10)))
    )
    return join_null_safe(deciles_df, bin_stats_df, [*by, "decile"]).select(
        *by,
        "decile",
        "total",
        F.get("edges", F.col("decile") - 1).alias("bin_lo"),
        F.get("edges", F.col("decile")).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).alias("n"),
        "p_mean",
        "win_rate",
    )


def approx_rating_quantiles(rated_log: MatchLog, teams_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of pre-match ratings per league and month."""
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "elo_pre", list(levels.values()), _QUANTILE_ACCURACY
    )
    return (
        with_league(rated_log.rows.filter(F.isnotnull("date")), teams_df)
        .groupBy("league", truncate_to_month("date").alias("month"))
        .agg(
            row_count("n"), *(quantiles[i].alias(name) for i, name in enumerate(levels))
        )
    )


def approx_teams_per_opponent(matches_df: DataFrame) -> DataFrame:
    """Estimate the distinct team count per opponent, by ``YYYY-MM`` month and over ``all`` time.

    The all-time estimate merges the monthly sketches, so the matches are scanned only once.
    """
    monthly_df = (
        matches_df.filter(F.isnotnull("opponent"))
        .groupBy("opponent", truncate_to_month("date").alias("month"))
        .agg(
            row_count("matches"),
            F.hll_sketch_agg("team_id", _DISTINCT_PRECISION).alias("teams"),
        )
    )
    periods = F.array(
        F.left(F.col("month").cast("string"), F.lit(len("YYYY-MM"))), F.lit("all")
    )
    return (
        monthly_df.withColumn("period", F.explode(F.array_compact(periods)))
        .groupBy("opponent", "period")
        .agg(
            F.sum("matches").alias("matches"),
            F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("teams"),
        )
    )


def approx_common_matchups(
    matches_df: DataFrame, min_share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find the (opponent, map) pairs that account for at least ``min_share`` of all matches.

    Counts come from a fixed-size frequent-items sketch. It never undercounts, and overcounts by at
    most ``error * total``, so there are no false negatives.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and share")
    top_k = math.ceil(1 / (min_share - error))
    items_tracked = math.ceil(_FREQUENCY_ERROR / error)
    sketch_df = (
        matches_df.filter(F.isnotnull("opponent") & F.isnotnull("map"))
        .select(F.to_json(F.array("opponent", "map")).alias("matchup"))
        .agg(
            F.expr(
                f"approx_top_k(matchup, {top_k}, {max(items_tracked, top_k)})"
            ).alias("top"),
            row_count("total"),
        )
    )
    return (
        sketch_df.select(F.inline("top"), "total")
        .filter(F.col("count") / F.col("total") >= min_share)
        .withColumn("names", F.from_json("item", "array<string>"))
        .selectExpr(
            "names[0] AS opponent", "names[1] AS map", "count AS matches", "total"
        )
    )
