"""Brier scores and reliability tables for measuring forecast calibration.

These functions take *pairs*: any DataFrame with a probability ``p`` and an outcome ``y``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.parsing import is_finite
from formbook.functions.probability import (
    OUT_OF_RANGE_BIN,
    bin_edge,
    bin_index,
    bin_label,
    squared_error,
)
from formbook.functions.results import outcome, row_count
from formbook.functions.rounding import round_decimal
from formbook.functions.sql import columns
from formbook.operators.groups import Groups
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_preceding_aggregates
from formbook.sources.workspace import checkpoint

# Squared error scaled by a million, which is an integer for a forecast with three decimal places.
SQUARED_ERROR_MILLIONTHS = "(p * 1000 - y * 1000) * (p * 1000 - y * 1000)"


def _is_valid() -> Column:
    return is_finite("p") & is_finite("y")


def filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pairs in which neither value is null, NaN or infinite."""
    return pairs.filter(_is_valid())


def filter_binary_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pairs with a probability in [0, 1] and an outcome of exactly 0 or 1."""
    return pairs.filter(
        F.col("p").between(0, 1) & ((F.col("y") == 0) | (F.col("y") == 1))
    )


def to_forecast_outcome_pairs(log: MatchLog) -> DataFrame:
    """Convert matches to pairs of ``p_win_pre`` and outcome. Pairs missing either are invalid."""
    return log.rows.withColumns(
        {"p": F.col("p_win_pre").try_cast("double"), "y": outcome()}
    )


def rounded_brier(error_sum: str, n: str) -> Column:
    """Return the Brier score from the summed ``SQUARED_ERROR_MILLIONTHS`` of ``n`` pairs.

    The score is rounded to four decimal places. A rounding tie can only occur when the sum is an
    integer, so floating-point noise is removed from the sum first.
    """
    return F.expr(f"rint(try_divide(round({error_sum}, 4), {n} * 100)) / 1e4 AS brier")


def compute_brier_scores(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's Brier score over its ``n`` valid pairs; the rest count as ``skipped``."""
    error = F.when(_is_valid(), squared_error(F.col("p"), F.col("y")))
    return pairs.groupBy(*by).agg(
        F.count(error).alias("n"),
        F.count_if(error.isNull()).alias("skipped"),
        F.avg(error).alias("brier"),
    )


def compute_rounded_brier_scores(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's valid pair count ``n`` and Brier score to four decimal places.

    The score is null for a group with no valid pairs.
    """
    return (
        pairs.withColumn("error", F.when(_is_valid(), F.expr(SQUARED_ERROR_MILLIONTHS)))
        .groupBy(*by)
        .agg(F.count("error").alias("n"), rounded_brier("sum(error)", "count(error)"))
    )


def reliability(pairs: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Compare forecasts with outcomes in equal-width bins, for each group with a valid pair.

    Empty bins are kept, with null means. Forecasts outside [0, 1] get an extra row with null edges.
    A positive ``gap`` means that the forecasts were too low. Every row also includes the group's
    ``brier`` score.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    non_empty_bins = (
        filter_valid_pairs(pairs)
        .groupBy(*by, bin_index(F.col("p"), bins).alias("bin_idx"))
        .agg(
            row_count("n"),
            F.expr("avg(p * 1000) / 1000 AS mean_p"),
            F.avg("y").alias("emp_rate"),
            F.expr(f"sum({SQUARED_ERROR_MILLIONTHS}) AS error"),
        )
    )
    entry = F.struct("bin_idx", F.struct("n", "mean_p", "emp_rate"))
    groups = non_empty_bins.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(entry)).alias("filled"),
        rounded_brier("sum(error)", "sum(n)"),
    )

    index = F.col("bin_idx")
    in_range = index != OUT_OF_RANGE_BIN
    bin_stats = F.try_element_at("filled", index)
    low, high = (F.when(in_range, bin_edge(edge, bins)) for edge in (index, index + 1))
    return (
        groups.withColumn(
            "bin_idx", F.expr(f"explode(sequence({OUT_OF_RANGE_BIN}, {bins - 1}))")
        )
        .filter(in_range | bin_stats.isNotNull())
        .select(
            *by,
            index,
            bin_label(low, high).alias("bin"),
            low.alias("bin_lo"),
            high.alias("bin_hi"),
            F.coalesce(bin_stats["n"], F.lit(0)).alias("n"),
            bin_stats["mean_p"].alias("mean_p"),
            bin_stats["emp_rate"].alias("emp_rate"),
            (bin_stats["emp_rate"] - bin_stats["mean_p"]).alias("gap"),
            "brier",
        )
    )


def compute_quantile_reliability(
    pairs: DataFrame, groups: Groups, bins: int = 10
) -> DataFrame:
    """Compare forecasts with outcomes in equal-frequency bins with exact quantile edges.

    Duplicate edges are merged, so equal forecasts always share a bin. Empty bins keep their index
    but are not returned. All statistics are derived from the counts of the distinct forecasts.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    value_counts = checkpoint(
        filter_valid_pairs(pairs)
        .groupBy(*groups.by, "p")
        .agg(row_count("n"), F.sum("y").alias("wins"))
    )
    edges_below = F.size(F.filter("edges", lambda edge: edge["floor"] < F.col("p")))
    index = F.col("bin_idx")
    low, high = (F.get("edges", edge)["value"] for edge in (index, index + 1))
    return (
        join_null_safe(
            value_counts, _compute_quantile_edges(value_counts, groups, bins), groups.by
        )
        .withColumn("bin_idx", F.greatest(edges_below - 1, F.lit(0)))
        .groupBy(
            *groups.by,
            index,
            low.alias("bin_lo"),
            F.coalesce(high, low).alias("bin_hi"),
        )
        .agg(
            F.sum("n").alias("n"),
            round_decimal("sum(p * 1000 * n) / (sum(n) * 1e3)", 3).alias("p_mean"),
            round_decimal("sum(wins) / sum(n)", 3).alias("win_rate"),
        )
    )


def _compute_quantile_edges(
    value_counts: DataFrame, groups: Groups, bins: int
) -> DataFrame:
    """Return each group's sorted, distinct quantile edges.

    An edge's ``floor`` is the largest forecast at or below it. A forecast exceeds an edge exactly
    when it exceeds that floor, so bins are assigned without comparing against interpolated values.
    """
    p, n = F.col("p"), F.col("n")
    ranked = with_preceding_aggregates(
        value_counts, groups, [p], sums={"below": n}, maxima={"previous": p}
    )
    ranked = with_preceding_aggregates(ranked, groups, [p.desc()], sums={"above": n})

    # Edge i has zero-based rank i * last_rank / bins. Each value is assigned the edges after the
    # previous value, up to its own last occurrence. Integer arithmetic keeps the comparisons exact.
    edge_range = {
        "first_edge": f"if(below = 0, 0, (below - 1) * {bins} DIV last_rank + 1)",
        "last_edge": f"if(above = 0, {bins}, (below + n - 1) * {bins} DIV last_rank)",
    }
    edge_sql = """
        if(short_by > 0,
            struct(previous AS floor, p - (p - previous) * short_by AS value),
            struct(p AS floor, p AS value))"""
    return (
        ranked.withColumn("last_rank", F.expr("below + n + above - 1"))
        .withColumns(columns(edge_range))
        .filter("first_edge <= last_edge")
        .withColumn("edge", F.expr("explode(sequence(first_edge, last_edge))"))
        .withColumn("short_by", F.expr(f"(below * {bins} - edge * last_rank) / {bins}"))
        .groupBy(*groups.by)
        .agg(F.expr(f"sort_array(collect_set({edge_sql})) AS edges"))
    )
