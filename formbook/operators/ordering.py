"""Skew-tolerant window operations: row numbers, running totals and ranks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.results import row_count
from formbook.operators.groups import SEGMENT, Groups, rows_per_task
from formbook.operators.joins import broadcast_if_small, join_null_safe
from formbook.operators.tasks import maybe_repartition
from formbook.sources.workspace import checkpoint, checkpoint_table

# Blocks are hash-partitioned across tasks, so several must fit in a single task.
_BLOCKS_PER_TASK = 10


def with_preceding_aggregates(
    df: DataFrame,
    groups: Groups,
    order: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    Oversized groups are windowed per segment. Each segment is then combined with the totals of
    the preceding segments, which are computed by a window over just one row per segment.

    Args:
        sums: Output column names mapped to expressions to sum. An empty frame yields 0.
        maxima: Output column names mapped to expressions to take the maximum of. An empty frame
            yields null. A struct that starts with the sort key yields the latest preceding value.
        within: Additional partition columns that subdivide the groups.
    """
    sums, maxima, keys = sums or {}, maxima or {}, [*groups.by, *within]
    if not groups.any_long:
        return _aggregate_preceding_rows(
            maybe_repartition(df, keys, groups.partitions), keys, order, sums, maxima
        )

    regular_df, oversized_df = groups.split(df, [*within, *order])
    segment_totals = oversized_df.groupBy(*keys, SEGMENT).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    offset_cols = {name: f"_carried_{name}" for name in (*sums, *maxima)}
    offsets = _aggregate_preceding_rows(
        segment_totals,
        keys,
        [SEGMENT],
        {offset_cols[name]: F.col(name) for name in sums},
        {offset_cols[name]: F.col(name) for name in maxima},
    ).drop(*offset_cols)
    regular_df = maybe_repartition(regular_df, keys, groups.partitions)
    oversized_df = maybe_repartition(
        oversized_df, [*keys, SEGMENT], groups.segment_partitions
    )
    partial_aggs = _aggregate_preceding_rows(
        oversized_df, [*keys, SEGMENT], order, sums, maxima
    )
    merged_aggs = (
        join_null_safe(
            partial_aggs,
            broadcast_if_small(checkpoint_table(offsets)),
            [*keys, SEGMENT],
        )
        .withColumns({name: F.col(name) + F.col(offset_cols[name]) for name in sums})
        .withColumns({name: F.greatest(name, offset_cols[name]) for name in maxima})
        .drop(SEGMENT, *offset_cols.values())
    )
    return _aggregate_preceding_rows(regular_df, keys, order, sums, maxima).unionByName(
        merged_aggs
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: F.coalesce(F.sum(value).over(window), F.lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(window) for name, value in maxima.items()}
    )


def with_row_number(
    df: DataFrame,
    groups: Groups,
    order: Sequence[Column | str],
    output_col: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = with_preceding_aggregates(
        df, groups, order, sums={output_col: F.lit(1)}, within=within
    )
    return numbered.withColumn(output_col, F.col(output_col) + 1)


def top_n_per_group(
    df: DataFrame,
    groups: Groups,
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle, avoiding skew.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        return with_row_number(df, groups, order, output_col).filter(
            F.col(output_col) <= n
        )
    row_number = F.row_number().over(Window.partitionBy(*groups.by).orderBy(*order))
    top_rows = df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)
    return top_rows.withColumn(output_col, F.col(output_col).cast("long"))


def with_rolling_aggregates(
    df: DataFrame,
    groups: Groups,
    position_col: str,
    window_size: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over the preceding ``window_size`` rows. Positions must be consecutive.

    If any group is oversized, groups are split into blocks by position. The last rows of each
    block are replicated into the next so that windows crossing the boundary are complete.
    """

    def apply_window(source_df: DataFrame, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(position_col)
            .rowsBetween(-window_size, -1)
        )
        return source_df.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    if not groups.any_long:
        return apply_window(df, *groups.by)
    block_size = max(window_size, rows_per_task(df.sparkSession) // _BLOCKS_PER_TASK)
    first_block, last_block = (
        F.floor((F.col(position_col) + offset) / block_size)
        for offset in (0, window_size)
    )
    blocks = df.select(
        "*", F.posexplode(F.sequence(first_block, last_block)).alias("_lent", SEGMENT)
    )
    return (
        apply_window(blocks, *groups.by, SEGMENT)
        .filter(F.col("_lent") == 0)
        .drop("_lent", SEGMENT)
    )


def with_rank(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``standing`` (rank by descending score) and ``share_below`` (fraction scoring lower).

    Only the distinct scores are sorted, and their ranks are joined back to the rows.
    """
    keys = [*by, "_everyone"]
    df = checkpoint(df.withColumn("_everyone", F.lit(True)))
    score_counts = df.groupBy(*keys, score_col).agg(row_count("tied"))
    groups = Groups(score_counts, keys)
    score_counts = with_preceding_aggregates(
        score_counts, groups, [F.desc(score_col)], sums={"above": F.col("tied")}
    )
    score_counts = with_preceding_aggregates(
        score_counts, groups, [F.asc(score_col)], sums={"below": F.col("tied")}
    )
    above = F.col("above")
    tied = F.col("tied")
    below = F.col("below")
    ranks = score_counts.select(
        *keys,
        score_col,
        (above + 1).alias("standing"),
        (below / (above + tied + below)).alias("share_below"),
    )
    return join_null_safe(df, ranks, [*keys, score_col]).drop("_everyone")
