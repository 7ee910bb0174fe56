"""Detect groups that are too large for one task ("long" groups) and split them into segments.

Aggregations tolerate key skew because they partially aggregate before the shuffle. Order-dependent
operations do not: a window sends the whole group to one task. These operations use ``Groups`` to
isolate the long groups, process their ordered segments in parallel, and then merge the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.joins import broadcast_if_small, join_null_safe
from formbook.operators.tasks import get_required_partitions
from formbook.sources.sizes import SHUFFLE_PARTITIONS_SETTING, get_source_row_count
from formbook.sources.workspace import checkpoint, checkpoint_table

ROWS_PER_TASK_SETTING = "spark.formbook.rowsPerTask"
# Bounded by memory: a task's sorts use up to 500 bytes per match, or about 250 MB in total.
DEFAULT_ROWS_PER_TASK = 500_000
SEGMENT = "_segment"

# Expected sample count for a group at the row limit, giving a size estimation error of about 3%.
_EXPECTED_SAMPLES_AT_LIMIT = 1000
# Keep segments well below the limit: boundaries are approximate, and several can share a task.
_SEGMENTS_PER_LIMIT = 4
# Use smaller segments when spare shuffle partitions are available, to increase parallelism.
_SMALL_SEGMENT_ROWS = 250_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows of one group that order-dependent operations send to one task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


class _GroupSizeStats(NamedTuple):
    """Estimated row counts for all groups and for long groups, plus the long groups' keys."""

    size: float = 0
    long_size: float = 0
    long_keys: DataFrame | None = None


class Groups:
    """Size estimates and skew handling for a table grouped by the ``by`` columns.

    Sizes are estimated once, on first use, from the key columns only, and determine partitioning.
    An instance can be reused for any table derived from ``rows`` whose groups are no larger.

    Args:
        find_long_keys: Callback returning the long groups' keys, used instead of counting ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        find_long_keys: Callable[[], DataFrame | None] | None = None,
    ) -> None:
        self.by = tuple(by)
        self._rows = rows
        self._find_long = find_long_keys

    def of_at_most(self, max_rows: int) -> Groups:
        """Return the groups for a derived table with at most ``max_rows`` rows per group."""
        fits_in_task = max_rows <= rows_per_task(self._rows.sparkSession)
        return Groups(self._rows, self.by, lambda: None) if fits_in_task else self

    def of_values(self, *columns: str) -> Groups:
        """Return the groups for an aggregate with one row per value of any one of ``columns``."""

        def find_high_cardinality_keys() -> DataFrame | None:
            if not self.any_long:
                return None
            _, long_rows = self.separate(self._rows.select(*{*self.by, *columns}))
            max_cardinality = F.array_max(
                F.array(F.lit(1), *map(F.approx_count_distinct, columns))
            )
            return self._keys_where(
                long_rows, max_cardinality > rows_per_task(long_rows.sparkSession)
            )

        has_columns = set(columns) <= set(self._rows.columns)
        return (
            Groups(self._rows, self.by, find_high_cardinality_keys)
            if has_columns
            else self
        )

    @cached_property
    def _census(self) -> _GroupSizeStats:
        if self._find_long is not None:
            return _GroupSizeStats(long_keys=self._find_long())
        limit = rows_per_task(self._rows.sparkSession)
        if (source_row_count := get_source_row_count(self._rows)) <= limit:
            return _GroupSizeStats(source_row_count)
        fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / limit)
        sample = self._rows.select(*self.by).sample(fraction=fraction, seed=0)
        sample_counts = checkpoint(
            sample.groupBy(*self.by).agg(F.count("*").alias("_seen"))
        )
        is_long = F.col("_seen") > limit * fraction
        total_count, long_count = sample_counts.agg(
            F.sum("_seen"), F.sum(F.when(is_long, F.col("_seen")))
        ).first()
        if not long_count:
            return _GroupSizeStats((total_count or 0) / fraction)
        keys = checkpoint(
            sample_counts.select(*self.by, is_long.alias("_long")).filter("_long")
        )
        return _GroupSizeStats(
            total_count / fraction, long_count / fraction, broadcast_if_small(keys)
        )

    @property
    def _long_keys(self) -> DataFrame | None:
        return self._census.long_keys

    def _keys_where(self, rows: DataFrame, is_long: Column) -> DataFrame | None:
        keys = checkpoint(
            rows.groupBy(*self.by).agg(is_long.alias("_long")).filter("_long")
        )
        return None if keys.isEmpty() else broadcast_if_small(keys)

    @property
    def any_long(self) -> bool:
        """Whether any group exceeds the per-task row limit."""
        return self._long_keys is not None

    @property
    def size(self) -> float:
        """Estimated total row count, or 0 if ``find_long_keys`` is used instead of counting."""
        return self._census.size

    @property
    def partitions(self) -> int | None:
        """Number of partitions needed for all groups; see ``get_required_partitions``."""
        return get_required_partitions(self._rows.sparkSession, self.size)

    @property
    def segment_partitions(self) -> int | None:
        """Number of partitions for long groups' segments, with headroom because each is large."""
        return get_required_partitions(
            self._rows.sparkSession, 2 * self._census.long_size
        )

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the short groups' rows and the long groups' rows. Requires ``any_long``."""
        return (
            join_null_safe(rows, self._long_keys, self.by, "left_anti"),
            join_null_safe(rows, self._long_keys, self.by, "left_semi"),
        )

    def split(
        self, rows: DataFrame, order_by: Sequence[Column | str]
    ) -> tuple[DataFrame, DataFrame]:
        """Checkpoint ``rows`` to avoid recomputation, then apply ``separate`` and ``segmented``."""
        short_rows, long_rows = self.separate(checkpoint_table(rows))
        return short_rows, self.segmented(long_rows, order_by)

    def segmented(self, rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Checkpoint long groups' rows with a ``SEGMENT`` number that increases with ``order_by``.

        Ties may be split across segments, so even large runs of duplicates are distributed.
        """
        rows_with_id = rows.withColumn("_row", F.monotonically_increasing_id())
        return self._cut(checkpoint_table(rows_with_id), order_by)

    def _cut(
        self, rows_with_id: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        # Row IDs and range boundaries are nondeterministic. Each is checkpointed before anything
        # depends on it, which makes retries safe.
        spark = rows_with_id.sparkSession
        row_count = rows_with_id.count()
        target_parallelism = min(
            row_count / _SMALL_SEGMENT_ROWS,
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        )
        num_segments = math.ceil(
            max(
                row_count * _SEGMENTS_PER_LIMIT / rows_per_task(spark),
                target_parallelism,
            )
        )
        if num_segments <= 1:
            return rows_with_id.withColumn(SEGMENT, F.lit(0)).drop("_row")
        partitioned = rows_with_id.repartitionByRange(
            num_segments, *self.by, *order_by, "_row"
        )
        return checkpoint_table(
            partitioned.withColumn(SEGMENT, F.spark_partition_id()).drop("_row")
        )
