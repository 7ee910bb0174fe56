"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 1024 * 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from ``left`` only.

    Unless one side is broadcast, both are shuffled immediately before the join, even if ``right``
    was just grouped by the same keys. This lets adaptive query execution split skewed partitions.
    """
    right_key_aliases = {name: f"_right_{name}" for name in on}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), F.expr(join_condition), how
    ).drop(*right_key_aliases.values())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a materialized table and, if it is small, add a broadcast hint to avoid a shuffle."""
    size_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(rows) if (size_bytes or 0) <= BROADCAST_BYTES else rows
