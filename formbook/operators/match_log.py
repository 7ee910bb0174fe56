"""A DataFrame of cleaned matches with the grouping keys and sort order of its match logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.groups import Groups
from formbook.operators.ordering import top_n_per_group, with_row_number
from formbook.sources.workspace import checkpoint_table

CHRONOLOGY = ("date", "tournament_no", "game_no")


@dataclass(frozen=True)
class MatchLog:
    """A collection of independent match logs in one DataFrame.

    Attributes:
        rows: One row per match.
        groups: The grouping keys that identify each log, and which logs are oversized.
        order: The sort columns within a log, each ascending with nulls last. Undated matches
            are therefore treated as the most recent.
        declared: Optional keys of logs that exist even if they have no matches.
    """

    rows: DataFrame
    groups: Groups
    order: tuple[str, ...]
    declared: DataFrame | None = None

    @classmethod
    def of(
        cls,
        matches: DataFrame,
        by: Sequence[str] = ("team_id",),
        tiebreak: Sequence[str] = ("match_id",),
        declared: DataFrame | None = None,
    ) -> MatchLog:
        """Create a log from cleaned matches, ordered by date, tournament and game where present.

        Args:
            by: The grouping keys. If empty, all rows form a single log with ``team_id`` 0.
            tiebreak: Columns that break remaining ties, since a DataFrame has no row order.
        """
        if not by:
            matches, by = matches.withColumn("team_id", F.lit(0).cast("long")), [
                "team_id"
            ]
            declared = matches.sparkSession.range(1, numPartitions=1).toDF("team_id")
        order = [name for name in CHRONOLOGY if name in matches.columns]
        return cls(matches, Groups(matches, by), (*order, *tiebreak), declared)

    @classmethod
    def ordered(
        cls, matches: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> MatchLog:
        """Create a log with explicit sort columns, such as ``seq`` for a stored rated log."""
        return cls(matches, Groups(matches, by), tuple(order))

    @property
    def by(self) -> tuple[str, ...]:
        return self.groups.by

    def has(self, *names: str) -> bool:
        return set(names) <= set(self.rows.columns)

    def optional(self, name: str, data_type: str) -> Column:
        """Return the column ``name``, or a null literal of ``data_type`` if it is missing."""
        return F.col(name) if self.has(name) else F.lit(None).cast(data_type)

    def with_rows(self, rows: DataFrame) -> MatchLog:
        """Return a copy backed by ``rows``, a projected, filtered or reloaded form of the logs."""
        return replace(self, rows=rows)

    def stored(self) -> MatchLog:
        """Return a copy with its rows checkpointed to shared storage for reuse."""
        return self.with_rows(checkpoint_table(self.rows))

    def oldest_first(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.order]

    def newest_first(self) -> list[Column]:
        return [F.desc_nulls_first(name) for name in self.order]

    def order_key(self) -> Column:
        """Return a struct sort key that follows the match order, with nulls last."""
        pairs = (
            (F.isnull(name).alias(f"no_{name}"), F.col(name)) for name in self.order
        )
        return F.struct(*(field for pair in pairs for field in pair))

    def sequenced(self) -> MatchLog:
        """Add ``seq``, the 1-based row number of each match within its log."""
        rows = with_row_number(self.rows, self.groups, self.oldest_first(), "seq")
        return self.numbered(rows)

    def numbered(self, rows: DataFrame) -> MatchLog:
        """Return a copy backed by ``rows`` and ordered by their existing ``seq`` column."""
        return replace(self, rows=rows, order=("seq",))

    def last_matches(self, count: int) -> DataFrame:
        """Return the last ``count`` matches of each log, with ``recency`` 1 for the latest."""
        return top_n_per_group(
            self.rows, self.groups, self.newest_first(), count, "recency"
        )
