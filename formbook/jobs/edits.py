"""Apply inserts, updates and deletes to stored matches and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.elo import DEFAULT_RULE, EloRule
from formbook.functions.parsing import is_one_of
from formbook.operators.cleaning import normalize
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ratings import (
    FINAL_RATINGS_SCHEMA,
    RATING_INPUTS,
    final_ratings,
    rate,
)
from formbook.sources.schemas import RAW_COLUMNS, RAW_FIELDS, TABLE_SCHEMAS
from formbook.sources.stored_table import StoredTable
from formbook.sources.workspace import checkpoint_table

EDIT_KINDS = ("upsert", "delete")


def _is_valid_edit() -> Column:
    return F.coalesce(is_one_of("edit_kind", EDIT_KINDS), F.lit(False))


def get_latest_edits(edits: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid edit per match, replacing ``edit_kind`` with a ``deleted`` flag.

    Args:
        extra_keys: Columns to group by in addition to ``match_id``.
    """
    is_deleted = is_one_of("edit_kind", ["delete"]).alias("deleted")
    max_edit = F.max(
        F.struct("edited_at", "edit_id", is_deleted, "team_id", *RAW_COLUMNS)
    )
    latest_edits = (
        edits.filter(_is_valid_edit())
        .groupBy("match_id", *extra_keys)
        .agg(max_edit.alias("edit"))
    )
    return latest_edits.select("match_id", "edit.*")


class MatchStore:
    """Raw match table with one row per match, updated by merging change feeds.

    Stores the latest edit for each match, including tombstones for deletes, so overlapping,
    replayed or out-of-order feeds produce the same result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"""
            match_id bigint, team_id bigint, origin string, changed_at timestamp_ntz, {RAW_FIELDS},
            edit_id bigint, deleted boolean
        """
        self._matches = StoredTable(
            spark, f"{folder}/matches", schema, key=["match_id"]
        )
        self._unknown_edits = StoredTable(
            spark,
            f"{folder}/unknown_edits",
            TABLE_SCHEMAS["match_edits"],
            key=["edit_id"],
        )

    def load(self, match_log: DataFrame) -> None:
        """Initialize the table from the deduplicated match log. No-op if already loaded."""
        deduped = match_log.select(
            "match_id", "team_id", F.col("logged_at").alias("changed_at"), *RAW_COLUMNS
        ).distinct()
        initial_metadata = {
            "origin": F.lit("logged"),
            "edit_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
        }
        self._matches.replace(deduped.withColumns(initial_metadata), version=0)

    def merge(self, edits: DataFrame) -> None:
        """Merge a change feed. Each edit supersedes the original record and any earlier edits."""
        invalid_edits = edits.filter(~_is_valid_edit()).distinct()
        self._unknown_edits.replace(invalid_edits, self._unknown_edits.next_version())

        existing = self._matches.read().selectExpr(
            "match_id",
            "origin AS was",
            "struct(changed_at AS edited_at, edit_id) AS last_edit",
        )
        changes = (
            get_latest_edits(edits)
            .join(existing, "match_id", "left")
            .filter(
                "was IS NULL OR was = 'logged' OR struct(edited_at, edit_id) > last_edit"
            )
            .withColumn(
                "origin",
                F.expr("if(was IN ('logged', 'updated'), 'updated', 'inserted')"),
            )
            .withColumnRenamed("edited_at", "changed_at")
        )
        self._matches.replace(changes, self._matches.next_version())

    def matches(self) -> DataFrame:
        """Return the current matches. ``origin`` is ``logged``, ``updated`` or ``inserted``."""
        return self._matches.read().filter(~F.col("deleted")).drop("edit_id", "deleted")

    def quarantined_edits(self) -> DataFrame:
        """Return edits quarantined because their ``edit_kind`` is not in ``EDIT_KINDS``."""
        return self._unknown_edits.read()


class CorrectedRatings:
    """Stored final ratings, recomputed for teams affected by match log corrections.

    Baseline ratings from the uncorrected log are written once and never modified. Each correction
    stores the teams affected by the full edit history and their ratings, which override the
    baseline. A team whose only edit was undone therefore reverts to its baseline.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: EloRule = DEFAULT_RULE
    ) -> None:
        self._baseline = StoredTable(spark, f"{folder}/baseline", FINAL_RATINGS_SCHEMA)
        # Each affected team also gets a marker row of nulls, in case it has no matches left.
        self._corrections = StoredTable(
            spark, f"{folder}/corrections", FINAL_RATINGS_SCHEMA
        )
        self._rule = rule

    def load(self, match_log: DataFrame) -> None:
        """Store baseline ratings from the uncorrected log. No-op if already loaded."""
        if not self._baseline.versions():
            self._baseline.overwrite(self._rate(match_log), version=0)

    def correct(self, match_log: DataFrame, edits: DataFrame) -> DataFrame:
        """Recompute ratings for teams affected by ``edits``, which must be the full edit history.

        A match reassigned between teams affects both. Returns each affected team's match count
        and rating before and after the edits.
        """
        latest_edits = checkpoint_table(get_latest_edits(edits))
        columns = ["match_id", "team_id", *RAW_COLUMNS]
        upserts = latest_edits.filter("NOT deleted").select(*columns)
        original_matches = match_log.join(latest_edits, "match_id", "left_semi").select(
            *columns
        )
        affected_teams = checkpoint_table(
            original_matches.union(upserts).select("team_id").distinct()
        )
        affected_logs = join_null_safe(
            match_log, affected_teams, ["team_id"], "left_semi"
        )
        unedited_matches = affected_logs.join(
            latest_edits, "match_id", "left_anti"
        ).select(*columns)
        corrected_ratings = self._rate(unedited_matches.union(upserts)).unionByName(
            affected_teams, allowMissingColumns=True
        )
        self._corrections.overwrite(corrected_ratings, self._corrections.next_version())

        def read_team_ratings(table: StoredTable, alias: str) -> DataFrame:
            focal_ratings = table.read().filter("is_focal")
            return focal_ratings.selectExpr(
                "team_id", f"struct(seq, rating) AS {alias}"
            )

        return (
            affected_teams.join(
                read_team_ratings(self._baseline, "before"), "team_id", "left"
            )
            .join(read_team_ratings(self._corrections, "after"), "team_id", "left")
            .selectExpr(
                "team_id",
                "coalesce(before.seq, 0) AS matches_before",
                "coalesce(after.seq, 0) AS matches_after",
                f"coalesce(before.rating, {self._rule.start}) AS rating_before",
                f"coalesce(after.rating, {self._rule.start}) AS rating_after",
            )
        )

    def ratings(self) -> DataFrame:
        """Return the current ``final_ratings`` for all teams."""
        corrections = self._corrections.read()
        is_marker = F.isnull("is_focal")
        unaffected = self._baseline.read().join(
            corrections.filter(is_marker), "team_id", "left_anti"
        )
        return unaffected.union(corrections.filter(~is_marker))

    def _rate(self, raw_df: DataFrame) -> DataFrame:
        log = MatchLog.of(normalize(raw_df))
        deduped = log.rows.select(*log.by, *log.order, *RATING_INPUTS).distinct()
        return final_ratings(
            rate(log.with_rows(deduped), self._rule, keep=["opponent"])
        )
