"""Streaming jobs that process match entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.concurrency import run_concurrently
from formbook.functions.dates import truncate_to_day
from formbook.functions.elo import DEFAULT_RULE, EloRule
from formbook.functions.results import (
    is_favored_loss,
    is_underdog_win,
    losses,
    row_count,
    total,
    total_of_totals,
    wins,
)
from formbook.operators.cleaning import normalize_available_columns
from formbook.operators.form import FORM_MATCHES, scouting
from formbook.operators.leagues import with_league
from formbook.operators.match_log import CHRONOLOGY, MatchLog
from formbook.operators.ratings import (
    FINAL_RATINGS_SCHEMA,
    RATED_ENTITY_KEYS,
    final_ratings,
    rate,
)
from formbook.operators.records import record_rates, record_totals
from formbook.sources.schemas import CLEANED_FIELDS, GOAL_COLUMNS
from formbook.sources.stored_table import StoredTable
from formbook.sources.workspace import checkpoint_table
from formbook.streaming.job import StreamJob, deduplicate_by_key, store_batches

# The match entry columns that every job reads.
ENTRY_COLUMNS = ("match_id", "team_id", "logged_at", "win_or_loss")
_GOALS = ("goals_for", "goals_against")


def deduplicate_entries(entries_df: DataFrame) -> DataFrame:
    """Deduplicate entries on ``match_id`` and normalize their columns."""
    return normalize_available_columns(deduplicate_by_key(entries_df, "match_id"))


class MatchIngest(StreamJob):
    """Appends deduplicated, normalized match entries to a Parquet table."""

    reads = {"match_log": ["*"]}
    _SCHEMA = (
        f"match_id bigint, team_id bigint, logged_at timestamp_ntz, {CLEANED_FIELDS}"
    )

    def writer(self, entries_df: DataFrame) -> DataStreamWriter:
        matches_df = deduplicate_entries(entries_df)
        return matches_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/matches"
        )

    def table(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/matches")


class OpponentRecords(StreamJob):
    """Maintains each team's record against each opponent. Duplicates are counted, as in reports."""

    reads = {"match_log": [*ENTRY_COLUMNS, "opponent", *GOAL_COLUMNS]}
    _SCHEMA = """
        team_id bigint, opponent string, games bigint, wins bigint, losses bigint, goals_for bigint,
        goals_against bigint, player_1_goals bigint, player_2_goals bigint, goal_diff bigint,
        win_pct double, p1_goal_pct double, p2_goal_pct double, last_logged_at timestamp_ntz
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key = ["team_id", "opponent"]
        self._records = StoredTable(spark, f"{folder}/records", self._SCHEMA, key)

    def writer(self, entries_df: DataFrame) -> DataStreamWriter:
        records_df = (
            normalize_available_columns(entries_df.filter(F.isnotnull("opponent")))
            .groupBy("team_id", "opponent")
            .agg(*record_totals(), F.max("logged_at").alias("last_logged_at"))
            .withColumns(record_rates())
        )
        return store_batches(records_df, self._records.replace, mode="update")

    def table(self) -> DataFrame:
        return self._records.read()


class LiveRatings(StreamJob):
    """Rates each match once, in arrival order, and flags upsets. The output is append-only.

    Ratings are persisted between batches in a stored table rather than in per-team streaming state.
    Each batch is therefore rated like any other match log, and one high-volume team does not cause
    a straggler.
    """

    reads = {"match_log": [*ENTRY_COLUMNS, "opponent", "home_or_away", *_GOALS]}
    _SCHEMA = """
        match_id bigint, team_id bigint, seq bigint, opponent string, result string, elo_pre double,
        elo_post double, opp_elo_pre double, opp_elo_post double, p_win_pre double
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: EloRule = DEFAULT_RULE
    ) -> None:
        super().__init__(spark, folder)
        self._rule = rule
        self._matches = StoredTable(spark, f"{folder}/matches", self._SCHEMA)
        self._ratings = self.table_by_team(
            "ratings", FINAL_RATINGS_SCHEMA, RATED_ENTITY_KEYS
        )

    def writer(self, entries_df: DataFrame) -> DataStreamWriter:
        return store_batches(deduplicate_entries(entries_df), self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        match_log = MatchLog.ordered(batch_df, ["team_id"], ["logged_at", "match_id"])
        previous_ratings_df = self._ratings.read_for(batch_df, batch_id)
        rated_log = rate(
            match_log,
            self._rule,
            keep=["match_id", "opponent", "result"],
            openings=previous_ratings_df,
        )
        stored_log = rated_log.with_rows(self._matches.append(rated_log.rows, batch_id))
        self._ratings.replace(final_ratings(stored_log), batch_id)

    def table(self) -> DataFrame:
        return self._matches.read().select(
            "match_id",
            "team_id",
            F.col("seq").alias("arrival_no"),
            "elo_pre",
            "elo_post",
            "opp_elo_post",
            "p_win_pre",
            (is_favored_loss() | is_underdog_win()).alias("upset"),
        )


class LiveScouting(StreamJob):
    """Maintains each team's scouting table, handling late and out-of-order matches.

    Only a team's latest ``num_matches`` matches are kept as state, since an older match can never
    re-enter that window.
    """

    reads = {"match_log": [*ENTRY_COLUMNS, "opponent", *CHRONOLOGY]}
    _MATCH_SCHEMA = """
        team_id bigint, date timestamp_ntz, tournament_no bigint, game_no bigint, match_id bigint,
        opponent string, result string
    """
    _SCHEMA = """
        team_id bigint, position bigint, opponent string, n bigint, wins bigint, win_pct double,
        last_result string, last_date timestamp_ntz
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_matches: int = FORM_MATCHES
    ) -> None:
        super().__init__(spark, folder)
        self._count = num_matches
        self._last = self.table_by_team("last_matches", self._MATCH_SCHEMA)
        self._scouting = StoredTable(
            spark, f"{folder}/scouting", self._SCHEMA, ["team_id"]
        )

    def writer(self, entries_df: DataFrame) -> DataStreamWriter:
        return store_batches(
            normalize_available_columns(entries_df).select(*self._last.columns),
            self._store,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._last.read_for(batch_df, batch_id)
        match_log = MatchLog.of(batch_df.unionByName(existing_df))
        latest_matches_df = checkpoint_table(match_log.last_matches(self._count))
        run_concurrently(
            self.spark,
            lambda: self._last.replace(latest_matches_df, batch_id),
            lambda: self._scouting.replace(
                scouting(match_log, self._count, latest_matches_df), batch_id
            ),
        )

    def table(self) -> DataFrame:
        return self._scouting.read()


class DailyLeagueResults(StreamJob):
    """Aggregates each league's results, goals and late entries by the day they were logged.

    Each batch is pre-aggregated by team and day before the league lookup, then merged into the
    stored totals for the affected days.
    """

    reads = {"match_log": [*ENTRY_COLUMNS, "date", "ot", *_GOALS]}
    lookups = ("teams",)
    _DAY = ("league", "day")
    _FIGURES = (
        "matches",
        "wins",
        "losses",
        "overtime_games",
        "goals_for",
        "goals_against",
        "late_entries",
    )

    def __init__(self, spark: SparkSession, folder: str, teams: DataFrame) -> None:
        super().__init__(spark, folder)
        self._teams = teams
        schema = "league string, day date, " + ", ".join(
            f"{name} bigint" for name in self._FIGURES
        )
        self._days = StoredTable(spark, f"{folder}/days", schema, self._DAY)

    def writer(self, entries_df: DataFrame) -> DataStreamWriter:
        return store_batches(deduplicate_entries(entries_df), self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        logged_day = truncate_to_day("logged_at")
        team_totals_df = batch_df.groupBy("team_id", logged_day.alias("day")).agg(
            row_count("matches"),
            wins(),
            losses(),
            F.count_if("ot").alias("overtime_games"),
            total("goals_for"),
            total("goals_against"),
            F.count_if(F.datediff(logged_day, truncate_to_day("date")) > 1).alias(
                "late_entries"
            ),
        )
        increments_df = with_league(team_totals_df, self._teams)
        league_totals_df = (
            increments_df.unionByName(
                self._days.read(batch_id), allowMissingColumns=True
            )
            .groupBy(*self._DAY)
            .agg(
                *map(total_of_totals, self._FIGURES),
                F.count("team_id").alias("additions"),
            )
        )
        self._days.replace(league_totals_df.filter(F.col("additions") > 0), batch_id)

    def table(self) -> DataFrame:
        return self._days.read()


class PlaySessions(StreamJob):
    """Sessionizes each team's matches, splitting on gaps longer than ``gap_minutes``.

    Spark's session windows only emit once a watermark has closed them. This job also exposes open
    sessions, and a late match can still merge two stored sessions.
    """

    reads = {"match_log": [*ENTRY_COLUMNS, *_GOALS]}
    _FIGURES = ("matches", "wins", "losses", "goal_diff")
    _SCHEMA = """
        team_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
        matches bigint, wins bigint, losses bigint, goal_diff bigint
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self._pause_seconds = 60 * gap_minutes
        self._sessions = self.table_by_team("sessions", self._SCHEMA)

    def writer(self, entries_df: DataFrame) -> DataStreamWriter:
        return store_batches(deduplicate_entries(entries_df), self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Matches in the same gap-sized time bucket always share a session. Pre-aggregating them
        # bounds a team's rows in the window below by elapsed time rather than by match count.
        elapsed = F.col("logged_at") - F.expr("timestamp_ntz'0001-01-01'")
        time_bucket = F.floor(elapsed.cast("long") / self._pause_seconds)
        bucket_totals_df = batch_df.groupBy("team_id", time_bucket.alias("slot")).agg(
            F.min("logged_at").alias("session_start"),
            F.max("logged_at").alias("session_end"),
            row_count("matches"),
            wins(),
            losses(),
            total("goal_diff"),
        )
        existing_df = self._sessions.read_for(batch_df, batch_id)

        max_gap = F.make_dt_interval(secs=F.lit(self._pause_seconds))
        team_window = Window.partitionBy("team_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            team_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = (
            bucket_totals_df.drop("slot")
            .unionByName(existing_df)
            .withColumn(
                "after_pause", F.col("session_start") - max_previous_end > max_gap
            )
            .withColumn("session", F.count_if("after_pause").over(team_window))
            .groupBy("team_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *map(total_of_totals, self._FIGURES),
            )
        )
        self._sessions.replace(sessions_df, batch_id)

    def table(self) -> DataFrame:
        return self._sessions.read()
