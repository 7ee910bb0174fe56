"""Data quality checks for unparseable values, inconsistencies, duplicates and sequence gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.parsing import (
    is_blank,
    parse_count,
    parse_date,
    parse_flag,
    parse_result,
    parse_venue,
)
from formbook.functions.results import is_loss, is_win, row_count
from formbook.operators.cleaning import COUNT_COLUMNS, normalize
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_preceding_aggregates
from formbook.sources.schemas import GOAL_COLUMNS, RAW_COLUMNS, SHOT_COLUMNS

_PARSERS = {
    "date": parse_date,
    "home_or_away": parse_venue,
    "win_or_loss": parse_result,
    "ot": parse_flag,
}


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the null, blank, parseable and unparseable values in each parsed column.

    Values are aggregated first so that each distinct string is parsed only once.
    """
    column_names = [*_PARSERS, *COUNT_COLUMNS]
    column = F.col("column_name")
    value = F.col("value")
    frequency = F.col("rows")
    value_counts = (
        raw_df.unpivot([], column_names, "column_name", "value")
        .groupBy(column, value)
        .agg(row_count("rows"))
    )
    # Add a zero-count row per column so that every column is reported even for an empty table.
    zero_counts = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(column_names)), F.lit(None).cast("string"), F.lit(0)
    )
    is_parseable = F.coalesce(
        *(
            F.when(column == name, parse("value").isNotNull())
            for name, parse in _PARSERS.items()
        ),
        parse_count("value").isNotNull(),
    )
    parse_status = (
        F.when(value.isNull(), "absent")
        .when(is_blank("value"), "blank")
        .when(is_parseable, "readable")
        .otherwise("unreadable")
    )
    is_unparseable = F.col("verdict") == "unreadable"
    return (
        value_counts.union(zero_counts)
        .withColumn("verdict", parse_status)
        .groupBy(column)
        .agg(
            *(
                F.sum(F.when(F.col("verdict") == status, frequency).otherwise(0)).alias(
                    status
                )
                for status in ("absent", "blank", "readable", "unreadable")
            ),
            F.count_if(is_unparseable).alias("unreadable_values"),
            F.min(F.when(is_unparseable, F.struct(-frequency, value)))["value"].alias(
                "top_unreadable"
            ),
            F.max(F.when(is_unparseable, frequency).otherwise(0)).alias("top_count"),
        )
    )


def check_consistency(raw_df: DataFrame) -> DataFrame:
    """Normalize entries, listing violations in ``rules`` and keeping original values in ``raw``.

    A comparison with a null value does not count as a violation.
    """
    scored = F.col("goals_for")
    conceded = F.col("goals_against")
    # Cast to decimal so that the sum of two very large counts cannot overflow.
    player_goals = F.col("player_1_goals").cast("decimal(20, 0)") + F.col(
        "player_2_goals"
    )
    violations = {
        "result_vs_goals": (is_win() & (scored <= conceded))
        | (is_loss() & (scored >= conceded)),
        "player_goals": player_goals != scored,
        "goals_over_shots": (scored > F.col("shots_for"))
        | (conceded > F.col("shots_against")),
        "negative_count": F.least(*GOAL_COLUMNS, *SHOT_COLUMNS) < 0,
    }
    violated_rules = F.array(
        *(
            F.when(condition, name).otherwise("")
            for name, condition in violations.items()
        )
    )
    matches = normalize(raw_df.withColumn("raw", F.struct(*RAW_COLUMNS)))
    return matches.withColumn("rules", F.array_remove(violated_rules, ""))


def get_latest_entries(matches: DataFrame) -> DataFrame:
    """Deduplicate entries, keeping the most recently logged one for each game.

    Games are keyed by team, tournament and game number. An entry missing either number is treated
    as a separate game. ``entries`` counts distinct entries, ``deliveries`` counts all rows including
    redeliveries, and ``conflicting`` flags a game recorded as both a win and a loss.
    """
    game_keys = ("team_id", "tournament_no", "game_no")
    detail_cols = ("date", "opponent", "result")
    entries = matches.groupBy(*game_keys, "logged_at", "match_id", *detail_cols).count()
    fallback_key = F.when(
        F.isnull("tournament_no") | F.isnull("game_no"), F.col("match_id")
    )
    return (
        entries.groupBy(*game_keys, fallback_key)
        .agg(
            F.max(F.struct("logged_at", "match_id", *detail_cols)).alias("latest"),
            row_count("entries"),
            F.sum("count").alias("deliveries"),
            ((F.count_if(is_win()) > 0) & (F.count_if(is_loss()) > 0)).alias(
                "conflicting"
            ),
        )
        .select(
            "latest.match_id",
            *game_keys,
            *(f"latest.{name}" for name in detail_cols),
            "entries",
            "deliveries",
            "conflicting",
        )
    )


def missing_games(log: MatchLog) -> DataFrame:
    """Find gaps in each tournament's game numbers, from 1 up to the highest logged number.

    Gaps are computed as ranges between adjacent logged numbers, without enumerating missing ones.
    """
    game_no = F.col("game_no")
    logged_games = (
        log.rows.select(*log.by, "tournament_no", game_no)
        .filter(F.isnotnull("tournament_no") & (game_no >= 1))
        .distinct()
    )
    with_previous = with_preceding_aggregates(
        logged_games,
        log.groups,
        [game_no],
        maxima={"previous": game_no},
        within=["tournament_no"],
    )
    gap_start = F.coalesce("previous", F.lit(0)) + 1
    return with_previous.filter(gap_start < game_no).select(
        *log.by,
        "tournament_no",
        gap_start.alias("first_missing"),
        (game_no - 1).alias("last_missing"),
        (game_no - gap_start).alias("missing_games"),
    )
