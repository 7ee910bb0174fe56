"""Win-loss records and goal shares: overall, and by opponent, map, tournament, phase or venue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.results import (
    expected_wins,
    games,
    has_result,
    is_loss,
    losses,
    or_unknown,
    row_count,
    total,
    win_rate,
    wins,
)
from formbook.functions.rounding import round_binary, round_scaled
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_row_number
from formbook.sources.schemas import GOAL_COLUMNS

# Maps each summary breakdown to its grouping column.
BREAKDOWNS = {
    "opponents": "opponent",
    "maps": "map",
    "tournaments": "tournament_no",
    "phases": "phase",
    "home_away": "home_or_away",
}
RECORD_TOTALS = ("games", "wins", "losses", *GOAL_COLUMNS)
RECORD_METRICS = (*RECORD_TOTALS, "goal_diff", "win_pct", "p1_goal_pct", "p2_goal_pct")

_KEYS_SORTED_BY_WIN_RATE = ("opponent", "map")
_KEY_CARDINALITIES = {"phase": 2, "home_or_away": 3}


def record_totals() -> list[Column]:
    """Return the aggregates for ``RECORD_TOTALS``. Only rows with a result count as games."""
    return [games(), wins(), losses(), *map(total, GOAL_COLUMNS)]


def record_rates() -> dict[str, Column]:
    """Return expressions for the metrics derived from a breakdown's totals."""
    return {
        "goal_diff": F.try_subtract("goals_for", "goals_against"),
        "win_pct": win_rate(),
        "p1_goal_pct": round_scaled(_goal_share("player_1_goals"), 1),
        "p2_goal_pct": round_scaled(_goal_share("player_2_goals"), 1),
    }


def _overall_rates() -> dict[str, Column]:
    return {
        "goal_diff": F.try_subtract("goals_for", "goals_against"),
        "win_pct": round_binary("wins / greatest(games, 1)", 3),
        "goals_per_game": round_binary("goals_for / greatest(games, 1)", 2),
        "player_1_goal_share_percentage": round_binary(
            _goal_share("player_1_goals"), 2
        ),
        "player_2_goal_share_percentage": round_binary(
            _goal_share("player_2_goals"), 2
        ),
    }


def _goal_share(col_name: str) -> str:
    return f"if(goals_for > 0, {col_name} / goals_for * 100, 0)"


def overall(log: MatchLog) -> DataFrame:
    """Compute overall metrics for each log, with zeros for declared logs that have no matches.

    Unlike in the breakdowns, every row counts as a game, even if it has no result.
    """
    agg_exprs = [row_count("games"), wins(), losses(), *map(total, GOAL_COLUMNS)]
    totals_df = log.rows.groupBy(*log.by).agg(*agg_exprs)
    return _add_empty_log_totals(totals_df, log).withColumns(_overall_rates())


def _add_empty_log_totals(
    totals_df: DataFrame, log: MatchLog, **extra_values: object
) -> DataFrame:
    if log.declared is None:
        return totals_df
    empty_logs_df = join_null_safe(
        log.declared, log.rows.select(*log.by).distinct(), log.by, "left_anti"
    )
    defaults = {**dict.fromkeys(RECORD_TOTALS, 0), **extra_values}
    zeros_df = empty_logs_df.withColumns(
        {name: F.lit(value) for name, value in defaults.items()}
    )
    return totals_df.unionByName(zeros_df, allowMissingColumns=True)


def aggregate_records_by(log: MatchLog, key: str) -> DataFrame:
    """Aggregate each log's win-loss record by the column ``key``.

    Rows with a null key are dropped, except that a null venue is reported as ``Unknown``.
    """
    return (
        _fill_unknown_venues(log)
        .filter(F.col(key).isNotNull())
        .groupBy(*log.by, key)
        .agg(*record_totals())
        .withColumns(record_rates())
    )


def compute_breakdown(log: MatchLog, key: str) -> DataFrame:
    """Return the output of ``aggregate_records_by`` with a ``position`` column.

    Opponents and maps are ranked by descending win rate; other breakdowns are ordered by key.
    """
    records_df = aggregate_records_by(log, key)
    sort_cols = [F.desc("win_pct"), key] if key in _KEYS_SORTED_BY_WIN_RATE else [key]
    cardinality = _KEY_CARDINALITIES.get(key)
    groups = (
        log.groups.of_at_most(cardinality) if cardinality else log.groups.of_values(key)
    )
    return with_row_number(records_df, groups, sort_cols).select(
        *log.by, key, "position", *RECORD_METRICS
    )


def compute_all_records(
    log: MatchLog, sections: Sequence[str] = tuple(BREAKDOWNS)
) -> DataFrame:
    """Compute the overall metrics and the requested breakdowns in a single scan of the log.

    Rows are identified by ``section`` and ``item`` (the grouping key cast to a string). Overall
    metrics use section ``overall`` and item ``all``. Breakdowns missing their key column are skipped.
    """
    keys = {
        section: BREAKDOWNS[section]
        for section in sections
        if log.has(BREAKDOWNS[section])
    }
    section_exprs = [
        f"if(grouping({key}) = 0, '{name}', NULL)" for name, key in keys.items()
    ]
    section_col = F.coalesce(*map(F.expr, section_exprs), F.lit("overall")).alias(
        "section"
    )
    grouping_sets = [log.by, *((*log.by, key) for key in keys.values())]
    totals_df = (
        _fill_unknown_venues(log)
        .groupingSets(grouping_sets, *log.by, *keys.values())
        .agg(section_col, row_count("matches"), *record_totals())
    )

    is_overall = F.expr("section = 'overall'")
    item_cols = [F.expr(f"string({key})") for key in keys.values()]
    rates = record_rates()
    overall_rates = _overall_rates()
    for name, overall_name in (
        ("win_pct", "win_pct"),
        ("p1_goal_pct", "player_1_goal_share_percentage"),
        ("p2_goal_pct", "player_2_goal_share_percentage"),
    ):
        rates[name] = F.when(is_overall, overall_rates[overall_name]).otherwise(
            rates[name]
        )
    records_df = (
        _add_empty_log_totals(totals_df, log, section="overall", matches=0)
        .withColumn("item", F.coalesce(*item_cols, F.when(is_overall, "all")))
        .filter("item IS NOT NULL")
        .withColumn("games", F.expr("if(section = 'overall', matches, games)"))
        .withColumns(rates)
    )

    sort_by_win_rate = F.col("section").isin(
        [name for name, key in keys.items() if key in _KEYS_SORTED_BY_WIN_RATE]
    )
    sort_cols = [F.when(sort_by_win_rate, F.col("win_pct")).desc(), *keys.values()]
    ranked_df = with_row_number(
        records_df, log.groups.of_values(*keys.values()), sort_cols, within=["section"]
    )
    return ranked_df.select(*log.by, "section", "item", "position", *RECORD_METRICS)


def select_section(records_df: DataFrame, by: Sequence[str], section: str) -> DataFrame:
    """Select one section from the output of ``compute_all_records``.

    The result has the same columns as ``overall`` or ``compute_breakdown``.
    """
    section_df = records_df.filter(f"section = '{section}'")
    if section == "overall":
        return section_df.select(*by, *RECORD_TOTALS).withColumns(_overall_rates())
    key_expr = "try_cast(item AS bigint)" if section == "tournaments" else "item"
    return section_df.selectExpr(
        *by, f"{key_expr} AS {BREAKDOWNS[section]}", "position", *RECORD_METRICS
    )


def _fill_unknown_venues(log: MatchLog) -> DataFrame:
    if not log.has("home_or_away"):
        return log.rows
    return log.rows.withColumn("home_or_away", or_unknown("home_or_away"))


def compute_overtime_records(rated_log: MatchLog) -> DataFrame:
    """Compute each log's overtime and regular-time records, with rating-based expected wins."""
    ending = (
        F.when(F.col("ot"), "overtime")
        .when(~F.col("ot"), "regular")
        .otherwise("unknown")
    )
    totals_df = (
        rated_log.rows.filter(has_result())
        .groupBy(*rated_log.by, ending.alias("ending"))
        .agg(
            games(),
            wins(),
            expected_wins(),
            F.count_if(F.col("goal_diff").isin(1, -1)).alias("one_goal_games"),
        )
    )
    return totals_df.select(
        *rated_log.by,
        "ending",
        "games",
        "wins",
        win_rate().alias("win_pct"),
        "exp_wins",
        "one_goal_games",
        (F.col("games") / F.sum("games").over(Window.partitionBy(*rated_log.by))).alias(
            "share"
        ),
    )


def compute_shot_records(log: MatchLog) -> DataFrame:
    """Compute each log's conversion rate, save rate, shot share and losses despite more shots.

    Only matches in which both sides' goals lie between 0 and their shots are counted.
    """
    shots_for = F.col("shots_for")
    shots_against = F.col("shots_against")
    totals_df = (
        log.rows.filter(F.col("goals_for").between(0, shots_for))
        .filter(F.col("goals_against").between(0, shots_against))
        .groupBy(*log.by)
        .agg(
            row_count("matches"),
            *map(total, ("shots_for", "shots_against", "goals_for", "goals_against")),
            F.count_if(is_loss() & (shots_for > shots_against)).alias(
                "wasteful_losses"
            ),
        )
    )
    return totals_df.select(
        *log.by,
        "matches",
        shots_for,
        shots_against,
        F.try_divide("goals_for", shots_for).alias("conversion"),
        (1 - F.try_divide("goals_against", shots_against)).alias("save_rate"),
        F.try_divide(shots_for, shots_for.cast("double") + shots_against).alias(
            "shot_share"
        ),
        "wasteful_losses",
    )
