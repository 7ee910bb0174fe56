"""Metrics aggregated across many teams' logs, by league or by map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.dates import truncate_to_month
from formbook.functions.elo import DEFAULT_RULE, ELO_SCALE
from formbook.functions.results import (
    games,
    has_result,
    is_win,
    losses,
    or_unknown,
    row_count,
    total,
    total_of_totals,
    win_rate,
    wins,
)
from formbook.operators.calibration import (
    SQUARED_ERROR_MILLIONTHS,
    to_forecast_outcome_pairs,
    filter_valid_pairs,
)
from formbook.operators.groups import Groups
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_row_number
from formbook.operators.ratings import current_rating
from formbook.sources.workspace import checkpoint_table

_DIMENSIONS = ("league", "map", "phase", "home_or_away")


def with_league(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Add each team's ``league``, defaulting to ``Unknown`` if the league or team is missing."""
    joined = rows.join(teams.select("team_id", "league"), "team_id", "left")
    return joined.withColumn("league", or_unknown("league"))


def build_league_tables(
    teams: DataFrame, rated_log: MatchLog, start: float = DEFAULT_RULE.start
) -> DataFrame:
    """Rank ``teams`` within each league by rating, then by wins and goal difference."""
    team_stats = rated_log.rows.groupBy("team_id").agg(
        row_count("games"),
        wins(),
        losses(),
        F.try_subtract(total("goals_for"), total("goals_against")).alias("goal_diff"),
        current_rating(),
    )
    default_stats = {
        "games": 0,
        "wins": 0,
        "losses": 0,
        "goal_diff": 0,
        "current_rating": start,
    }
    standings = teams.join(team_stats, "team_id", "left").select(
        "team_id",
        or_unknown("league"),
        "team_name",
        *(
            F.when(F.isnull("games"), default).otherwise(F.col(name)).alias(name)
            for name, default in default_stats.items()
        ),
    )
    leagues = Groups(teams.select(or_unknown("league")), ["league"])
    order_by = [
        F.desc("current_rating"),
        F.desc("wins"),
        F.desc("goal_diff"),
        "team_id",
    ]
    ranked = with_row_number(standings, leagues, order_by)
    return ranked.select("team_id", "league", "team_name", "position", *default_stats)


def build_record_cube(log: MatchLog, teams: DataFrame) -> DataFrame:
    """Aggregate results for every combination of league, map, phase and venue, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions, from 8 for the league down to 1 for the
    venue. Rolled-up dimensions are labeled ``All``.

    Additive measures are cubed from league totals. Distinct team counts are not additive, so each
    team is reduced to a bitmask of the phases and venues it played in, per map and across all maps.
    Teams are counted by mask, and only that small table is expanded into subtotals.
    """
    measures = ("games", "wins", "losses", "goals_for", "goals_against")
    cells = log.rows.groupBy("team_id", *map(or_unknown, _DIMENSIONS[1:])).agg(
        games(), wins(), losses(), total("goals_for"), total("goals_against")
    )
    cells = checkpoint_table(with_league(cells, teams))
    totals = cells.groupBy(*_DIMENSIONS).agg(*map(total_of_totals, measures))
    totals = totals.cube(*_DIMENSIONS).agg(*map(total_of_totals, measures))

    # Dimension values are never null here, so a null marks a rolled-up dimension.
    level_expr = " + ".join(
        f"if({name} IS NULL, {8 >> idx}, 0)" for idx, name in enumerate(_DIMENSIONS)
    )
    return join_null_safe(totals, _count_teams_per_cell(cells), _DIMENSIONS).select(
        F.expr(level_expr).alias("level"),
        *(F.expr(f"coalesce({name}, 'All') AS {name}") for name in _DIMENSIONS),
        "teams",
        *measures,
        win_rate().alias("win_pct"),
    )


def _count_teams_per_cell(cells: DataFrame) -> DataFrame:
    # A cell's bit index is 4 * phase + venue. Both are 1-based, with 0 reserved for subtotals.
    phases = "array('Group', 'Knockout')"
    venues = "array('H', 'A', 'Unknown')"
    bit_index = (
        f"array_position({phases}, phase) * 4 + array_position({venues}, home_or_away)"
    )
    cell_bits = [
        f"shiftleft(1, int({bit_index}) & {dimension_mask})"
        for dimension_mask in (0b1111, 0b1100, 0b0011, 0)
    ]
    team_keys = ["league", "team_id"]
    mask_counts = (
        cells.groupBy(*team_keys, "map")
        .agg(F.expr(f"bit_or({' | '.join(cell_bits)}) AS mask"))
        .groupingSets([[*team_keys, "map"], team_keys], *team_keys, "map")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("league", "map", "mask")
        .count()
    )
    return (
        mask_counts.selectExpr(
            "*", "explode(filter(sequence(0, 11), n -> getbit(mask, n) = 1)) AS place"
        )
        .withColumn("phase", F.expr(f"get({phases}, int(place DIV 4) - 1)"))
        .withColumn("home_or_away", F.expr(f"get({venues}, place % 4 - 1)"))
        .groupingSets([_DIMENSIONS, _DIMENSIONS[1:]], *_DIMENSIONS)
        .agg(F.sum("count").alias("teams"))
    )


def compute_monthly_calibration(rated_log: MatchLog, teams: DataFrame) -> DataFrame:
    """Compute monthly league calibration, with prior-three-month and cumulative Brier scores."""
    team_months = (
        filter_valid_pairs(to_forecast_outcome_pairs(rated_log))
        .filter(F.col("date").isNotNull())
        .groupBy("team_id", truncate_to_month("date").alias("month"))
        .agg(
            row_count("n"),
            F.expr("sum(p * 1000) AS expected"),
            F.sum("y").alias("won"),
            F.expr(f"sum({SQUARED_ERROR_MILLIONTHS}) AS error"),
        )
    )
    league_months = (
        with_league(team_months, teams)
        .groupBy("league", "month")
        .agg(*(F.sum(name).alias(name) for name in ("n", "expected", "won", "error")))
    )
    month_window = Window.partitionBy("league").orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def pooled_brier(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return F.sum("error").over(frame) / (F.sum("n").over(frame) * 1e6)

    return league_months.select(
        "league",
        "month",
        "n",
        (F.col("expected") / (F.col("n") * 1e3)).alias("mean_p"),
        (F.col("won") / F.col("n")).alias("emp_rate"),
        pooled_brier(0, 0).alias("brier"),
        pooled_brier(-3, -1).alias("prior_brier"),
        pooled_brier(Window.unboundedPreceding, 0).alias("brier_to_date"),
    )


def home_advantage(matches: DataFrame, key: str = "map") -> DataFrame:
    """Compute the home team's win rate and the implied Elo advantage for each value of ``key``."""
    is_home = F.col("home_or_away") == "H"
    counts = (
        matches.filter(has_result() & F.isnotnull("home_or_away") & F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count_if(is_home).alias("home_games"),
            F.count_if(is_home & is_win()).alias("home_wins"),
            F.count_if(~is_home).alias("away_games"),
            F.count_if(~is_home & is_win()).alias("away_wins"),
        )
    )
    total_games = F.col("home_games") + F.col("away_games")
    host_wins = F.col("home_wins") + F.col("away_games") - F.col("away_wins")
    odds = F.when(host_wins > 0, F.try_divide(host_wins, total_games - host_wins))
    implied_advantage = ELO_SCALE * F.log10(odds)
    return counts.withColumns(
        {
            "host_win_rate": host_wins / total_games,
            "implied_advantage": implied_advantage,
        }
    )
