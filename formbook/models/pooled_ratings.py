"""Ratings fitted jointly across all match logs.

Elo ratings from different logs are not comparable, as each log has its own scale. Here an opponent
name is one entity across all teams, which links the logs, and match order is ignored. Results have
one row per team and per opponent: ``kind`` is the entity type and ``entity`` is the id or name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.elo import DEFAULT_RULE, POINTS_PER_LOG_ODDS, EloRule
from formbook.functions.results import losses, row_count, wins
from formbook.models.fixed_point import solve
from formbook.operators.match_log import MatchLog
from formbook.operators.opponents import filter_decided_games
from formbook.sources.workspace import checkpoint_table

VALID_GOALS_RANGE = (0, 99)


def _meetings(
    games: DataFrame,
    total_for: Column,
    total_against: Column,
    advantage: Column | float = 0.0,
) -> DataFrame:
    """Aggregate games by team, opponent and advantage, and checkpoint the result."""
    return checkpoint_table(
        games.groupBy("team_id", "opponent", F.lit(advantage).alias("advantage")).agg(
            row_count("games"), total_for.alias("gained"), total_against.alias("given")
        )
    )


def _mean(df: DataFrame, col_name: str) -> Column:
    return F.lit(df.agg(F.avg(col_name)).first()[0]).cast("double")


def fit_bradley_terry_ratings(log: MatchLog, rule: EloRule = DEFAULT_RULE) -> DataFrame:
    """Fit a Bradley-Terry rating for every entity, on the Elo scale and with home advantage.

    Strengths, in log odds, maximize the likelihood of all results under a standard normal prior.
    """
    advantage = rule.advantage(F.col("home_or_away")) / POINTS_PER_LOG_ODDS
    p = "(1 / (1 + exp(other_strength - strength - advantage)))"
    newton_step = f"(sum(gained - games * {p}) - max(strength)) / (sum(games * {p} * (1 - {p})) + 1)"
    # With log1p damping, a Newton step on the logistic loss can never overshoot.
    update = f"max(strength) + signum({newton_step}) * log1p(abs({newton_step}))"
    matchups = _meetings(filter_decided_games(log), wins(), losses(), advantage)
    entities = solve(matchups, {"strength": update}, stepwise=True)
    # Centre the strengths: their optimal mean is zero, and a shared offset is slowest to converge.
    rating = (
        rule.start
        + (F.col("strength") - _mean(entities, "strength")) * POINTS_PER_LOG_ODDS
    )
    return entities.select("kind", "entity", "games", rating.alias("rating"))


def fit_attack_defence_ratings(
    matches: DataFrame, shrinkage: float = 10.0
) -> DataFrame:
    """Estimate the goals that each entity ``scores`` and ``concedes`` against an average opponent.

    Goals are modelled as the overall mean plus the scorer's attack plus the conceder's weakness,
    fitted by ridge regression. ``shrinkage`` acts like that many extra games of average play.
    """
    games = (
        matches.filter(F.isnotnull("opponent"))
        .filter(F.col("goals_for").between(*VALID_GOALS_RANGE))
        .filter(F.col("goals_against").between(*VALID_GOALS_RANGE))
    )
    matchups = _meetings(games, F.sum("goals_for"), F.sum("goals_against"))
    mean = matchups.selectExpr("sum(gained + given) / sum(2 * games)").first()[0] or 0.0

    def build_update_sql(goals_col: str, opposing_effect: str) -> str:
        return f"sum({goals_col} - games * ({mean:.17e} + other_{opposing_effect})) / (sum(games) + {shrinkage})"

    updates = {
        "attack": build_update_sql("gained", "weakness"),
        "weakness": build_update_sql("given", "attack"),
    }
    return solve(matchups, updates).select(
        "kind",
        "entity",
        "games",
        (mean + F.col("attack")).alias("scores"),
        (mean + F.col("weakness")).alias("concedes"),
    )


def compute_win_pagerank(log: MatchLog, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over edges from loser to winner, normalized to a mean score of 1.

    The solver iterates on ``prize``, an entity's score per loss. Redistributing the scores of
    unbeaten entities (dangling nodes) only scales all scores uniformly, so the iteration omits it
    and the scores are divided by their mean at the end.
    """
    update = f"(1 - {damping} + {damping} * sum(gained * other_prize)) / greatest(sum(given), 1)"
    entities = solve(
        _meetings(filter_decided_games(log), wins(), losses()),
        {"prize": update},
        unit=0.0,
    )
    scores = entities.selectExpr(
        "kind",
        "entity",
        "gained AS wins",
        "given AS losses",
        "prize * greatest(given, 1) AS score",
    )
    return scores.withColumn("score", F.col("score") / _mean(scores, "score"))
