"""Player scoring statistics, and connected components of teams that share players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.results import games, row_count, total, total_of_totals, wins
from formbook.operators.components import connected_components
from formbook.operators.joins import join_null_safe
from formbook.operators.ordering import with_rank
from formbook.sources.workspace import checkpoint

HAT_TRICK_GOALS = 3


def build_scoring_table(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Sum each player's goals across all their teams, and rank players by that total.

    Matches are pre-aggregated per team before the join to players, with totals for each player
    slot and a combined total for a player who fills both.
    """
    player_1_goals, player_2_goals = (
        F.coalesce(f"player_{slot}_goals", F.lit(0)) for slot in (1, 2)
    )

    def aggregate_goals(goals: Column) -> Column:
        return F.struct(
            F.try_sum(goals).alias("goals"),
            F.count_if(goals >= HAT_TRICK_GOALS).alias("hat_tricks"),
        )

    def build_slot(player_col: str, stats_col: str) -> Column:
        return F.struct(F.col(player_col).alias("player_id"), f"{stats_col}.*")

    team_totals = matches.groupBy("team_id").agg(
        row_count("matches"),
        total("goals_for"),
        aggregate_goals(player_1_goals).alias("first"),
        aggregate_goals(player_2_goals).alias("second"),
        aggregate_goals(F.try_add(player_1_goals, player_2_goals)).alias("both"),
    )
    player_slots = F.when(
        F.col("player_1_id") == F.col("player_2_id"),
        F.array(build_slot("player_1_id", "both")),
    ).otherwise(
        F.array(build_slot("player_1_id", "first"), build_slot("player_2_id", "second"))
    )

    goal_share = F.when(
        F.col("goals_for") > 0, 100.0 * F.col("goals") / F.col("goals_for")
    )
    player_stats = (
        team_totals.join(teams, "team_id")
        .select("matches", "goals_for", F.inline(player_slots))
        .filter(F.isnotnull("player_id"))
        .groupBy("player_id")
        .agg(
            row_count("teams"),
            *map(total_of_totals, ("matches", "goals", "hat_tricks", "goals_for")),
        )
        .withColumn("goal_share", goal_share.otherwise(0.0))
        .drop("goals_for")
    )
    return with_rank(player_stats, "goals").drop("share_below")


def find_connected_teams(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Group teams transitively connected by shared players, and aggregate their records.

    Players are the graph's nodes and each team is one edge, so the edge count grows linearly with
    a player's teams rather than quadratically. ``circle_id`` is the component's lowest ``team_id``.
    """
    player_1 = F.col("player_1_id")
    player_2 = F.col("player_2_id")
    components = connected_components(
        teams.select(player_1.alias("a"), player_2.alias("b"))
    )
    records = matches.groupBy("team_id").agg(games(), wins())
    component_keys = ("component", "lone_team")
    members = checkpoint(
        teams.join(records, "team_id", "left")
        .withColumn("node", F.coalesce(player_1, player_2))
        .join(components, "node", "left")
        .select(
            "team_id",
            F.array(player_1, player_2).alias("players"),
            F.coalesce("component", "node").alias("component"),
            F.when(F.isnull("node"), F.col("team_id")).alias("lone_team"),
            "games",
            "wins",
        )
    )
    # Each team explodes to one row per player slot; count its totals once, on the first slot.
    is_first_slot = F.col("seat") == 0
    component_stats = (
        members.select("*", F.posexplode("players").alias("seat", "player"))
        .groupBy(*component_keys)
        .agg(
            F.min("team_id").alias("circle_id"),
            F.count_if(is_first_slot).alias("circle_teams"),
            F.count_distinct("player").alias("circle_players"),
            *(
                F.coalesce(F.sum(F.when(is_first_slot, F.col(name))), F.lit(0)).alias(
                    f"circle_{name}"
                )
                for name in ("games", "wins")
            ),
        )
    )
    return join_null_safe(
        members.select("team_id", *component_keys), component_stats, component_keys
    ).drop(*component_keys)
