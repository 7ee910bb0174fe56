"""DuckDB SQL equivalents of the queries in ``formbook.plans.records``."""

from formbook.plans.inputs_sql import (
    CLEANED,
    LOSSES,
    RATED,
    WINS,
    count_where,
    round_binary,
    round_scaled,
    total,
)

_TOTALS = f"""
    {WINS} AS wins, {LOSSES} AS losses,
    {total("goals_for")} AS goals_for, {total("goals_against")} AS goals_against,
    {total("player_1_goals")} AS player_1_goals, {total("player_2_goals")} AS player_2_goals,
    {total("goals_for")} - {total("goals_against")} AS goal_diff
"""
WIN_PCT = f"if(count(result) > 0, {round_scaled(f'{WINS} / count(result)', 3)}, 0)"


def _goal_share_sql(player: int) -> str:
    return f"""CASE WHEN sum(goals_for) > 0
        THEN {total(f"player_{player}_goals")} / sum(goals_for) * 100 ELSE 0 END"""


RECORD_METRICS = f"""
    count(result) AS games, {_TOTALS}, {WIN_PCT} AS win_pct,
    {round_scaled(_goal_share_sql(1), 1)} AS p1_goal_pct, {round_scaled(_goal_share_sql(2), 1)} AS p2_goal_pct
"""


def _record_by_sql(key: str, order_by: str) -> str:
    return f"""
    SELECT team_id, {key}, row_number() OVER (PARTITION BY team_id ORDER BY {order_by}) AS position,
        * EXCLUDE (team_id, {key})
    FROM (
        SELECT team_id, {key}, {RECORD_METRICS}
        FROM (SELECT * REPLACE (coalesce(home_or_away, 'Unknown') AS home_or_away) FROM ({CLEANED}))
        WHERE {key} IS NOT NULL GROUP BY team_id, {key})
    """


OVERALL_KPIS = f"""
SELECT team_id, count(*) AS games, {_TOTALS}, {round_binary(f"{WINS} / count(*)", 3)} AS win_pct,
    {round_binary(total("goals_for") + " / count(*)", 2)} AS goals_per_game,
    {round_binary(_goal_share_sql(1), 2)} AS player_1_goal_share_percentage,
    {round_binary(_goal_share_sql(2), 2)} AS player_2_goal_share_percentage
FROM ({CLEANED}) GROUP BY team_id
"""

RECORD_BY_OPPONENT = _record_by_sql("opponent", "win_pct DESC, opponent")
RECORD_BY_MAP = _record_by_sql("map", "win_pct DESC, map")
RECORD_BY_TOURNAMENT = _record_by_sql("tournament_no", "tournament_no")
RECORD_BY_PHASE = _record_by_sql("phase", "phase")
RECORD_BY_VENUE = _record_by_sql("home_or_away", "home_or_away")


def _section_sql(name: str, key: str, query: str) -> str:
    return f"SELECT team_id, '{name}', {key}::VARCHAR, * EXCLUDE (team_id, {key}) FROM ({query})"


SUMMARY_BUNDLE = f"""
SELECT team_id, 'overall' AS section, 'all' AS item, 1::BIGINT AS position, games, wins, losses,
    goals_for, goals_against, player_1_goals, player_2_goals, goal_diff, win_pct,
    player_1_goal_share_percentage AS p1_goal_pct, player_2_goal_share_percentage AS p2_goal_pct
FROM ({OVERALL_KPIS})
UNION ALL {_section_sql("opponents", "opponent", RECORD_BY_OPPONENT)}
UNION ALL {_section_sql("maps", "map", RECORD_BY_MAP)}
UNION ALL {_section_sql("tournaments", "tournament_no", RECORD_BY_TOURNAMENT)}
UNION ALL {_section_sql("phases", "phase", RECORD_BY_PHASE)}
UNION ALL {_section_sql("home_away", "home_or_away", RECORD_BY_VENUE)}
"""

OPPONENT_DRILLDOWN = f"""
SELECT pairing_id, team_id, opponent, games IS NOT NULL AS found, games, wins, losses, win_pct,
    goals_for, goals_against, goal_diff
FROM pairings LEFT JOIN ({RECORD_BY_OPPONENT}) USING (team_id, opponent)
"""

OVERTIME_RECORD = f"""
SELECT team_id, CASE ot WHEN true THEN 'overtime' WHEN false THEN 'regular' ELSE 'unknown' END
        AS ending,
    count(*) AS games, {WINS} AS wins, {WIN_PCT} AS win_pct, sum(p_milli) / 1000 AS exp_wins,
    {count_where("abs(goal_diff) = 1")} AS one_goal_games,
    count(*) / sum(count(*)) OVER (PARTITION BY team_id) AS share
FROM ({RATED}) WHERE result IS NOT NULL GROUP BY team_id, ot
"""

SHOT_EFFICIENCY = f"""
SELECT team_id, count(*) AS matches, {total("shots_for")} AS shots_for,
    {total("shots_against")} AS shots_against,
    sum(goals_for) / nullif(sum(shots_for), 0) AS conversion,
    1 - sum(goals_against) / nullif(sum(shots_against), 0) AS save_rate,
    sum(shots_for) / nullif(sum(shots_for + shots_against), 0) AS shot_share,
    {count_where("result = 'L' AND shots_for > shots_against")} AS wasteful_losses
FROM ({CLEANED})
WHERE goals_for BETWEEN 0 AND shots_for AND goals_against BETWEEN 0 AND shots_against
GROUP BY team_id
"""
