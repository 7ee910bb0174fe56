"""DuckDB reference queries for the ``formbook.plans.leagues`` results expressible in SQL."""

from formbook.plans.inputs_sql import (
    CLEANED,
    CURRENT_RATING,
    LOSSES,
    RATED,
    WINS,
    count_where,
    total,
    with_league,
)
from formbook.plans.records_sql import WIN_PCT

LEAGUE_STANDINGS = f"""
SELECT team_id, league, team_name, row_number() OVER (PARTITION BY league
        ORDER BY current_rating DESC, wins DESC, goal_diff DESC, team_id) AS position,
    games, wins, losses, goal_diff, current_rating
FROM (
    SELECT team_id, coalesce(league, 'Unknown') AS league, team_name, count(seq) AS games,
        {WINS} AS wins, {LOSSES} AS losses,
        {total("goals_for")} - {total("goals_against")} AS goal_diff,
        coalesce({CURRENT_RATING}, 1500) AS current_rating
    FROM teams LEFT JOIN ({RATED}) USING (team_id) GROUP BY team_id, teams.league, team_name)
"""

LEAGUE_RECORD_CUBE = f"""
SELECT grouping(l, m, p, v)::INT AS level, coalesce(l, 'All') AS league, coalesce(m, 'All') AS map,
    coalesce(p, 'All') AS phase, coalesce(v, 'All') AS home_or_away,
    count(DISTINCT team_id) AS teams, count(result) AS games, {WINS} AS wins, {LOSSES} AS losses,
    {total("goals_for")} AS goals_for, {total("goals_against")} AS goals_against,
    {WIN_PCT} AS win_pct
FROM (
    SELECT *, league AS l, coalesce(map, 'Unknown') AS m, phase AS p,
        coalesce(home_or_away, 'Unknown') AS v
    FROM ({with_league(CLEANED)}))
GROUP BY CUBE (l, m, p, v) HAVING count(*) > 0
"""

HOME_ADVANTAGE_BY_MAP = f"""
SELECT map, {count_where("home")} AS home_games, {count_where("home AND won")} AS home_wins,
    {count_where("NOT home")} AS away_games, {count_where("NOT home AND won")} AS away_wins,
    avg((home = won)::INT) AS host_win_rate,
    400 * log10(nullif({count_where("home = won")}, 0) / nullif({count_where("home <> won")}, 0))
        AS implied_advantage
FROM (SELECT map, home_or_away = 'H' AS home, result = 'W' AS won FROM ({CLEANED}))
WHERE map IS NOT NULL AND home IS NOT NULL AND won IS NOT NULL GROUP BY map
"""

STRENGTH_OF_SCHEDULE = f"""
SELECT team_id, count(*) AS games, {WINS} AS wins, count(outside_rate) AS compared_games,
    avg(outside_rate) AS schedule_strength
FROM (
    SELECT *, avg((result = 'L')::INT) OVER (PARTITION BY opponent ORDER BY team_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS outside_rate
    FROM ({CLEANED}) WHERE result IS NOT NULL AND opponent IS NOT NULL)
GROUP BY team_id
"""

OPPONENT_DIFFICULTY = f"""
SELECT opponent,
    (SELECT tier FROM opponent_roster WHERE opponent_name = opponent ORDER BY opponent_id LIMIT 1)
        AS tier,
    count(*) AS teams, {total("played")} AS games,
    sum(lost) / nullif(sum(played), 0) AS opponent_win_rate,
    avg(rating) AS mean_rating, median(rating) AS median_rating
FROM (
    SELECT opponent, count(result) AS played, {LOSSES} AS lost, arg_max(opp_elo_post, seq) AS rating
    FROM ({RATED}) WHERE opponent IS NOT NULL GROUP BY team_id, opponent)
GROUP BY opponent
"""

_TEAM_PLAYERS = """
SELECT DISTINCT * FROM (SELECT *, unnest([player_1_id, player_2_id]) AS player_id FROM teams)
WHERE player_id IS NOT NULL
"""

PLAYER_SCORING_TABLE = f"""
SELECT player_id, count(DISTINCT team_id) AS teams, count(*) AS matches, {total("own")} AS goals,
    {count_where("own >= 3")} AS hat_tricks,
    CASE WHEN sum(goals_for) > 0 THEN 100 * sum(own) / sum(goals_for) ELSE 0 END AS goal_share,
    rank() OVER (ORDER BY sum(own) DESC) AS standing
FROM (
    SELECT *, if(player_id = player_1_id, coalesce(player_1_goals, 0), 0)
        + if(player_id = player_2_id, coalesce(player_2_goals, 0), 0) AS own
    FROM ({CLEANED}) JOIN ({_TEAM_PLAYERS}) USING (team_id))
GROUP BY player_id
"""

PLAYER_CIRCLES = f"""
WITH RECURSIVE seats AS MATERIALIZED ({_TEAM_PLAYERS}),
reach AS (
    SELECT team_id, team_id AS source FROM teams
    UNION
    SELECT b.team_id, source
    FROM reach JOIN seats a USING (team_id) JOIN seats b USING (player_id)
    WHERE b.team_id > source),
members AS (SELECT team_id, min(source) AS circle_id FROM reach GROUP BY team_id)
SELECT team_id, circle_id, circle_teams, circle_players, circle_games, circle_wins
FROM members
JOIN (
    SELECT circle_id, count(DISTINCT team_id) AS circle_teams,
        count(DISTINCT player_id) AS circle_players
    FROM members LEFT JOIN seats USING (team_id) GROUP BY circle_id) USING (circle_id)
JOIN (
    SELECT circle_id, count(result) AS circle_games, {WINS} AS circle_wins
    FROM members LEFT JOIN ({CLEANED}) USING (team_id) GROUP BY circle_id) USING (circle_id)
"""
