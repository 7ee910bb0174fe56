"""DuckDB reference queries for ``formbook.plans.form``."""

from formbook.plans.entries_sql import VALID_EDITS
from formbook.plans.inputs_sql import (
    RATED,
    SEQUENCED,
    WINS,
    cleaned_sql,
    count_where,
    last_matches,
    round_scaled,
    total,
)

RECENT_MATCHES = f"""
SELECT team_id, seq, strftime(date, '%Y-%m-%d') AS date_str, opponent, home_or_away, result,
    p_win_pre, round_even(p_win_pre * 100, 0)::BIGINT AS p_win_pct,
    (1000 * won - p_milli) / 1000 AS delta,
    coalesce(won = 0 AND p_milli > 500, false) AS favored_loss,
    coalesce(won = 1 AND p_milli < 500, false) AS underdog_win,
    map, score, ot, goals_for, goals_against
FROM ({last_matches(RATED)})
"""

RECENT_FORM = f"""
SELECT team_id, count(*) AS n, {WINS} AS wins, n - wins AS losses,
    sum(p_milli) / (1000 * n) AS avg_p, sum(p_milli) / 1000 AS exp_wins,
    (1000 * wins - sum(p_milli)) / 1000 AS over_under
FROM ({last_matches(RATED)}) GROUP BY team_id
"""

OPPONENT_SCOUTING = f"""
SELECT team_id, row_number() OVER (PARTITION BY team_id
        ORDER BY n DESC, win_pct DESC, opponent NULLS LAST) AS position, * EXCLUDE (team_id)
FROM (
    SELECT team_id, opponent, count(*) AS n, {WINS} AS wins,
        {round_scaled("wins / n", 3)} AS win_pct, arg_max(result, seq) AS last_result,
        max(date) FILTER (opponent IS NOT NULL) AS last_date
    FROM ({last_matches(SEQUENCED)}) GROUP BY team_id, opponent)
"""

UPSET_MATCHES = f"""
SELECT team_id, seq, match_id, opponent,
    CASE result WHEN 'L' THEN 'favored_loss' ELSE 'underdog_win' END AS kind, p_win_pre,
    (1000 * won - p_milli) / 1000 AS delta,
    row_number() OVER (PARTITION BY team_id ORDER BY error DESC, seq) AS position
FROM ({RATED}) WHERE won = 0 AND p_milli > 500 OR won = 1 AND p_milli < 500
"""

PREMATCH_FORM = f"""
SELECT team_id, seq, match_id, elo_pre, p_win_pre, count(*) OVER form AS form_n,
    coalesce(sum(won) OVER form, 0)::BIGINT AS form_wins,
    coalesce(sum(goal_diff) OVER form, 0)::BIGINT AS form_goal_diff,
    coalesce(sum(p_milli) OVER form, 0) / 1000 AS form_exp_wins,
    count(result) OVER meetings AS h2h_games,
    coalesce(sum(won) OVER meetings, 0)::BIGINT AS h2h_wins,
    (date::DATE - lag(date::DATE) OVER (PARTITION BY team_id ORDER BY seq))::INT AS rest_days
FROM ({RATED})
WINDOW form AS (PARTITION BY team_id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
    meetings AS (PARTITION BY team_id, opponent ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

WIN_LOSS_STREAKS = f"""
WITH runs AS (
    SELECT team_id, result, count(*) AS size, min(seq) AS first_seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY seq)
            - row_number() OVER (PARTITION BY team_id, result ORDER BY seq) AS run
        FROM ({SEQUENCED}) WHERE result IS NOT NULL)
    GROUP BY team_id, result, run)
SELECT team_id, coalesce(max(size) FILTER (result = 'W'), 0) AS longest_win_streak,
    first(first_seq ORDER BY size DESC, first_seq) FILTER (result = 'W') AS win_streak_start,
    coalesce(max(size) FILTER (result = 'L'), 0) AS longest_loss_streak,
    arg_max(result, first_seq) AS current_result,
    coalesce(arg_max(size, first_seq), 0) AS current_streak
FROM (SELECT DISTINCT team_id FROM match_log) LEFT JOIN runs USING (team_id) GROUP BY team_id
"""

NEMESIS_OPPONENTS = f"""
SELECT team_id, row_number() OVER (PARTITION BY team_id
        ORDER BY shortfall DESC, games DESC, opponent) AS position, * EXCLUDE (team_id)
FROM (
    SELECT team_id, opponent, count(*) AS games, {WINS} AS wins, sum(p_milli) / 1000 AS exp_wins,
        sum(p_milli - 1000 * won) / 1000 AS shortfall
    FROM ({RATED}) WHERE result IS NOT NULL AND opponent IS NOT NULL GROUP BY team_id, opponent)
WHERE shortfall > 0 QUALIFY position <= 3
"""

_ENTRIES_AND_EDITS = f"""
SELECT DISTINCT * RENAME (logged_at AS known_at), 'LOGGED' AS kind FROM match_log
UNION ALL BY NAME
SELECT * RENAME (edited_at AS known_at) FROM ({VALID_EDITS})
"""

MATCH_FEATURE_STORE = f"""
WITH events AS MATERIALIZED ({cleaned_sql(_ENTRIES_AND_EDITS)}),
known AS (
    SELECT pairing_id, e.team_id, result, goals_for, goals_against,
        date >= scheduled_at - INTERVAL 30 DAYS AND date < scheduled_at AS recent,
        e.opponent IS NOT DISTINCT FROM p.opponent AS met
    FROM pairings p JOIN (SELECT DISTINCT team_id, match_id FROM events) ever USING (team_id)
    JOIN events e ON e.match_id = ever.match_id AND known_at < scheduled_at
    QUALIFY kind <> 'DELETE' AND result IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY pairing_id, e.match_id ORDER BY kind = 'LOGGED', known_at DESC, edit_id DESC))
SELECT pairing_id, team_id, count(result) AS games, {WINS} AS wins,
    {total("goals_for")} AS goals_for, {total("goals_against")} AS goals_against,
    {count_where("recent")} AS recent_games,
    {count_where("recent AND result = 'W'")} AS recent_wins,
    {count_where("met")} AS h2h_games, {count_where("met AND result = 'W'")} AS h2h_wins
FROM pairings LEFT JOIN known USING (pairing_id, team_id)
GROUP BY ALL
"""
