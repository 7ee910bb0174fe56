"""DuckDB SQL equivalents of the final output tables of ``formbook.plans.streams``."""

from formbook.plans.entries_sql import CSV_HEADER_CHECK, CSV_INGEST
from formbook.plans.forecasts_sql import BINARY_FORECASTS
from formbook.plans.form_sql import OPPONENT_SCOUTING
from formbook.plans.inputs_sql import (
    CLEANED,
    CLEANED_DEDUPLICATED,
    LOSSES,
    WINS,
    cleaned_sql,
    count_where,
    rated_sql,
    sequenced,
    total,
    with_league,
)
from formbook.plans.records_sql import RECORD_METRICS

_GOALS = f"{total('goals_for')} AS goals_for, {total('goals_against')} AS goals_against"

STREAM_MATCH_INGEST = CLEANED_DEDUPLICATED

STREAM_CSV_UPLOADS = f"""
WITH documents AS (
    SELECT team_id, file_name,
        last(file_id ORDER BY uploaded_at, file_id) FILTER (accepted) AS file_id,
        {count_where("accepted")} AS versions, {count_where("NOT accepted")} AS rejected
    FROM match_files JOIN ({CSV_HEADER_CHECK}) USING (file_id, team_id)
    GROUP BY team_id, file_name HAVING versions > 0)
SELECT team_id, file_name, file_id, versions, rejected, count(record_no) AS records,
    {WINS} AS wins, {LOSSES} AS losses, {_GOALS}
FROM documents LEFT JOIN ({cleaned_sql(CSV_INGEST)}) USING (file_id, team_id) GROUP BY ALL
"""

STREAM_OPPONENT_RECORDS = f"""
SELECT team_id, opponent, {RECORD_METRICS}, max(logged_at) AS last_logged_at
FROM ({CLEANED}) WHERE opponent IS NOT NULL GROUP BY team_id, opponent
"""

STREAM_LIVE_RATINGS = f"""
SELECT match_id, team_id, seq AS arrival_no, elo_pre, elo_post, opp_elo_post, p_win_pre,
    coalesce(won = 0 AND p_milli > 500 OR won = 1 AND p_milli < 500, false) AS upset
FROM ({rated_sql(sequenced(CLEANED_DEDUPLICATED, "logged_at, match_id"))})
"""

STREAM_OPPONENT_SCOUTING = OPPONENT_SCOUTING

STREAM_DAILY_LEAGUE_RESULTS = f"""
SELECT league, logged_at::DATE AS day, count(*) AS matches, {WINS} AS wins, {LOSSES} AS losses,
    {count_where("ot")} AS overtime_games, {_GOALS},
    {count_where("logged_at::DATE - date::DATE > 1")} AS late_entries
FROM ({with_league(CLEANED_DEDUPLICATED)}) GROUP BY league, day
"""

STREAM_PLAY_SESSIONS = f"""
SELECT team_id, min(logged_at) AS session_start, max(logged_at) AS session_end,
    count(*) AS matches, {WINS} AS wins, {LOSSES} AS losses, {total("goal_diff")} AS goal_diff
FROM (
    SELECT *, {count_where("pause > INTERVAL 30 MINUTES")}
        OVER (PARTITION BY team_id ORDER BY logged_at) AS sitting
    FROM (
        SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY team_id ORDER BY logged_at) AS pause
        FROM ({CLEANED_DEDUPLICATED})))
GROUP BY team_id, sitting
"""

STREAM_SLIDING_BRIER = f"""
SELECT forecaster, issued_at::DATE - age::INT AS window_start, count(*) AS n,
    avg((p - y) ** 2) AS brier, avg(p) AS mean_p, avg(y) AS emp_rate
FROM (SELECT *, unnest(range(7)) AS age FROM ({BINARY_FORECASTS}))
GROUP BY forecaster, window_start
"""

STREAM_FORECAST_SETTLEMENT = f"""
SELECT DISTINCT forecast_id, match_id, team_id, forecaster, p, result,
    (p - (result = 'W')::INT) ** 2 AS squared_error,
    (epoch_us(logged_at) - epoch_us(issued_at)) // 1000000 AS lead_seconds
FROM forecasts JOIN ({CLEANED}) USING (match_id)
WHERE p BETWEEN 0 AND 1 AND result IS NOT NULL
    AND logged_at > issued_at AND logged_at <= issued_at + INTERVAL 7 DAYS
"""
