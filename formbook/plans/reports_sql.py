"""DuckDB SQL equivalents of the ``formbook.plans.reports`` outputs that are expressible in SQL."""

from formbook.plans.entries_sql import UPLOADED_RECORDS
from formbook.plans.forecasts_sql import TEAM_BINS
from formbook.plans.form_sql import OPPONENT_SCOUTING, RECENT_FORM, RECENT_MATCHES
from formbook.plans.inputs_sql import (
    CURRENT_RATING,
    LOG_ORDER,
    LOSSES,
    RATED,
    ROUNDED_BRIER,
    SEQUENCED,
    WINS,
    cleaned_sql,
    parse_decimal,
    rated_sql,
    round_binary,
    round_fraction,
    sequenced,
    total,
)
from formbook.plans.ratings_sql import RATING_LEADERBOARD
from formbook.plans.records_sql import SUMMARY_BUNDLE
from formbook.sources.schemas import RAW_COLUMNS

_UPLOADED_LOG = sequenced(
    cleaned_sql(f"SELECT * RENAME (p_win_pre AS supplied) FROM ({UPLOADED_RECORDS})"),
    f"{LOG_ORDER}, file_id, record_no",
)
_IS_RECENT = "seq > max(seq) OVER (PARTITION BY team_id) - 10 AS is_recent"
_WIN_PCT = round_binary(f"{WINS} / count(*)", 3)

MATCH_REPORT_JOB = f"""
SELECT team_id, count(DISTINCT file_id) AS files, count(*) AS games, {WINS} AS wins,
    {LOSSES} AS losses, {total("goals_for")} - {total("goals_against")} AS goal_diff,
    {_WIN_PCT} AS win_pct, {CURRENT_RATING} AS current_rating, {ROUNDED_BRIER} AS brier,
    sum(p_milli) FILTER (is_recent) / 1000 AS exp_wins,
    count(DISTINCT [opponent]) + 1 AS rating_rows, count(DISTINCT opponent) AS opponent_rows,
    count(DISTINCT map) AS map_rows, count(DISTINCT tournament_no) AS tournament_rows
FROM (SELECT *, {_IS_RECENT} FROM ({rated_sql(_UPLOADED_LOG)})) GROUP BY team_id
"""

# Supplied forecast probabilities are scaled by 1e6 and represented as integers.
MATCH_REPORT_JOB_UNRATED = f"""
SELECT team_id, count(*) AS games, {WINS} AS wins, {LOSSES} AS losses, {_WIN_PCT} AS win_pct,
    count(miss) AS scored,
    {round_fraction("sum(miss * miss)", "count(miss) * 1000000000000", 4)} AS brier,
    CASE WHEN count(p) > 0
        THEN sum(least(greatest(coalesce(p, 0), 0), 1000000)) FILTER (is_recent) / 1e6
        END AS exp_wins
FROM (
    SELECT *, {_IS_RECENT}, (({parse_decimal("supplied")}) * 1000000)::HUGEINT AS p,
        p - 1000000 * (result = 'W')::INT AS miss
    FROM ({_UPLOADED_LOG}))
GROUP BY team_id
"""

_REQUESTED_RUNS = "SELECT DISTINCT team_id, k, h, mov FROM asked WHERE valid"
_REQUESTED_BIN = (
    "len(list_filter(range(1, bins), lambda i: p_win_pre > i * (1 / bins)))"
)

REQUESTED_REPORTS_JOB = f"""
WITH asked AS MATERIALIZED (
    SELECT request_id, team_id, per_tournament, split_phase, use_elo, coalesce(elo_k, 20) AS k,
        coalesce(elo_home_adv, 50) AS h, coalesce(elo_mov, 'none') AS mov,
        coalesce(calibration_bins, 10) AS bins, coalesce(scout_recent, 10) AS depth,
        bins BETWEEN 2 AND 50 AND mov IN ('none', 'simple') AND depth >= 0
            AND NOT isnan(k + h) AND k BETWEEN 0 AND 400 AND h BETWEEN 0 AND 400 AS valid
    FROM report_requests),
served AS (
    SELECT request_id, count(*) AS games,
        if(use_elo IS NOT FALSE, {CURRENT_RATING}, NULL) AS current_rating,
        if(use_elo IS NOT FALSE, {ROUNDED_BRIER}, NULL) AS brier,
        if(use_elo IS NOT FALSE, count(DISTINCT {_REQUESTED_BIN}) FILTER (won IS NOT NULL), NULL)
            AS bins_used,
        count(DISTINCT [opponent]) FILTER (seq > last_seq - depth) AS scouted,
        if(per_tournament IS NOT FALSE, count(DISTINCT tournament_no), 0) AS tournament_rows,
        if(split_phase IS NOT FALSE, count(DISTINCT phase), 0) AS phase_rows
    FROM (
        SELECT *, max(seq) OVER (PARTITION BY team_id) AS last_seq
        FROM asked JOIN ({rated_sql(SEQUENCED, _REQUESTED_RUNS)}) USING (team_id, k, h, mov)
        WHERE valid)
    GROUP BY request_id, per_tournament, split_phase, use_elo)
SELECT request_id, team_id,
    CASE WHEN NOT valid THEN 'rejected' WHEN games IS NULL THEN 'no_matches' ELSE 'ok' END
        AS status,
    served.* EXCLUDE (request_id)
FROM asked LEFT JOIN served USING (request_id)
"""

RATED_LOG_EXPORT = f"""
SELECT team_id, seq, match_id, logged_at, {", ".join(RAW_COLUMNS)}, result, goal_diff, phase,
    elo_pre, elo_post, p_win_pre
FROM ({RATED})
"""

SUMMARY_CSV_EXPORT = f"""
SELECT 'summary_' || section AS artifact, * EXCLUDE (section, position)
FROM ({SUMMARY_BUNDLE}) WHERE section IN ('opponents', 'maps', 'tournaments')
"""

REPORT_TABLES = f"""
SELECT team_id, section, position, 'win_percent' AS metric, item AS label,
    round(win_pct * 1000) / 10 AS value
FROM ({SUMMARY_BUNDLE})
UNION ALL
SELECT team_id, 'ratings', position, 'rating', entity, round_even(rating, 0)
FROM ({RATING_LEADERBOARD})
UNION ALL
SELECT team_id, 'scouting', position, 'win_percent', opponent,
    {round_fraction("round(win_pct * 1000)", "10", 0)}
FROM ({OPPONENT_SCOUTING})
UNION ALL
SELECT team_id, 'recent', seq, 'p_win_pct',
    CASE WHEN underdog_win THEN 'up-win' WHEN favored_loss THEN 'up-loss' END, p_win_pct
FROM ({RECENT_MATCHES})
UNION ALL
SELECT team_id, 'form', 1, unnest(['avg_p_percent', 'exp_wins', 'over_under']), NULL,
    unnest([{round_fraction("expected", "10 * n", 1)}, {round_fraction("expected", "1000", 2)},
        {round_fraction("1000 * wins - expected", "1000", 2)}])
FROM (SELECT *, round(exp_wins * 1000) AS expected FROM ({RECENT_FORM}))
UNION ALL
SELECT team_id, 'calibration', bin_idx,
    unnest(['mean_p_percent', 'emp_rate_percent', 'gap_percent']), NULL,
    unnest([{round_fraction("expected", "10 * n", 1)}, {round_fraction("actual", "10 * n", 1)},
        {round_fraction("actual - expected", "10 * n", 1)}])
FROM ({TEAM_BINS}) WHERE n > 0
"""
