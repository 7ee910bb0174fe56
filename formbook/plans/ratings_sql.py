"""DuckDB reference queries for ``formbook.plans.ratings``."""

from formbook.plans.entries_sql import MERGE_MATCH_EDITS, VALID_EDITS
from formbook.plans.inputs_sql import (
    CLEANED_DEDUPLICATED,
    CURRENT_RATING,
    RATED,
    SEQUENCED,
    WINS,
    cleaned_sql,
    count_where,
    extract_initial,
    rated_sql,
    round_binary,
    sequenced,
    normalize_token,
    venue_advantage_sql,
    win_probability_sql,
)

RATING_HISTORY = f"""
SELECT team_id, seq, match_id, opponent, result, elo_pre, elo_post, opp_elo_pre, opp_elo_post,
    p_win_pre
FROM ({RATED})
"""

RATING_HISTORY_MARGIN = f"""
SELECT team_id, seq, match_id, margin_factor, elo_pre, elo_post, opp_elo_post, p_win_pre
FROM ({rated_sql(SEQUENCED, "SELECT DISTINCT team_id, 20 AS k, 50 AS h, 'simple' AS mov FROM steps")})
"""

RATING_LEADERBOARD = f"""
WITH history AS MATERIALIZED ({RATED})
SELECT team_id, row_number() OVER (PARTITION BY team_id
        ORDER BY round(rating, 6) DESC, is_focal DESC, entity NULLS LAST) AS position,
    entity, is_focal, rating
FROM (
    SELECT team_id, 'team_player' AS entity, true AS is_focal, arg_max(elo_post, seq) AS rating
    FROM history GROUP BY team_id
    UNION ALL
    SELECT team_id, opponent, false, arg_max(opp_elo_post, seq) FROM history
    GROUP BY team_id, opponent)
"""

CURRENT_RATINGS = f"""
SELECT *, rank() OVER (ORDER BY current_rating DESC) AS standing,
    (rank() OVER (ORDER BY current_rating) - 1) / count(*) OVER () AS share_below
FROM (
    SELECT team_id, count(*) AS matches, {CURRENT_RATING} AS current_rating
    FROM ({RATED}) GROUP BY team_id)
"""


def _pairing_previews_sql(match_filter: str) -> str:
    """Return SQL that joins each pairing to ratings from its team's filtered match history."""
    same_opponent = "h.opponent IS NOT DISTINCT FROM p.opponent"
    advantage = venue_advantage_sql(extract_initial("p.home_or_away", "HA"))
    return f"""
    SELECT pairing_id, p.team_id, count(seq) AS prior_matches,
        coalesce(arg_max(elo_post, seq), 1500) AS team_rating,
        coalesce(arg_max(opp_elo_post, seq) FILTER ({same_opponent}), 1500) AS opponent_rating,
        count(seq) FILTER ({same_opponent}) > 0 AS met_before,
        {win_probability_sql("team_rating", "opponent_rating", advantage)} AS p_win
    FROM pairings p LEFT JOIN ({RATED}) h ON h.team_id = p.team_id AND {match_filter}
    GROUP BY pairing_id, p.team_id, p.home_or_away
    """


PAIRING_WIN_PROBABILITY = (
    f"SELECT * EXCLUDE (prior_matches) FROM ({_pairing_previews_sql('true')})"
)

PAIRING_ASOF_PREVIEW = f"""
SELECT * EXCLUDE (met_before) FROM ({_pairing_previews_sql("h.date < p.scheduled_at::DATE")})
"""

PAIR_RATING_UPDATE = f"""
SELECT pair_id, expected_a, applied, a + move AS new_rating_a, b - move AS new_rating_b
FROM (
    SELECT pair_id, CASE WHEN isfinite(rating_a) THEN rating_a ELSE 1500 END AS a,
        CASE WHEN isfinite(rating_b) THEN rating_b ELSE 1500 END AS b,
        {win_probability_sql("a", "b")} AS expected_a, coalesce(score_a BETWEEN 0 AND 1, false) AS applied,
        CASE WHEN applied THEN CASE WHEN isfinite(k) THEN k ELSE 20 END * (score_a - expected_a)
            ELSE 0 END AS move
    FROM rating_pairs)
"""

TOURNAMENT_RUNS = f"""
SELECT team_id, tournament_no,
    CASE WHEN arg_max(coalesce(result, ''), seq) FILTER (is_final) = 'W' THEN 'champion'
        WHEN bool_or(is_final) THEN 'finalist'
        WHEN bool_or(phase = 'Knockout') THEN 'semifinalist' ELSE 'group' END AS finish,
    count(result) AS games, {WINS} AS wins,
    coalesce(sum(p_milli) FILTER (result IS NOT NULL), 0) / 1000 AS exp_wins,
    arg_min(elo_pre, seq) AS rating_start, sum(elo_post - elo_pre) AS rating_change
FROM (SELECT *, {normalize_token("round")} IN ('FINAL', 'F') AS is_final FROM ({RATED}))
WHERE tournament_no IS NOT NULL GROUP BY team_id, tournament_no
"""

RATING_PEAK_AND_SLUMP = f"""
SELECT team_id, max(rating) AS peak_rating, first(seq ORDER BY rating DESC, seq) AS peak_seq,
    min(rating) AS low_rating, max(slump) AS deepest_slump,
    first(seq ORDER BY slump DESC, seq) FILTER (slump > 0) AS slump_end_seq
FROM (
    SELECT *, max(rating) OVER (PARTITION BY team_id ORDER BY seq) - rating AS slump
    FROM (
        SELECT team_id, seq, elo_post AS rating FROM ({RATED})
        UNION ALL SELECT DISTINCT team_id, 0, 1500 FROM match_log))
GROUP BY team_id
"""

MONTHLY_RATING_SNAPSHOTS = f"""
WITH dated AS MATERIALIZED (
    SELECT *, date_trunc('month', date) AS played_in FROM ({RATED}) WHERE date IS NOT NULL),
months AS (
    SELECT team_id, unnest(generate_series(min(played_in), max(played_in), INTERVAL 1 MONTH)) AS m
    FROM dated GROUP BY team_id)
SELECT *, rank() OVER (PARTITION BY month ORDER BY rating DESC) AS standing
FROM (
    SELECT team_id, m::DATE AS month, {count_where("played_in = m")} AS matches,
        {round_binary("arg_max(elo_post, seq)", 1)} AS rating
    FROM months JOIN dated USING (team_id) WHERE played_in <= m GROUP BY team_id, m)
"""

_PARAMETER_GRID = """
SELECT *, unnest(['none', 'simple']) AS mov
FROM (SELECT *, unnest([0, 50, 100]) AS h FROM (SELECT *, unnest([10, 20, 30, 40]) AS k FROM ({})))
"""

RATING_PARAMETER_SWEEP = f"""
SELECT k AS elo_k, h AS elo_home_adv, mov AS elo_mov, count(error) AS n,
    sum(error) / (1e6 * count(error)) AS brier,
    row_number() OVER (ORDER BY sum(error), k, h, mov) AS position
FROM ({_PARAMETER_GRID.format("SELECT 1")})
    LEFT JOIN ({rated_sql(SEQUENCED, _PARAMETER_GRID.format("SELECT DISTINCT team_id FROM steps"))})
    USING (k, h, mov)
GROUP BY k, h, mov
"""


def _pooling_pass_sql(number: int) -> str:
    log_sql = f"SELECT log.*, pooled_rating FROM log LEFT JOIN pass_{number - 1} USING (opponent)"
    return f"""
    pass_{number} AS MATERIALIZED (
        SELECT opponent, {number} AS pass_no, count(*) AS teams, avg(rating) AS pooled_rating
        FROM (
            SELECT opponent, arg_max(opp_elo_post, seq) AS rating
            FROM ({rated_sql(log_sql, opponent_start="coalesce(pooled_rating, 1500)")})
            WHERE opponent IS NOT NULL GROUP BY team_id, opponent)
        GROUP BY opponent)
    """


OPPONENT_START_RATINGS = f"""
WITH log AS MATERIALIZED ({SEQUENCED}),
pass_0 AS (SELECT DISTINCT opponent, 1500 AS pooled_rating FROM log),
{", ".join(map(_pooling_pass_sql, range(1, 6)))}
{" UNION ALL ".join(f"SELECT * FROM pass_{number}" for number in range(1, 6))}
"""


def _final_ratings_sql(matches_sql: str) -> str:
    return f"""
    SELECT team_id, count(*) AS matches, arg_max(elo_post, seq) AS rating
    FROM ({rated_sql(sequenced(matches_sql))}) GROUP BY team_id
    """


RERATE_AFTER_EDITS = f"""
WITH merged AS MATERIALIZED ({MERGE_MATCH_EDITS}),
touched AS (
    SELECT team_id FROM match_log WHERE match_id IN (SELECT match_id FROM ({VALID_EDITS}))
    UNION SELECT team_id FROM merged WHERE origin <> 'logged')
SELECT team_id, coalesce(b.matches, 0) AS matches_before, coalesce(a.matches, 0) AS matches_after,
    coalesce(b.rating, 1500) AS rating_before, coalesce(a.rating, 1500) AS rating_after
FROM touched LEFT JOIN ({_final_ratings_sql(CLEANED_DEDUPLICATED)}) b USING (team_id)
    LEFT JOIN ({_final_ratings_sql(cleaned_sql("SELECT * FROM merged"))}) a USING (team_id)
"""


def _incremental_load_report_sql(number: int) -> str:
    cumulative_sql = f"SELECT * EXCLUDE (seq) FROM loaded WHERE load_no <= {number}"
    return f"""
    SELECT load_no, team_id, count(*) AS new_matches, matches,
        {count_where("seq < reached")} AS late_matches, rating
    FROM (
        SELECT *, max(seq) FILTER (load_no < {number}) OVER (PARTITION BY team_id) AS reached
        FROM loaded) JOIN ({_final_ratings_sql(cumulative_sql)}) USING (team_id)
    WHERE load_no = {number} GROUP BY load_no, team_id, matches, rating
    """


INCREMENTAL_RATING_REFRESH = f"""
WITH loaded AS MATERIALIZED (
    SELECT *, CASE WHEN logged_at < '2025-01-01' THEN 1 WHEN logged_at < '2025-07-01' THEN 2
        ELSE 3 END AS load_no
    FROM ({SEQUENCED}))
{" UNION ALL ".join(map(_incremental_load_report_sql, (1, 2, 3)))}
"""
