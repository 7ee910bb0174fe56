"""DuckDB SQL helpers for cleaning, rating and rounding, shared by the other ``_sql`` modules.

Each query constant is a complete query over views named after the input tables. The SQL favors
readability over performance and shares no code with the Spark implementation it validates.
"""

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
LOG_ORDER = "date NULLS LAST, tournament_no NULLS LAST, game_no NULLS LAST"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = (
    r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
)


def normalize_token(expr: str) -> str:
    """Return SQL that trims surrounding whitespace from ``expr`` and converts it to uppercase."""
    return f"upper(regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))"


def parse_decimal(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({normalize_token(expr)}, '{_NUMBER_PATTERN}')
        THEN try_cast({normalize_token(expr)} AS DECIMAL(38, 18)) END"""


def parse_bigint(expr: str) -> str:
    return f"CASE WHEN {parse_decimal(expr)} % 1 = 0 THEN try_cast({parse_decimal(expr)} AS BIGINT) END"


def extract_initial(expr: str, allowed_letters: str) -> str:
    return (
        f"nullif(regexp_extract({normalize_token(expr)}, '^[{allowed_letters}]'), '')"
    )


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def round_scaled(expr: str, decimals: int) -> str:
    return f"round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals}"


def round_binary(expr: str, decimals: int) -> str:
    return f"printf('%.{decimals}f', ({expr})::DOUBLE)::DOUBLE"


def round_fraction(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for the ratio of two integers, using half-even rounding."""
    return f"round_even(({numerator}) * {10**decimals} / ({denominator}), 0) / 1e{decimals}"


def win_probability_sql(rating: str, opponent_rating: str, advantage: str = "0") -> str:
    return f"1 / (1 + pow(10, ({opponent_rating} - {rating} - {advantage}) / 400))"


def venue_advantage_sql(venue: str, advantage: str = "50") -> str:
    return f"(CASE {venue} WHEN 'H' THEN {advantage} WHEN 'A' THEN -{advantage} ELSE 0 END)"


WINS = count_where("result = 'W'")
LOSSES = count_where("result = 'L'")


def cleaned_sql(source_sql: str) -> str:
    """Return SQL that parses ``source_sql`` columns and adds result, goal difference and phase."""
    integer_cols = (
        "tournament_no game_no goals_for goals_against player_1_goals player_2_goals "
        "shots_for shots_against"
    ).split()
    return f"""
    SELECT *, {extract_initial("win_or_loss", "WL")} AS result, goals_for - goals_against AS goal_diff,
        CASE WHEN {normalize_token("round")} IN ('SF', 'SEMIFINAL', 'SEMI-FINAL', 'FINAL', 'F')
            THEN 'Knockout' ELSE 'Group' END AS phase
    FROM (
        SELECT * REPLACE (
            CASE WHEN regexp_full_match({normalize_token("date")}, '{_DATE_PATTERN}')
                AND left({normalize_token("date")}, 4) BETWEEN '1678' AND '2261'
                THEN try_cast({normalize_token("date")} AS TIMESTAMP) END AS date,
            {extract_initial("home_or_away", "HA")} AS home_or_away,
            CASE WHEN {normalize_token("ot")} IN ('YES', 'Y', '1', 'OT', 'O/T', 'T', 'TRUE') THEN true
                WHEN {normalize_token("ot")} IN ('NO', 'N', '0', 'F', 'FALSE') THEN false END AS ot,
            {", ".join(f"{parse_bigint(name)} AS {name}" for name in integer_cols)})
        FROM ({source_sql}))
    """


def sequenced(matches_sql: str, order_by: str = f"{LOG_ORDER}, match_id") -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY {order_by}) AS seq FROM ({matches_sql})
    """


def rated_sql(
    log_sql: str,
    params_sql: str = "SELECT DISTINCT team_id, 20 AS k, 50 AS h, 'none' AS mov FROM steps",
    opponent_start: str = "1500",
) -> str:
    """Return SQL that adds Elo ratings to a sequenced log for each team and parameter set.

    ``params_sql`` selects each team's parameter sets. ``p_milli`` is the win probability and
    ``error`` is its squared error, both as scaled integers.
    """
    return f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, dense_rank() OVER (PARTITION BY team_id ORDER BY opponent) AS slot FROM ({log_sql})
    ), walk AS (
        SELECT team_id, k, h, mov, 0::BIGINT AS seq, others, 1500::DOUBLE AS elo_post,
            0::DOUBLE AS elo_pre, 0::DOUBLE AS opp_elo_pre, 0::DOUBLE AS opp_elo_post,
            0::DOUBLE AS chance, 0::DOUBLE AS margin_factor
        FROM ({params_sql}) JOIN (
            SELECT team_id, list(first_rating ORDER BY slot) AS others
            FROM (SELECT DISTINCT team_id, slot, ({opponent_start})::DOUBLE AS first_rating
                FROM steps)
            GROUP BY team_id) USING (team_id)
        UNION ALL
        SELECT team_id, k, h, mov, seq,
            list_transform(others, lambda x, i: CASE WHEN i = slot THEN q - d ELSE x END),
            r + d, r, q, q - d, e, g
        FROM (
            SELECT w.team_id, k, h, mov, s.seq, slot, others, w.elo_post AS r, others[slot] AS q,
                {venue_advantage_sql("home_or_away", "h")} AS help, {win_probability_sql("r", "q", "help")} AS e,
                CASE WHEN mov = 'simple' AND goal_diff IS NOT NULL
                    THEN ln(abs(goal_diff) + 1) * 2.2 / (0.001 * abs(r + help - q) + 2.2)
                    ELSE 1 END AS g,
                coalesce(k * g * ((result = 'W')::INT - e), 0) AS d
            FROM walk w JOIN steps s ON s.team_id = w.team_id AND s.seq = w.seq + 1)
    )
    SELECT steps.* EXCLUDE (slot), k, h, mov, elo_pre, elo_post, opp_elo_pre, opp_elo_post,
        margin_factor, round_even(chance * 1000, 0)::BIGINT AS p_milli, p_milli / 1000 AS p_win_pre,
        (result = 'W')::INT AS won, (p_milli - 1000 * won) * (p_milli - 1000 * won) AS error
    FROM steps JOIN walk USING (team_id, seq)
    """


def last_matches(log_sql: str, limit: str = "10") -> str:
    return f"SELECT * FROM ({log_sql}) QUALIFY seq > max(seq) OVER (PARTITION BY team_id) - {limit}"


def with_league(log_sql: str) -> str:
    return f"""
    SELECT log.*, coalesce(teams.league, 'Unknown') AS league
    FROM ({log_sql}) log LEFT JOIN teams USING (team_id)
    """


CLEANED = cleaned_sql("SELECT * FROM match_log")
CLEANED_DEDUPLICATED = cleaned_sql("SELECT DISTINCT * FROM match_log")
SEQUENCED = sequenced(CLEANED)
RATED = rated_sql(SEQUENCED)
CURRENT_RATING = round_binary("arg_max(elo_post, seq)", 1)
ROUNDED_BRIER = round_fraction("sum(error)", "1000000 * count(error)", 4)
