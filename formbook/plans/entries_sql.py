"""DuckDB reference SQL for the queries in ``formbook.plans.entries``."""

from formbook.plans.inputs_sql import (
    CLEANED,
    SEQUENCED,
    cleaned_sql,
    count_where,
    normalize_token,
)
from formbook.sources.schemas import NULL_TOKENS, RAW_COLUMNS

_RAW_COLUMN_LIST = ", ".join(RAW_COLUMNS)
_NULL_TOKENS = str(list(NULL_TOKENS))
_REQUIRED_COLUMNS = str(list(RAW_COLUMNS))

# One row per CSV record in each upload. The header is record 0.
_CSV_RECORDS = r"""
SELECT file_id, team_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
    list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
            ELSE f END) AS fields
FROM (
    SELECT file_id, team_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
            '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS lines
        FROM match_files))
WHERE NOT regexp_full_match(line, '[ \t]*')
"""

_HEADERS = f"""
SELECT f.*, coalesce(r.fields, []) AS header,
    coalesce(array_to_string(
        list_filter({_REQUIRED_COLUMNS}, lambda c: NOT list_contains(coalesce(r.fields, []), c)), ','), '')
        AS missing,
    coalesce(array_to_string(
        list_filter({_REQUIRED_COLUMNS}, lambda c: len(list_filter(r.fields, lambda x: x = c)) > 1),
        ','), '') AS repeated,
    missing = '' AND repeated = '' AS accepted
FROM match_files f LEFT JOIN ({_CSV_RECORDS}) r ON r.file_id = f.file_id AND r.record_no = 0
"""

CSV_HEADER_CHECK = (
    f"SELECT file_id, team_id, accepted, missing, repeated FROM ({_HEADERS})"
)


def _csv_field_sql(name: str) -> str:
    field_expr = f"fields[list_position(header, '{name}')]"
    return f"CASE WHEN NOT list_contains({_NULL_TOKENS}, {field_expr}) THEN {field_expr} END AS {name}"


_LOADED = f"""
SELECT file_id, record_no, r.team_id, {", ".join(map(_csv_field_sql, [*RAW_COLUMNS, "p_win_pre"]))},
    header, fields
FROM ({_CSV_RECORDS}) r JOIN ({_HEADERS}) USING (file_id)
WHERE accepted AND record_no > 0 AND len(fields) <= len(header)
"""

UPLOADED_RECORDS = f"SELECT * EXCLUDE (header, fields) FROM ({_LOADED})"

CSV_INGEST = f"SELECT * EXCLUDE (p_win_pre) FROM ({UPLOADED_RECORDS})"

CSV_LOG_ARCHIVE = f"""
WITH extras AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY place) AS number
    FROM (
        SELECT file_id, generate_subscripts(header, 1) AS place, unnest(header) AS extra_name
        FROM ({_HEADERS}))
    WHERE NOT list_contains({_REQUIRED_COLUMNS} || ['result', 'goal_diff', 'phase'], extra_name))
SELECT file_id, record_no, coalesce(number, 0)::INTEGER AS extra_no, team_id, {_RAW_COLUMN_LIST},
    result, goal_diff, phase, extra_name,
    CASE WHEN NOT list_contains({_NULL_TOKENS}, fields[place]) THEN fields[place] END AS extra_value
FROM ({cleaned_sql(_LOADED)}) LEFT JOIN extras USING (file_id)
"""

NORMALIZE_MATCHES = f"SELECT * EXCLUDE (logged_at) FROM ({CLEANED})"

MATCH_SEQUENCE = (
    f"SELECT team_id, seq, match_id, date, tournament_no, game_no FROM ({SEQUENCED})"
)

LATEST_MATCH_ENTRIES = f"""
SELECT match_id, team_id, tournament_no, game_no, date, opponent, result,
    count(DISTINCT match_id) OVER game AS entries, count(*) OVER game AS deliveries,
    count(DISTINCT result) OVER game = 2 AS conflicting
FROM ({CLEANED})
WINDOW game AS (PARTITION BY team_id, tournament_no, game_no,
    CASE WHEN tournament_no IS NULL OR game_no IS NULL THEN match_id END)
QUALIFY row_number() OVER (game ORDER BY logged_at DESC, match_id DESC) = 1
"""

_PARSED_COLUMNS = [
    name for name in RAW_COLUMNS if name not in ("round", "map", "opponent", "score")
]
_RAW_AND_PARSED = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, raw.{name} AS value,
        {"result" if name == "win_or_loss" else name} IS NOT NULL AS parsed FROM both_forms"""
    for name in _PARSED_COLUMNS
)

COLUMN_QUALITY_PROFILE = f"""
WITH both_forms AS MATERIALIZED ({cleaned_sql("SELECT *, match_log AS raw FROM match_log")}),
cells AS (SELECT *, NOT parsed AND {normalize_token("value")} <> '' AS bad FROM ({_RAW_AND_PARSED})),
top AS (
    SELECT column_name, value AS top_unreadable, count(*) AS top_count FROM cells WHERE bad
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1)
SELECT column_name, {count_where("value IS NULL AND NOT parsed")} AS absent,
    {count_where(normalize_token("value") + " = ''")} AS blank, {count_where("parsed")} AS readable,
    {count_where("bad")} AS unreadable, count(DISTINCT value) FILTER (bad) AS unreadable_values,
    max(top_unreadable) AS top_unreadable, coalesce(max(top_count), 0) AS top_count
FROM (SELECT unnest({_PARSED_COLUMNS}) AS column_name)
    LEFT JOIN cells USING (column_name) LEFT JOIN top USING (column_name)
GROUP BY column_name
"""

MATCH_CONSISTENCY_AUDIT = f"""
SELECT DISTINCT match_id, rule, team_id
FROM (
    SELECT match_id, team_id, unnest([
        CASE WHEN result = 'W' AND goals_for <= goals_against
            OR result = 'L' AND goals_for >= goals_against THEN 'result_vs_goals' END,
        CASE WHEN player_1_goals + player_2_goals <> goals_for THEN 'player_goals' END,
        CASE WHEN goals_for > shots_for OR goals_against > shots_against
            THEN 'goals_over_shots' END,
        CASE WHEN goals_for < 0 OR goals_against < 0 OR player_1_goals < 0 OR player_2_goals < 0
            OR shots_for < 0 OR shots_against < 0 THEN 'negative_count' END]) AS rule
    FROM ({CLEANED}))
WHERE rule IS NOT NULL
"""

MISSING_GAME_RANGES = f"""
SELECT team_id, tournament_no,
    lag(game_no, 1, 0) OVER (PARTITION BY team_id, tournament_no ORDER BY game_no) + 1
        AS first_missing,
    game_no - 1 AS last_missing, game_no - first_missing AS missing_games
FROM ({CLEANED})
WHERE tournament_no IS NOT NULL AND game_no >= 1
QUALIFY missing_games > 0
"""

VALID_EDITS = f"""
SELECT *, {normalize_token("edit_kind")} AS kind FROM match_edits WHERE kind IN ('UPSERT', 'DELETE')
"""

MERGE_MATCH_EDITS = f"""
WITH latest AS (
    SELECT * FROM ({VALID_EDITS})
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT DISTINCT match_id, team_id, 'logged' AS origin, logged_at AS changed_at, {_RAW_COLUMN_LIST}
FROM match_log WHERE match_id NOT IN (SELECT match_id FROM latest)
UNION ALL
SELECT match_id, team_id,
    CASE WHEN match_id IN (SELECT match_id FROM match_log) THEN 'updated' ELSE 'inserted' END,
    edited_at, {_RAW_COLUMN_LIST}
FROM latest WHERE kind = 'UPSERT'
"""
