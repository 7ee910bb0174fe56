"""Match log column definitions and input table schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Required match log columns, in their documented order.
RAW_COLUMNS = (
    "date",
    "tournament_no",
    "round",
    "game_no",
    "map",
    "opponent",
    "home_or_away",
    "win_or_loss",
    "ot",
    "score",
    "goals_for",
    "goals_against",
    "player_1_goals",
    "player_2_goals",
    "shots_for",
    "shots_against",
)
DERIVED_COLUMNS = ("result", "goal_diff", "phase")
GOAL_COLUMNS = ("goals_for", "goals_against", "player_1_goals", "player_2_goals")
SHOT_COLUMNS = ("shots_for", "shots_against")

# CSV values parsed as null: the missing-value markers that spreadsheets and pandas write.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

RAW_FIELDS = ", ".join(f"{name} string" for name in RAW_COLUMNS)
CLEANED_FIELDS = """
    date timestamp_ntz, tournament_no bigint, round string, game_no bigint, map string,
    opponent string, home_or_away string, win_or_loss string, ot boolean, score string,
    goals_for bigint, goals_against bigint, player_1_goals bigint, player_2_goals bigint,
    shots_for bigint, shots_against bigint, result string, goal_diff bigint, phase string
"""

TABLE_SCHEMAS = {
    "match_log": f"match_id bigint, team_id bigint, logged_at timestamp_ntz, {RAW_FIELDS}",
    "match_files": """
        file_id bigint, team_id bigint, file_name string, uploaded_at timestamp_ntz, content string
    """,
    "match_edits": f"""
        edit_id bigint, match_id bigint, team_id bigint, edited_at timestamp_ntz, edit_kind string,
        {RAW_FIELDS}
    """,
    "forecasts": """
        forecast_id bigint, match_id bigint, forecaster string, issued_at timestamp_ntz,
        p double, y double
    """,
    "pairings": """
        pairing_id bigint, team_id bigint, opponent string, home_or_away string,
        scheduled_at timestamp_ntz
    """,
    "rating_pairs": "pair_id bigint, rating_a double, rating_b double, score_a double, k double",
    "report_requests": """
        request_id bigint, team_id bigint, per_tournament boolean, split_phase boolean,
        use_elo boolean, elo_k double, elo_home_adv double, elo_mov string,
        calibration_bins int, scout_recent int
    """,
    "teams": """
        team_id bigint, team_name string, league string, player_1_id bigint, player_2_id bigint
    """,
    "opponent_roster": "opponent_id bigint, opponent_name string, tier string",
}


def require_columns(
    present: Sequence[str], required: Sequence[str] = RAW_COLUMNS
) -> None:
    """Raise ``ValueError`` listing any missing required columns. Names are case-sensitive."""
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of ``df`` plus ``fields_ddl`` as a nullable UDF output schema."""
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)]).toNullable()
