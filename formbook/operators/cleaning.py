"""Parse raw match records into typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.parsing import (
    KNOCKOUT_WORDS,
    parse_count,
    parse_date,
    parse_flag,
    parse_phase,
    parse_result,
    parse_venue,
)
from formbook.sources.schemas import GOAL_COLUMNS, SHOT_COLUMNS, require_columns

COUNT_COLUMNS = ("tournament_no", "game_no", *GOAL_COLUMNS, *SHOT_COLUMNS)


def normalize(
    raw: DataFrame,
    date_formats: Sequence[str] = (),
    knockout_rounds: Sequence[str] = KNOCKOUT_WORDS,
) -> DataFrame:
    """Parse the raw columns and add ``result``, ``goal_diff`` and ``phase``.

    This is a projection, so it supports batch and streaming input. Unparseable values become null,
    no rows are dropped, and other columns pass through. The result comes from ``win_or_loss`` alone
    and is never inferred from the goals.

    Args:
        date_formats: Spark datetime patterns to accept in addition to year-month-day.
        knockout_rounds: The round labels that count as the knockout phase.
    """
    require_columns(raw.columns)
    return normalize_available_columns(raw, date_formats, knockout_rounds)


def normalize_available_columns(
    raw: DataFrame,
    date_formats: Sequence[str] = (),
    knockout_rounds: Sequence[str] = KNOCKOUT_WORDS,
) -> DataFrame:
    """Like ``normalize``, but skip any raw columns missing from the input."""
    available_cols = set(raw.columns)
    parsers = {
        "date": partial(parse_date, other_formats=date_formats),
        "home_or_away": parse_venue,
        "ot": parse_flag,
        **dict.fromkeys(COUNT_COLUMNS, parse_count),
    }
    parsed_cols = {
        name: parse(f"string({name})")
        for name, parse in parsers.items()
        if name in available_cols
    }
    derived_cols = {}
    if "win_or_loss" in available_cols:
        derived_cols["result"] = parse_result("string(win_or_loss)")
    if {"goals_for", "goals_against"} <= available_cols:
        derived_cols["goal_diff"] = F.try_subtract("goals_for", "goals_against")
    if "round" in available_cols:
        derived_cols["phase"] = parse_phase("string(round)", knockout_rounds)
    return raw.withColumns(parsed_cols).withColumns(derived_cols)
