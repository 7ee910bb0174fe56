"""Tests for parsing manually entered values. All malformed inputs are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from fractions import Fraction

import pytest

from formbook import normalize
from formbook.functions import parsing
from tests.samples import entry, make_dataframe, values


def parsed(spark, parse, raw_values) -> dict:
    df = make_dataframe(
        spark, [(text,) for text in raw_values], "raw string"
    ).repartition(1)
    return dict(df.select("raw", parse("raw")).collect())


CASES = {
    parsing.parse_result: {
        "W": "W",
        " won": "W",
        "\u00a0lose\u3000": "L",
        "\tL": "L",
        "draw": None,
        "Ｗ": None,
        "": None,
        None: None,
    },
    parsing.parse_venue: {
        "Home": "H",
        " a": "A",
        "neutral": None,
        "@": None,
        None: None,
    },
    parsing.parse_flag: {
        "o/t": True,
        " tRuE ": True,
        "1": True,
        "F": False,
        "\tno": False,
        "1.0": None,
        "yes please": None,
        None: None,
    },
    parsing.parse_phase: {
        " sf ": "Knockout",
        "Semi-Final": "Knockout",
        "f": "Knockout",
        "QF": "Group",
        "Finals": "Group",
        None: "Group",
    },
    parsing.parse_date: {
        "2025-08-01": datetime(2025, 8, 1),
        "\u00a02025-8-1 ": datetime(2025, 8, 1),
        "2024-02-29t07:05": datetime(2024, 2, 29, 7, 5),
        "1678-01-01 23:59:59": datetime(1678, 1, 1, 23, 59, 59),
        "2261-12-31": datetime(2261, 12, 31),
        "1677-12-31": None,
        "2262-01-01": None,
        "2025-02-30": None,
        "2025-08-01 24:00": None,
        "2025-08-01 12:00:00Z": None,
        "2025-08": None,
        "08/01/2025": None,
        "today": None,
        None: None,
    },
    parsing.parse_count: {
        "5": 5,
        "05": 5,
        " +5\u00a0": 5,
        "5.": 5,
        "1E2": 100,
        "-3": -3,
        "-0.0": 0,
        "0e999999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "5." + "0" * 60 + "1": None,
        "1e-999999999": None,
        "1e999999999": None,
        "2.5": None,
        "5d": None,
        "\x005": None,
        "３": None,
        "inf": None,
        ".": None,
        "": None,
        None: None,
    },
    parsing.parse_number: {
        " .5": 0.5,
        "-2e-1": -0.2,
        "1e999": None,
        "NaN": None,
        "0.5f": None,
    },
}


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parser_handles_valid_and_invalid_inputs(spark, parse):
    assert parsed(spark, parse, CASES[parse]) == CASES[parse]


def test_parse_count_matches_exact_arithmetic(spark):
    rng = random.Random(0)

    def random_digits(max_length: int) -> str:
        return "".join(rng.choices("0000159", k=rng.randint(1, max_length)))

    def parse_exact_int64(text: str) -> int | None:
        value = Fraction(text)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    inputs = {
        rng.choice(["", "+", "-"])
        + random_digits(21)
        + rng.choice(["", "." + random_digits(4), "." + random_digits(45)])
        + rng.choice(["", f"e{rng.randint(-25, 25)}"])
        for _ in range(5000)
    }
    assert parsed(spark, parsing.parse_count, inputs) == {
        text: parse_exact_int64(text) for text in inputs
    }


def test_normalize_derives_columns_and_preserves_others(spark):
    entries = [
        entry(1, round="Semifinal", win_or_loss="Loss", opponent=" Otters "),
        entry(2, goals_for="many", win_or_loss=None),
    ]
    cleaned_df = normalize(make_dataframe(spark, entries, "match_log"))
    assert values(
        cleaned_df, "match_id", "result", "goal_diff", "phase", "opponent"
    ) == [
        (1, "L", 2, "Knockout", " Otters "),
        (2, None, None, "Group", "Otters"),
    ]


def test_normalize_is_idempotent(spark):
    cleaned_df = normalize(
        make_dataframe(spark, [entry(1, date="2025-03-01 18:30", ot="y")], "match_log")
    )
    assert values(normalize(cleaned_df)) == values(cleaned_df)


def test_goal_difference_is_null_on_overflow(spark):
    overflow_entry = entry(1, goals_for=str(2**63 - 1), goals_against="-1")
    assert values(
        normalize(make_dataframe(spark, [overflow_entry], "match_log")), "goal_diff"
    ) == [(None,)]


def test_normalize_accepts_custom_date_formats_and_knockout_rounds(spark):
    raw_df = make_dataframe(
        spark, [entry(1, date="08/01/2025", round="last 8's")], "match_log"
    )
    cleaned_df = normalize(
        raw_df, date_formats=["MM/dd/yyyy"], knockout_rounds=["Last 8's"]
    )
    assert values(cleaned_df, "date", "phase") == [(datetime(2025, 8, 1), "Knockout")]


def test_normalize_reports_missing_columns_in_order(spark):
    with pytest.raises(ValueError, match="missing: map, ot$"):
        normalize(make_dataframe(spark, [], "match_log").drop("ot", "map"))
