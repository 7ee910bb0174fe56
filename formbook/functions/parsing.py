"""Parse manually entered strings into typed values.

Each parser takes a string column name, ignores case and surrounding Unicode whitespace, and
returns null for unparseable input. Parsers never raise, regardless of ANSI mode.

Most input uses a few common spellings, which take a fast path of direct comparisons. Other values
fall back to regular expressions, which are several times more expensive.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.sql import literal, literals

# Accepted spellings of the overtime flag and of the knockout rounds.
TRUE_WORDS = ("YES", "Y", "1", "OT", "O/T", "T", "TRUE")
FALSE_WORDS = ("NO", "N", "0", "F", "FALSE")
SEMIFINAL_WORDS = ("SF", "SEMIFINAL", "SEMI-FINAL")
FINAL_WORDS = ("FINAL", "F")
KNOCKOUT_WORDS = SEMIFINAL_WORDS + FINAL_WORDS

_COMMON_COUNTS = literals(map(str, range(32)))
_PLAIN_COUNT = literal(r"\A[0-9]{1,18}\z")
_NUMERAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"

_PLAIN_DATE = literal(r"\A20[0-9]{2}-[0-9]{2}-[0-9]{2}\z")
# Limit years to the nanosecond timestamp range (1678-2261) so exports load in any dataframe tool.
_YEAR = r"(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_DATE = rf"{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}(?:[ T]{_TIME})?"


def _full_match_pattern(pattern: str) -> str:
    return literal(rf"(?iU)\A\s*+({pattern})\s*+\z")


def _matches_any_sql(raw: str, words: Sequence[str]) -> str:
    return (
        f"{raw} RLIKE {_full_match_pattern('|'.join(map(re.escape, words)))}"
        if words
        else "false"
    )


def is_blank(raw: str) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return F.expr(_matches_any_sql(raw, [""]))


def is_one_of(raw: str, words: Sequence[str]) -> Column:
    """Check whether the string matches one of ``words``."""
    return F.expr(_matches_any_sql(raw, words))


def _parse_initial(raw: str, letters: str) -> Column:
    prefix_cases = (
        f"WHEN startswith({raw}, '{letter}') THEN '{letter}'" for letter in letters
    )
    regex_cases = (
        rf"WHEN {raw} RLIKE r'(?iU)\A\s*+{letter}' THEN '{letter}'"
        for letter in letters
    )
    return F.expr(f"CASE {' '.join(prefix_cases)} {' '.join(regex_cases)} END")


def parse_result(raw: str) -> Column:
    """Parse a result as ``W`` or ``L`` from its first letter."""
    return _parse_initial(raw, "WL")


def parse_venue(raw: str) -> Column:
    """Parse a venue as ``H`` or ``A`` from its first letter."""
    return _parse_initial(raw, "HA")


def parse_flag(raw: str) -> Column:
    """Parse the accepted spellings of yes and no as a boolean."""

    def build_in_list(words: Sequence[str]) -> str:
        return literals(
            case(word) for word in words for case in (str.upper, str.lower, str.title)
        )

    return F.expr(f"""
        CASE
            WHEN {raw} IN ({build_in_list(FALSE_WORDS)}) THEN false
            WHEN {raw} IN ({build_in_list(TRUE_WORDS)}) OR {_matches_any_sql(raw, TRUE_WORDS)} THEN true
            WHEN {_matches_any_sql(raw, FALSE_WORDS)} THEN false
        END""")


def parse_phase(raw: str, knockout_rounds: Sequence[str] = KNOCKOUT_WORDS) -> Column:
    """Map ``knockout_rounds`` to ``Knockout`` and everything else, including null, to ``Group``."""
    return F.expr(f"if({_matches_any_sql(raw, knockout_rounds)}, 'Knockout', 'Group')")


def parse_date(raw: str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a year-month-day date with an optional time as ``timestamp_ntz``.

    ``other_formats`` are fallback Spark datetime patterns, tried in order for any other format.
    """
    normalized = (
        f"replace(regexp_extract({raw}, {_full_match_pattern(_DATE)}), 't', 'T')"
    )
    fallbacks = [
        f"try_to_timestamp(trim({raw}), {literal(pattern)})"
        for pattern in other_formats
    ]
    return F.expr(f"""
        CASE
            WHEN {raw} RLIKE {_PLAIN_DATE} THEN try_cast({raw} AS timestamp_ntz)
            WHEN {raw} RLIKE {_full_match_pattern(_DATE)} THEN try_cast({normalized} AS timestamp_ntz)
            ELSE cast(coalesce({", ".join([*fallbacks, "NULL"])}) AS timestamp_ntz)
        END""")


def parse_count(raw: str) -> Column:
    """Parse a decimal string representing a 64-bit integer, such as ``5``, ``5.0`` or ``1e2``.

    A value is an integer if and only if rounding preserves its significant digits, a check that
    needs no floating point. Magnitude is checked first, as rounding would expand a huge exponent.

    This rare path is wrapped in a lambda, which Spark excludes from codegen. Inlining it for every
    count column would generate a method too large for the JVM to compile.
    """
    digits = "btrim(regexp_replace(numeral, '(?i)e.*|[^0-9]', ''), '0')"
    rounded = "try_cast(numeral AS decimal(19, 0))"
    return F.expr(f"""
        CASE
            WHEN {raw} IN ({_COMMON_COUNTS}) OR {raw} RLIKE {_PLAIN_COUNT} THEN bigint({raw})
            WHEN {raw} IS NOT NULL THEN transform(
                array(regexp_extract({raw}, {_full_match_pattern(_NUMERAL)})),
                numeral -> CASE
                    WHEN numeral = '' THEN NULL
                    WHEN {digits} = '' THEN 0
                    WHEN abs(try_cast(numeral AS double)) < 1 THEN NULL
                    WHEN abs(try_cast(numeral AS double)) > 1e19 THEN NULL
                    WHEN {digits} = btrim(string({rounded}), '-0')
                        THEN try_cast({rounded} AS bigint)
                END)[0]
        END""")


def parse_number(raw: str) -> Column:
    """Parse a decimal string as a finite double."""
    return finite_or_null(
        f"try_cast(regexp_extract({raw}, {_full_match_pattern(_NUMERAL)}) AS double)"
    )


def is_finite(value: str) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above all numbers."""
    return F.expr(f"{value} > double('-inf') AND {value} < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), F.expr(value))
