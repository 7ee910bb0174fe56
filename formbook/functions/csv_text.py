"""Split a column of CSV text into records and fields.

Spark's ``from_csv`` parses a single record with a fixed schema. Each upload is a whole file with
its own header, so it is parsed with regular expressions instead. Possessive quantifiers keep
matching linear and avoid JVM stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.sql import literal

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BLANK_LINES = r"(?:[ \t]*+\r?\n)*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_NEXT_RECORD = literal(
    rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}(?![ \t]*+\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
)
_NEXT_FIELD = literal(rf"\G({_FIELD}),")
_OUTER_QUOTES = literal(r'\A"|"\z')


def split_csv_records(content: str) -> Column:
    """Split a file into records, including the header. Skip lines with only spaces and tabs."""
    return F.expr(f"regexp_extract_all({content}, {_NEXT_RECORD})")


def first_csv_record(content: str) -> Column:
    """Return the first record of a file, or an empty string if there is none."""
    return F.expr(f"coalesce(regexp_extract({content}, {_NEXT_RECORD}), '')")


def split_csv_fields(record: str) -> Column:
    """Split a record into fields and unquote them."""
    return F.expr(f"""
        CASE
            WHEN NOT contains({record}, '"') THEN split({record}, ',')
            ELSE transform(
                regexp_extract_all({record} || ',', {_NEXT_FIELD}),
                field -> if(
                    startswith(field, '"'),
                    replace(regexp_replace(field, {_OUTER_QUOTES}, ''), '""', '"'),
                    field))
        END""")
