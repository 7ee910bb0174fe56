"""Parse uploaded match logs from a table that holds one whole CSV file per ``content`` value.

Each file's header is validated independently, so an invalid file never blocks the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    first_csv_record,
)
from formbook.functions.sql import columns, literal, literals
from formbook.sources.schemas import DERIVED_COLUMNS, NULL_TOKENS, RAW_COLUMNS

OVERLONG = "overlong_record"
EXTRAS = "extra_columns"


@dataclass(frozen=True)
class LoadedLogs:
    """The result of loading CSV match logs.

    Attributes:
        records: All data records, with the raw columns as strings. ``EXTRAS`` lists the ``name``
            and ``value`` of each extra field in header order, and ``OVERLONG`` holds the raw text
            of any record that has more fields than its header.
        tiebreak: The columns that define the original order of the records.
        files: All files, with the columns added by ``validate_headers``.
        teams: The teams that have a log, even if their files contain no records.
    """

    records: DataFrame
    tiebreak: tuple[str, ...]
    files: DataFrame
    teams: DataFrame | None = None

    @property
    def rejected(self) -> DataFrame:
        """Files whose header has a missing or duplicated required column."""
        return self.files.filter("NOT accepted").drop("header", "accepted")

    @property
    def matches(self) -> DataFrame:
        """Records with no more fields than their header."""
        return self.records.filter(F.isnull(OVERLONG)).drop(OVERLONG)

    @property
    def quarantined(self) -> DataFrame:
        """Source position and raw text of records with more fields than their header."""
        return self.records.filter(F.isnotnull(OVERLONG)).select(
            *self.tiebreak, OVERLONG
        )

    def with_columns(self, names: Sequence[str]) -> LoadedLogs:
        """Promote the first extra field matching each name to a column, or null if absent."""
        if not names:
            return self
        is_first = f"array_position({EXTRAS}.name, extra.name) = place + 1"
        is_promoted = f"extra.name IN ({literals(names)}) AND {is_first}"
        remaining = F.expr(f"filter({EXTRAS}, (extra, place) -> NOT ({is_promoted}))")
        promoted = {name: extra_field(name) for name in names}
        return replace(
            self, records=self.records.withColumns({**promoted, EXTRAS: remaining})
        )


def extra_field(name: str) -> Column:
    """Return the value of the record's first extra field whose name matches exactly."""
    return F.expr(
        f"get({EXTRAS}.value, int(array_position({EXTRAS}.name, {literal(name)})) - 1)"
    )


def validate_headers(uploads: DataFrame) -> DataFrame:
    """Validate each file's header, adding ``header``, ``missing``, ``repeated`` and ``accepted``.

    Column names must match exactly but may appear in any order. Extra columns are allowed.
    """
    required = f"array({literals(RAW_COLUMNS)})"
    is_repeated = "name -> size(header) - size(array_remove(header, name)) > 1"
    error_exprs = {
        "missing": f"array_join(array_except({required}, header), ',')",
        "repeated": f"array_join(filter({required}, {is_repeated}), ',')",
    }
    return (
        uploads.withColumn("header", first_csv_record("content"))
        .withColumn("header", _with_pushdown_barrier(split_csv_fields("header")))
        .withColumns(columns(error_exprs))
        .withColumn("accepted", F.expr("missing = '' AND repeated = ''"))
    )


def load_uploads(uploads: DataFrame, keep: Sequence[str] = ("team_id",)) -> LoadedLogs:
    """Split the accepted uploads into records, keyed by ``file_id`` and ``record_no``.

    Fields remain untrimmed strings, and short records are padded with nulls.

    Args:
        keep: Columns to pass through to every record, if present in ``uploads``.
    """
    passthrough_cols = [name for name in keep if name in uploads.columns]
    validated = validate_headers(uploads)
    lines = F.posexplode(F.when(F.col("accepted"), split_csv_records("content")))
    records = (
        validated.withColumn("layout", header_layout())
        .select(
            "file_id", lines.alias("record_no", "record"), *passthrough_cols, "layout"
        )
        .filter("record_no > 0")
        .withColumn("record_no", F.expr("bigint(record_no)"))
        .withColumn("fields", _with_pushdown_barrier(split_csv_fields("record")))
        .withColumn(OVERLONG, F.expr("if(size(fields) > layout.width, record, NULL)"))
        .drop("record")
    )
    return LoadedLogs(
        map_fields_to_columns(records), ("file_id", "record_no"), validated
    )


def header_layout() -> Column:
    """Return a struct with the ``header`` width and the index of each required and extra column."""
    required = literals(RAW_COLUMNS)
    known = literals([*RAW_COLUMNS, *DERIVED_COLUMNS])
    return F.expr(f"""struct(
        size(header) AS width,
        transform(array({required}), name -> int(array_position(header, name)) - 1) AS places,
        filter(
            transform(header, (name, place) -> named_struct('name', name, 'place', place)),
            extra -> extra.name NOT IN ({known})) AS extras)""")


def map_fields_to_columns(records: DataFrame) -> DataFrame:
    """Map ``fields`` to the raw columns and ``EXTRAS`` using ``layout``, then drop both inputs."""

    def field_sql(index: str) -> str:
        return f"if(get(fields, {index}) IN ({literals(NULL_TOKENS)}), NULL, get(fields, {index}))"

    raw_exprs = {
        name: field_sql(f"layout.places[{i}]") for i, name in enumerate(RAW_COLUMNS)
    }
    extra_expr = (
        f"named_struct('name', extra.name, 'value', {field_sql('extra.place')})"
    )
    output_cols = columns(
        {**raw_exprs, EXTRAS: f"transform(layout.extras, extra -> {extra_expr})"}
    )
    return records.withColumns(output_cols).drop("layout", "fields")


def _with_pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a generator so that Spark cannot inline it into downstream filters."""
    return F.explode(F.array(column))
