"""Read match logs from CSV files of any size, each with its own header."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.csv_text import split_csv_fields, first_csv_record
from formbook.functions.sql import identifier
from formbook.operators.joins import broadcast_if_small
from formbook.sources import filesystem
from formbook.sources.uploads import (
    OVERLONG,
    LoadedLogs,
    map_fields_to_columns,
    validate_headers,
    extra_field,
    header_layout,
)
from formbook.sources.workspace import checkpoint_table

_LINEAGE_COLUMNS = ("file_id", "file_offset", "record_no")


def load_csv_files(spark: SparkSession, path: str) -> LoadedLogs:
    """Read a CSV file, folder or glob, resolving each file's columns by name.

    An initial pass finds each file's header (its first non-blank line) and detects multiline
    quoted fields. Files with such fields are each read by a single task; the rest can be split
    across tasks. A file with an invalid header is rejected without affecting the others.

    Partition folders such as ``season=2025`` become columns. ``team_id`` comes from the record,
    falling back to the partition value and then to 0. It is a string if any header includes it.

    Raises:
        ValueError: If no file contains every required column exactly once.
    """
    files = checkpoint_table(validate_headers(_read_first_lines(spark, path)))
    accepted = files.filter("accepted")
    has_team_id = F.array_contains("header", "team_id")
    # Only paths are collected, which the driver already holds when planning any scan.
    file_groups = (
        accepted.groupBy(F.size("header").alias("width"), "multi_line")
        .agg(
            F.collect_list("file_id").alias("uris"),
            F.bool_or(has_team_id).alias("names_team"),
        )
        .collect()
    )
    if not file_groups:
        raise ValueError(
            f"no usable log in {path}{_describe_first_header_error(files)}"
        )

    partition_cols = files.schema["folders"].dataType.names[1:]
    default_team_id = (
        F.coalesce("folders.team_id", F.lit("0"))
        if "team_id" in partition_cols
        else F.lit(0)
    )
    team_id = default_team_id
    if any(group.names_team for group in file_groups):
        default_team_id = default_team_id.cast("string")
        team_id = F.coalesce(extra_field("team_id"), default_team_id)

    scans = (
        _scan(spark, group.uris, group.width, group.multi_line) for group in file_groups
    )
    layouts = accepted.select("file_id", "folders", header_layout().alias("layout"))
    records = map_fields_to_columns(
        reduce(DataFrame.union, scans).join(broadcast_if_small(layouts), "file_id")
    )
    partition_values = {
        name: F.col("folders")[name]
        for name in partition_cols
        if name not in records.columns
    }
    return LoadedLogs(
        records.withColumns({**partition_values, "team_id": team_id}).drop("folders"),
        _LINEAGE_COLUMNS,
        files.drop("folders", "multi_line"),
        teams=accepted.filter(~has_team_id)
        .select(default_team_id.alias("team_id"))
        .distinct(),
    )


def _read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's header line (as ``content``), partition values and ``multi_line`` flag."""
    lines = spark.read.text(path)
    partition_cols = lines.columns[1:]
    if not partition_cols:
        lines = spark.read.text(path, recursiveFileLookup=True)
    with_metadata = lines.select(
        F.struct("_metadata.file_path", *map(identifier, partition_cols)).alias(
            "folders"
        ),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.expr("""(length(value) - length(replace(value, '"', ''))) % 2 = 1""").alias(
            "unclosed"
        ),
        "value",
    )
    has_text = F.col("value").rlike("[^ \t]")
    return (
        with_metadata.filter(F.col("unclosed") | (F.col("place.file_block_start") == 0))
        .groupBy("folders")
        .agg(
            F.min_by("value", F.when(has_text, F.col("place"))).alias("content"),
            F.bool_or("unclosed").alias("multi_line"),
        )
        .withColumn("file_id", F.col("folders.file_path"))
    )


def _describe_first_header_error(files: DataFrame) -> str:
    first_file = files.orderBy("file_id").first()
    error_kinds = [
        kind for kind in ("missing", "repeated") if first_file and first_file[kind]
    ]
    return "".join(
        f"; required columns are {kind}: {first_file[kind]}" for kind in error_kinds
    )


def _scan(
    spark: SparkSession, uris: Sequence[str], width: int, multi_line: bool
) -> DataFrame:
    """Read files with ``width`` header columns into a positional ``fields`` array per record."""
    field_names = [f"field_{index}" for index in range(width)]
    records = (
        spark.read.schema(
            ", ".join(f"{name} string" for name in [*field_names, "irregular"])
        )
        .options(header=True, escape='"', multiLine=multi_line, columnPruning=False)
        .option("columnNameOfCorruptRecord", "irregular")
        .csv([filesystem.escape_glob(unquote(uri)) for uri in uris])
    )
    # The corrupt record column holds the raw text of records with too few or too many fields.
    corrupt_record = F.col("irregular")
    with_lineage = records.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("file_offset"),
        F.monotonically_increasing_id().alias("record_no"),
        F.when(corrupt_record.isNotNull(), first_csv_record("irregular")).alias(
            "irregular"
        ),
        F.array(*field_names).alias("fields"),
    )
    # Spark disallows querying only the corrupt record column, so also reference a data field.
    is_blank_line = corrupt_record.eqNullSafe("") & F.isnull(F.get("fields", width - 1))
    overlong = F.when(F.size(split_csv_fields("irregular")) > width, corrupt_record)
    return with_lineage.filter(~is_blank_line).select(
        *_LINEAGE_COLUMNS, "fields", overlong.alias(OVERLONG)
    )
