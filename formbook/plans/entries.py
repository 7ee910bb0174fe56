"""Queries that ingest, clean, validate and correct match entries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from formbook.jobs.audit import audit_matches
from formbook.jobs.edits import MatchStore
from formbook.jobs.ingest import archive_logs, ingest
from formbook.operators import quality
from formbook.operators.match_log import CHRONOLOGY
from formbook.operators.names import resolve_opponents
from formbook.plans.inputs import load_cleaned_log, create_output_folder
from formbook.sources.schemas import DERIVED_COLUMNS, RAW_COLUMNS
from formbook.sources.tables import read_table, table_path
from formbook.sources.uploads import EXTRAS, validate_headers, load_uploads
from formbook.sources.workspace import output_folder


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each uploaded file's header and report missing or duplicate required columns."""
    validated_df = validate_headers(read_table(spark, folder, "match_files"))
    return validated_df.select("file_id", "team_id", "accepted", "missing", "repeated")


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest accepted uploads into one raw text table, quarantining invalid files and records."""
    uploads = load_uploads(read_table(spark, folder, "match_files"))
    uploads_without_extras = replace(uploads, records=uploads.records.drop(EXTRAS))
    return ingest(uploads_without_extras, create_output_folder(spark, "ingest")).matches


def csv_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all uploads as one cleaned table and return it with extra fields exploded."""
    matches_df = archive_logs(
        spark, table_path(folder, "match_files"), output_folder(spark, "archive")
    )
    return matches_df.selectExpr(
        "*", f"posexplode_outer({EXTRAS}) AS (place, extra)"
    ).selectExpr(
        *("file_id", "record_no", "coalesce(place + 1, 0) AS extra_no", "team_id"),
        *(
            *RAW_COLUMNS,
            *DERIVED_COLUMNS,
            "extra.name AS extra_name",
            "extra.value AS extra_value",
        ),
    )


def normalize_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all entries with typed columns and the derived result, goal difference and phase."""
    return load_cleaned_log(spark, folder).rows.drop("logged_at")


def match_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each team's matches in chronological order."""
    log = load_cleaned_log(spark, folder)
    sequenced_log = log.with_rows(log.rows.select(*log.by, *log.order)).sequenced()
    return sequenced_log.rows.select("team_id", "seq", "match_id", *CHRONOLOGY)


def latest_match_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to the latest entry per game, with entry and delivery counts."""
    return quality.get_latest_entries(load_cleaned_log(spark, folder).rows)


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw columns: missing and unparseable counts, and the top unparseable value."""
    return quality.profile_columns(read_table(spark, folder, "match_log"))


def match_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine entries with inconsistent results, goals or shots, and list rule violations."""
    return audit_matches(
        read_table(spark, folder, "match_log"), output_folder(spark, "audit")
    )


def missing_game_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of missing game numbers for each team and tournament."""
    return quality.missing_games(load_cleaned_log(spark, folder))


def opponent_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each raw opponent name to the best-matching roster entry."""
    roster_df = read_table(spark, folder, "opponent_roster")
    return resolve_opponents(read_table(spark, folder, "match_log"), roster_df)


def merge_match_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw matches, apply the edit feed's upserts and deletes, and return the result."""
    store = MatchStore(spark, output_folder(spark, "match-store"))
    store.load(read_table(spark, folder, "match_log"))
    store.merge(read_table(spark, folder, "match_edits"))
    return store.matches()
