"""Load CSV logs into a table, and report quarantined records and rejected files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.concurrency import run_concurrently
from formbook.operators.cleaning import normalize
from formbook.operators.ratings import RATING_COLUMNS
from formbook.sources import filesystem
from formbook.sources.artifacts import OutputFolder, new_run
from formbook.sources.csv_files import load_csv_files
from formbook.sources.schemas import DERIVED_COLUMNS
from formbook.sources.tables import scan_parquet
from formbook.sources.uploads import LoadedLogs, load_uploads

MAX_EXTRA_COLUMNS = 50
# Column names that the summary adds to match rows.
_RESERVED_COLUMNS = (*DERIVED_COLUMNS, *RATING_COLUMNS, "recency", "p", "y", "bin_idx")


def open_logs(spark: SparkSession, source: str) -> LoadedLogs:
    """Load ``source`` as an uploads table if it ends in ``.parquet``, otherwise as CSV files.

    Raises:
        FileNotFoundError: If ``source`` does not exist.
    """
    if not filesystem.glob(spark, source):
        raise FileNotFoundError(f"input not found: {source}")
    if source.rstrip("/").endswith(".parquet"):
        return load_uploads(scan_parquet(spark, source, "match_files"))
    return load_csv_files(spark, source)


def promote_common_fields(
    loaded: LoadedLogs, max_columns: int = MAX_EXTRA_COLUMNS
) -> LoadedLogs:
    """Promote ``p_win_pre`` and up to ``max_columns`` common extra fields to top-level columns.

    Other extra fields stay in each record's list: less frequent ones, and those whose name is
    already in use (case-insensitively) or could be mistaken for an internal column.
    """
    reserved_names = [
        name.lower() for name in (*loaded.records.columns, *_RESERVED_COLUMNS)
    ]
    name = F.col("name")
    common_fields = (
        loaded.files.filter("accepted")
        .select(F.explode("header").alias("name"))
        .filter(~F.lower(name).isin("", *reserved_names) & ~name.startswith("_"))
        .groupBy(F.lower(name))
        .agg(
            F.mode(name, deterministic=True).alias("name"), F.count("*").alias("files")
        )
        .orderBy(F.desc("files"), name)
        .take(max_columns)
    )
    return loaded.with_columns(["p_win_pre", *(row.name for row in common_fields)])


def ingest(loaded: LoadedLogs, out: OutputFolder) -> LoadedLogs:
    """Parse the logs once into ``raw_records.parquet``, and return logs backed by that table.

    Overlong records are listed in ``quarantined_records.parquet``, and files with an invalid header
    in ``rejected_files.parquet``.
    """

    def write_records() -> LoadedLogs:
        stored = replace(
            loaded, records=out.write_parquet("raw_records", loaded.records)
        )
        out.write_parquet("quarantined_records", stored.quarantined)
        return stored

    stored, _ = run_concurrently(
        loaded.records.sparkSession,
        write_records,
        lambda: out.write_parquet("rejected_files", loaded.rejected),
    )
    return stored


def archive_logs(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Write normalized logs to ``matches.parquet`` in a new run in ``folder``; return that table.

    Each record is stored once, with a list of all its extra fields regardless of their names.
    """
    loaded = open_logs(spark, source)
    with new_run(spark, folder) as out:
        return out.write_parquet("matches", normalize(ingest(loaded, out).matches))
