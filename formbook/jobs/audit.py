"""Validate match records and quarantine those that fail consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.concurrency import run_concurrently
from formbook.operators.quality import check_consistency
from formbook.sources.artifacts import new_run
from formbook.sources.schemas import RAW_COLUMNS


def audit_matches(raw_df: DataFrame, folder: str) -> DataFrame:
    """Write valid and invalid records to separate tables in a new run and return rule violations.

    ``quarantine.parquet`` holds invalid records with their raw values and failed ``rules``.
    ``checked_matches.parquet`` holds the cleaned valid records. Neither write needs a shuffle.
    """
    checked_df = check_consistency(raw_df)
    has_violations = F.size("rules") > 0
    extra_cols = [name for name in raw_df.columns if name not in RAW_COLUMNS]
    invalid_df = checked_df.filter(has_violations).select(*extra_cols, "raw.*", "rules")
    valid_df = checked_df.filter(~has_violations).drop("raw", "rules")
    with new_run(raw_df.sparkSession, folder) as writer:
        quarantine_df, _ = run_concurrently(
            raw_df.sparkSession,
            lambda: writer.write_parquet("quarantine", invalid_df),
            lambda: writer.write_parquet("checked_matches", valid_df),
        )
    return quarantine_df.select(
        "match_id", F.explode("rules").alias("rule"), "team_id"
    ).distinct()
