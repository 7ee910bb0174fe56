"""Input loaders and output folder setup shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.functions.results import or_unknown
from formbook.operators.cleaning import normalize
from formbook.operators.match_log import MatchLog
from formbook.operators.ratings import rate
from formbook.sources.artifacts import OutputFolder
from formbook.sources.tables import read_table
from formbook.sources.workspace import output_folder


def load_cleaned_log(spark: SparkSession, folder: str) -> MatchLog:
    """Load and normalize the match log for all teams, without deduplicating."""
    return MatchLog.of(normalize(read_table(spark, folder, "match_log")))


def load_rated_log(spark: SparkSession, folder: str, *keep_cols: str) -> MatchLog:
    """Load the match log and compute ratings with the default Elo rule, retaining ``keep_cols``."""
    return rate(load_cleaned_log(spark, folder), keep=keep_cols)


def load_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Load external forecasts, filling missing forecaster names with ``Unknown``."""
    return read_table(spark, folder, "forecasts").withColumn(
        "forecaster", or_unknown("forecaster")
    )


def create_output_folder(spark: SparkSession, purpose: str) -> OutputFolder:
    return OutputFolder(output_folder(spark, purpose))
