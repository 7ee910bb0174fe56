"""Read the input tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the table's declared schema to avoid schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(folder, name), name)
