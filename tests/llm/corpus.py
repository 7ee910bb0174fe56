"""Small synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

BLANK_TEXTS = [None, "", " \t\r\n "]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_prose(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random text with one sentence of up to 20 words per line."""
    words = generate_words(num_words, seed, alphabet)
    return "\n".join(
        " ".join(words[i : i + 20]).capitalize() + "." for i in range(0, num_words, 20)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame, so that scanning it starts no Python workers."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def run_corpus_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
