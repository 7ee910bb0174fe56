"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including extra ones. Empty input produces
empty output. Documents are never dropped for having a null ``lang``, ``source`` or ``n_chars``.

    spark-submit corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import build_session
from formbook.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from formbook.llm.line_quality import fit_line_model, assess_quality
from formbook.llm.near_dedup import drop_near_duplicates
from formbook.llm.packing import tokenize_and_chunk, pack_pieces
from formbook.llm.queries import (
    load_default_vocabulary,
    held_out,
    read_corpus_table,
    read_training_labels,
)
from formbook.llm.shingles import SimilarityConfig
from formbook.llm.staging import staged
from formbook.llm.substring_dedup import remove_repeated_spans

# Low enough to keep valid documents that quote a passage in another language.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the ``lang`` labels.

    Drops text that is null, empty or has no letters. Duplicate rows are kept or dropped together.
    """
    predictions = identify_languages(
        _nest_columns(docs), fit_language_model(docs.filter(~held_out()))
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("row.*")


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate."""
    model = fit_line_model(docs, read_training_labels(spark, sf_dir))
    return assess_quality(_nest_columns(docs), model).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact copies and duplicate rows, keeping the lowest ID per group."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, and drop documents left with no words.

    Recomputes ``n_chars`` for modified text. Null and empty text passes through unchanged.
    """
    deduped = remove_repeated_spans(_nest_columns(docs, without="text"))
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered = deduped.filter(~is_modified | (F.col("text") != ""))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document chunk, with its position, ``tokens`` and checksum."""
    pieces = pack_pieces(tokenize_and_chunk(docs, load_default_vocabulary()))
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "tokens",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_content),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame, without: str | None = None) -> DataFrame:
    """Nest the input columns in a ``row`` struct so operator output cannot overwrite them."""
    input_cols = (
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != without
    )
    return docs.select("doc_id", "text", F.struct(*input_cols).alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("formbook-corpus"), arguments.tables).write.parquet(arguments.out)
