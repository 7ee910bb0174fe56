"""Queries that run the operators with production settings on full tables in a folder.

Large outputs, such as texts and token ids, are reported as digests. Models are trained on 75% of
the documents, and ``held_out`` flags the remaining 25% for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import bpe
from formbook.llm.language_id import fit_language_model, identify_languages
from formbook.llm.line_quality import fit_line_model, assess_quality
from formbook.llm.near_dedup import find_near_duplicates
from formbook.llm.packing import tokenize_and_chunk, pack_pieces
from formbook.llm.quality_neighbours import fit_neighbour_model, score_quality
from formbook.llm.shingles import SimilarityConfig
from formbook.llm.substring_dedup import remove_repeated_spans
from formbook.llm.top_k import quantize, top_k
from formbook.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, label_pages
from formbook.llm.words import normalize_whitespace
from formbook.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the word-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def held_out() -> Column:
    """Return a column flagging whether ``doc_id`` is in the 25% split excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return word counts and a text digest."""
    deduplicated = remove_repeated_spans(read_corpus_table(spark, folder, "documents"))
    digest = F.sha2(normalize_whitespace("text"), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = bpe.encode(read_corpus_table(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = quantize(read_corpus_table(spark, folder, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence id and offset."""
    pieces = tokenize_and_chunk(
        read_corpus_table(spark, folder, "documents"), load_default_vocabulary()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and count its language spans."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    span_count = F.size("spans").alias("n_spans")
    return predictions.select("doc_id", held_out(), "lang_pred", "score", span_count)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it has enough content to be kept."""
    docs = read_corpus_table(spark, folder, "documents")
    assessed = assess_quality(
        docs, fit_line_model(docs, read_training_labels(spark, folder))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's k-nearest-neighbour quality score and predicted label."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = score_quality(
        docs, fit_neighbour_model(docs, read_training_labels(spark, folder))
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(0.85)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether to allow each page's URL, based on the rules or its host's page labels."""
    pages = read_corpus_table(spark, folder, "pages")
    verdicts = filter_urls(pages, label_pages(pages), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "least_bad_rate"
    )
