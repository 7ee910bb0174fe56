"""Staging of intermediate DataFrames and bounded sampling, shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.session import changed_settings
from formbook.sources.workspace import checkpoint_table, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    Per-key aggregates are staged before being joined back to their source rows. Both join inputs
    then come directly from a shuffle, which lets adaptive query execution split a skewed key across
    tasks, and Spark has an accurate size for the side it might broadcast.
    """
    with changed_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        return checkpoint_table(rows)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build``, then clean up the intermediate tables it staged."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(staged, build())


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_docs`` labelled documents.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other labels and null ids are ignored, and
    a document with multiple labels gets the lowest. Sampling is by id hash, so it does not depend
    on partitioning or row order. Only the sampled ids are broadcast.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return staged(
        sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
