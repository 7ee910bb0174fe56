"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from formbook.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.formbook.outputDir"

_tables_in_scope: ContextVar[list[str] | None] = ContextVar(
    "tables_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, the context's own checkpoint folder is used. Only a local session, whose
    tasks all see one disk, falls back on a new temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="formbook-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for permanent output, under ``spark.formbook.outputDir`` if set."""
    root = spark.conf.get(OUTPUT_SETTING, None) or shared_folder(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Checkpoint ``df`` as a Parquet table that is deleted when the application exits.

    Prefer this to ``checkpoint`` for large results that are read partially or repeatedly, and for
    join inputs. A table has accurate size statistics, which Spark uses to decide whether to
    broadcast it, whereas a checkpoint inherits an estimate that every join multiplies.
    """
    return _materialize_parquet(df, new_folder(df.sparkSession, "table"), *partition_by)


class IterationCheckpointer:
    """Checkpoints each iteration's state like ``checkpoint_table``, retaining only the latest."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        previous_path, self._path = self._path, new_folder(df.sparkSession, "table")
        checkpointed_df = _materialize_parquet(df, self._path)
        if previous_path is not None:
            filesystem.delete_scratch_folder(df.sparkSession, previous_path)
        return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate tables on exit. They must not be read afterwards."""
    table_paths: list[str] = []
    token = _tables_in_scope.set(table_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in table_paths:
            filesystem.delete_scratch_folder(spark, path)


def _materialize_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    filesystem.delete_scratch_folder_on_exit(df.sparkSession, path)
    if (table_paths := _tables_in_scope.get()) is not None:
        table_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
