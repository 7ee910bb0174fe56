"""Base class and helpers for streaming jobs: sources, deduplication and micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from threading import Lock
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formbook.session import STREAM_SETTINGS, changed_settings
from formbook.sources.schemas import TABLE_SCHEMAS
from formbook.sources.sizes import SHUFFLE_PARTITIONS_SETTING
from formbook.sources.stored_table import StoredTable
from formbook.sources.workspace import scratch_scope

# Each micro-batch is cached while it is written, so its input size is capped per core.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

_START_LOCK = Lock()


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``path``, using the schema of ``table_name``.

    Each micro-batch reads as many whole files as fit in ``bytes_per_batch``, and at least one. The
    limit defaults to ``max_batch_bytes``.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    max_bytes = bytes_per_batch or max_batch_bytes(spark)
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(path)


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream on ``key``, no matter how late the duplicates arrive.

    Streaming deduplication has no map-side combine, so a heavily duplicated key would overload one
    task. Duplicates are therefore dropped within each Arrow batch before the shuffle. Only the key
    column is sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_chunk(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(codes, return_index=True)[1]] = True
        return pa.array(is_first)

    return stream_df.filter(is_first_in_chunk.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


class StreamJob(ABC):
    """Base class for a streaming query whose checkpoint and stored tables share one directory.

    A job restarted on the same directory resumes from its checkpoint, with exactly-once writes.

    Attributes:
        reads: The streaming source tables, in the order of ``start``'s arguments, mapped to the
            columns selected from each.
        lookups: The lookup tables passed to the constructor after ``folder``.
    """

    reads: ClassVar[Mapping[str, Sequence[str]]]
    lookups: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query's transformations and sink."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output written so far."""

    def table_by_team(
        self, name: str, schema: str, key: Sequence[str] = ("team_id",)
    ) -> StoredTable:
        """Return a stored table bucketed by team, so a batch reads only its teams' buckets."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, key, bucket_by="team_id"
        )

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as ``1 minute``.

        The first run fixes the number of state ``partitions``, which defaults to the session's
        shuffle partitions. State is kept in RocksDB unless the session configures another store.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        projected_streams = [
            df.select(*columns) for df, columns in zip(streams, self.reads.values())
        ]
        writer = self.writer(*projected_streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        conf = self.spark.conf
        # These settings have no per-query options; a query copies them from the session on start.
        with _START_LOCK:
            overrides = {
                key: value
                for key, value in STREAM_SETTINGS.items()
                if not conf.get(key, None)
            }
            if partitions is not None:
                overrides[SHUFFLE_PARTITIONS_SETTING] = str(partitions)
            with changed_settings(self.spark, overrides):
                return writer.trigger(**trigger).start()


def store_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a sink that calls ``write_batch`` with each non-empty micro-batch and its batch ID.

    After an interruption, Spark replays the last batch with the same ID. To be idempotent,
    ``write_batch`` should use the ID as the table version: read stored tables as they were before
    that version and write them as that version. Its intermediate tables are deleted after each
    batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for streams, but what follows is batch work that may hit skewed keys.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        batch_df.persist()
        try:
            # count() evaluates the whole batch, which stateful operators need in order to commit.
            if batch_df.count() > 0:
                with scratch_scope(batch_df.sparkSession):
                    write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
