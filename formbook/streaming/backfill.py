"""Backfill a new streaming job by replaying existing tables, unmodified, in batches.

An interrupted backfill can be rerun, provided the source tables have not changed.
"""

from __future__ import annotations

import math
import sys
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.dates import truncate_to_day
from formbook.sources import filesystem
from formbook.sources.sizes import choose_partition_count
from formbook.sources.stored_table import list_completed_attempts, write_attempt
from formbook.sources.tables import read_table, table_path
from formbook.streaming.job import StreamJob, max_batch_bytes, read_parquet_stream

# Ordered batches are large because staging each one scans the table. Their size must not depend on
# the cluster: a backfill resumed on another cluster has to compute the same batch boundaries.
ORDERED_BATCH_BYTES = 256 * 1024**3


def backfill(job: StreamJob, folder: str, num_batches: int = 3) -> DataFrame:
    """Stream the source tables directly from ``folder`` through the job and return its result.

    Each table is split into ``num_batches`` batches, or more if a batch would exceed
    ``max_batch_bytes``. Files are never split, so a table with fewer files yields fewer batches.
    """

    def read_stream(table_name: str) -> DataFrame:
        batch_bytes = math.ceil(
            filesystem.get_size_bytes(job.spark, table_path(folder, table_name))
            / num_batches
        )
        # Spark can stream a single file only if its path is a glob pattern.
        pattern = table_path(filesystem.escape_glob(folder), f"{{{table_name}}}")
        return read_parquet_stream(
            job.spark, pattern, table_name, min(batch_bytes, max_batch_bytes(job.spark))
        )

    _run_to_completion(job, folder, *map(read_stream, job.reads))
    return job.table()


def backfill_in_order(
    job: StreamJob,
    folder: str,
    arrival: str,
    num_batches: int = 3,
    bytes_per_batch: int = ORDERED_BATCH_BYTES,
) -> DataFrame:
    """Backfill a single-source job that needs its input ordered by the ``arrival`` timestamp.

    The table is split into whole-day ranges of similar size, which are staged in ``inbox`` one at
    a time. The job runs after each range is staged and processes it as a single batch.
    """
    ((table_name, columns),) = job.reads.items()
    source_df = read_table(job.spark, folder, table_name).select(*columns)
    staging_dir = f"{job.folder}/inbox/{table_name}"
    day = F.unix_date(truncate_to_day(arrival))
    size_bytes = filesystem.get_size_bytes(job.spark, table_path(folder, table_name))
    num_batches = max(num_batches, math.ceil(size_bytes / bytes_per_batch))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    # Exact percentiles give a rerun the same boundaries, and need one counter per calendar day.
    upper_bounds = source_df.agg(F.percentile(day, quantiles)).first()[0] or []
    for batch_index, (lower, upper) in enumerate(
        pairwise([-math.inf, *upper_bounds[:-1], math.inf])
    ):
        if not filesystem.exists(job.spark, f"{staging_dir}/{batch_index + 1}"):
            batch_glob = _write_if_absent(
                source_df.filter((day > lower) & (day <= upper)),
                f"{staging_dir}/{batch_index}",
            )
            _run_to_completion(
                job,
                folder,
                read_parquet_stream(
                    job.spark, f"{batch_glob}/*.parquet", table_name, sys.maxsize
                ),
            )
    return job.table()


def _run_to_completion(job: StreamJob, folder: str, *streams: DataFrame) -> None:
    num_partitions = max(
        choose_partition_count(read_table(job.spark, folder, table_name))
        for table_name in job.reads
    )
    job.start(*streams, partitions=num_partitions).awaitTermination()


def _write_if_absent(df: DataFrame, path: str) -> str:
    """Write ``df`` unless a completed write exists, and return the glob-escaped output path."""
    spark = df.sparkSession
    pattern = filesystem.escape_glob(path)
    if not list_completed_attempts(spark, pattern):
        write_attempt(df.write, path)
    return filesystem.escape_glob(min(list_completed_attempts(spark, pattern)))
