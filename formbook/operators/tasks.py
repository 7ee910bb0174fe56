"""Scale the partition count with input size to keep per-task memory usage constant.

By default, Spark uses the session's shuffle partition count regardless of row count. It then
coalesces partitions by compressed size, which is a poor estimate of the memory needed to sort them.
"""

from __future__ import annotations

import math
import threading
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from formbook.session import changed_settings
from formbook.sources.sizes import SHUFFLE_PARTITIONS_SETTING
from formbook.sources.workspace import checkpoint_table

ROWS_PER_PARTITION_SETTING = "spark.formbook.rowsPerPartition"
# This is an average: hash partitioning keeps groups whole, so some partitions are a few times larger.
DEFAULT_ROWS_PER_PARTITION = 250_000

# A match row takes about 20 bytes compressed, and 10-20x that in a sort or a hash map.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

_scopes_lock = threading.Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_conf_overrides: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


def get_required_partitions(spark: SparkSession, size: float) -> int | None:
    """Return the partition count for ``size`` rows, or None if one wave of tasks is enough."""
    rows_per_partition = int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    parallelism = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    num_waves = math.ceil(size / (rows_per_partition * parallelism))
    return num_waves * parallelism if num_waves > 1 else None


def maybe_repartition(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` if ``num_partitions`` is set, else return it unchanged."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


@contextmanager
def tasks_sized_for(spark: SparkSession, size: float) -> Iterator[None]:
    """Size scan and shuffle partitions for about ``size`` rows for actions run in this context.

    Intended for aggregations and joins, where repartitioning the input explicitly would prevent
    map-side aggregation and skew join handling. Contexts may overlap, including across threads; the
    session's original configuration is restored when the last one exits.
    """
    required_partitions = get_required_partitions(spark, size)
    if required_partitions is None:
        yield
        return
    try:
        with _scopes_lock:
            _active_scope_counts[spark] += 1
            num_partitions = max(
                required_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
            )
            settings = {
                SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
                **_SMALL_PARTITION_SETTINGS,
            }
            _conf_overrides[spark].enter_context(changed_settings(spark, settings))
        yield
    finally:
        with _scopes_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _conf_overrides.pop(spark, ExitStack()).close()


def materialize_if_large(df: DataFrame, size: float) -> DataFrame:
    """Checkpoint ``df`` under ``tasks_sized_for`` if its input is large, else leave it lazy."""
    if get_required_partitions(df.sparkSession, size) is None:
        return df
    with tasks_sized_for(df.sparkSession, size):
        return checkpoint_table(df)
