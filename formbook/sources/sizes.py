"""Estimate input sizes and choose partition counts without running a Spark job."""

from __future__ import annotations

import math
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_PARTITION = 8 * 1024 * 1024
# Above this limit, reading Parquet footers sequentially is slower than running a Spark job.
_MAX_FOOTER_READS = 24


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources of ``df``, based on plan statistics."""
    return sum(int(str(source.stats().sizeInBytes())) for source in _leaf_relations(df))


def get_source_row_count(df: DataFrame) -> float:
    """Return the exact row count of the sources of ``df``, or infinity if that requires a job."""
    return sum(
        _estimate_row_count(df.sparkSession, source) for source in _leaf_relations(df)
    )


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, reduced to as few as one per core for small inputs.

    Intended for streaming state and iterative workloads, where Spark does not coalesce small
    partitions automatically.
    """
    spark = df.sparkSession
    size_based_count = math.ceil(get_source_bytes(df) / _MIN_BYTES_PER_PARTITION)
    configured_count = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return min(
        configured_count, max(size_based_count, spark.sparkContext.defaultParallelism)
    )


def _leaf_relations(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _estimate_row_count(spark: SparkSession, source: JavaObject) -> float:
    node_name = source.nodeName()
    if node_name == "LocalRelation":
        return source.data().size()
    if (
        node_name == "InMemoryRelation"
        and source.cacheBuilder().isCachedColumnBuffersLoaded()
    ):
        return source.cacheBuilder().rowCountStats().value()
    if node_name == "LogicalRelation" and source.relation().toString() == "parquet":
        files = source.relation().inputFiles()
        if len(files) <= _MAX_FOOTER_READS:
            return _count_rows_from_footers(spark, list(files))
    return math.inf


def _count_rows_from_footers(spark: SparkSession, uris: list[str]) -> int:
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(jvm, "java.net.URI")
    row_count = 0
    for uri in uris:
        with closing(reader_cls.open(hadoop_conf, path_cls(uri_cls(uri)))) as reader:
            row_count += reader.getRecordCount()
    return row_count
