"""Apply NumPy and Arrow functions to DataFrame batches with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from threading import Timer
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use roughly 40x the memory of the input text.
_BATCH_BYTES = "2m"
_STALL_TIMEOUT_SECONDS = 2


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    schema: str,
    compute: Callable[[pa.Array], Columns],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each batch of ``input_col``.

    Only ``input_col`` is sent to Python workers. Existing columns with the same names are replaced.
    """
    limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in _results(batches, lambda values: [compute(values)]):
            yield pa.record_batch(dict(columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not duplicate it in filters on the new columns.
    return with_struct_fields(df, compute_udf.asNondeterministic()(input_col))


def map_batches(
    df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], Iterator[Columns]]
) -> DataFrame:
    """Transform each batch of ``df`` with ``compute``, which may yield any number of rows."""
    limit_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _results(batches, compute):
            yield pa.record_batch(dict(columns), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _results(
    batches: Iterator, compute: Callable[[Any], Iterable[Columns]]
) -> Iterator[Columns]:
    """Yield the results for each batch, prefetching one input batch if sending a result stalls.

    Spark sends input as fast as the socket accepts it. If the buffers fill in both directions,
    the TCP connection can deadlock, and only reading from the socket unblocks it.
    """
    buffer = []
    while (batch := buffer.pop() if buffer else next(batches, None)) is not None:
        for result in compute(batch):
            timer = Timer(
                _STALL_TIMEOUT_SECONDS,
                lambda: buffer or buffer.append(next(batches, None)),
            )
            timer.start()
            try:
                yield result
            finally:
                timer.cancel()
                timer.join()
    # Release memory, since this worker may stay idle alongside others on the same executor.
    pa.default_memory_pool().release_unused()
