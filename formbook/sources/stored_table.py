"""Versioned Parquet tables with restart-safe writes for batch loads and streaming micro-batches.

Plain Parquet cannot be updated in place, so each update writes a new version folder::

    <path>/kind=full/version=0       full snapshot
    <path>/kind=changes/version=1    upserted rows, and tombstones for deleted keys
    <path>/kind=merged/version=21    compacted changes since the last full snapshot

Each write attempt uses its own subfolder, which is committed once Spark adds the ``_SUCCESS``
marker. Rewriting a committed version is a no-op, and earlier versions stay readable, so an
interrupted job can be rerun safely. The cost of an update scales with the changed data rather than
the table size.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.operators.joins import join_null_safe
from formbook.sources import filesystem

BUCKETS = 16

_FULL = "full"
_MERGED = "merged"
_CHANGES = "changes"
_SUCCESS_MARKER = "/_SUCCESS"


def list_completed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """List the committed ``write_attempt`` outputs under the folders matching ``pattern``."""
    markers = filesystem.glob(spark, f"{pattern}/attempt=*{_SUCCESS_MARKER}")
    return [marker.removesuffix(_SUCCESS_MARKER) for marker in markers]


def write_attempt(writer: DataFrameWriter, folder: str) -> None:
    """Write Parquet and a success marker to a new subfolder, leaving failed attempts in place."""
    writer_with_marker = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer_with_marker.parquet(f"{folder}/attempt={uuid.uuid4().hex}")


class _Layer(NamedTuple):
    version: int
    kind: str
    folder: str


class StoredTable:
    """A versioned table that is append-only or, if it has a ``key``, upserted by key.

    A key may map to multiple rows, such as all rows for one team. Once ``max_changes`` updates
    accumulate, they are compacted into one; a full snapshot is written only when they are at least
    as large as the previous one. Folders older than the last two snapshots can be expired by a
    retention policy.

    Args:
        bucket_by: Column to hash-partition the files by, so that ``read_for`` can prune most.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        bucket_by: str | None = None,
        max_changes: int = 20,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = tuple(key)
        self._bucket_by = bucket_by
        self._max_changes = max_changes
        self.columns = StructType.fromDDL(schema).fieldNames()

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return [layer.version for layer in self._complete()]

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._read(before, F.lit(True))

    def read_for(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but filtered to the ``bucket_by`` values present in ``lookup_df``."""
        buckets = lookup_df.select(self._bucket()).distinct().collect()
        rows = self._read(
            before, F.col("bucket").isin([bucket for (bucket,) in buckets])
        )
        lookup_keys = lookup_df.select(self._bucket_by).distinct()
        return join_null_safe(rows, lookup_keys, [self._bucket_by], "left_semi")

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Append rows to an unkeyed table and return the rows stored for that version."""
        if version not in self.versions():
            self._write(rows.select(*self.columns), _CHANGES, version)
        version_layers = [
            layer for layer in self._complete() if layer.version == version
        ]
        return self._scan(version_layers).select(*self.columns)

    def overwrite(self, rows: DataFrame, version: int) -> None:
        """Overwrite the entire table with ``rows``."""
        if version not in self.versions():
            self._write(rows.select(*self.columns), _FULL, version)

    def replace(
        self, rows: DataFrame, version: int, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, removing all existing rows for the keys in ``rows`` or ``cleared``."""
        if version in self.versions():
            return
        rows = updates = rows.select(*self.columns)
        if cleared is not None:
            tombstones = cleared.select(*self._key, F.lit(True).alias("_removed"))
            updates = rows.unionByName(tombstones, allowMissingColumns=True)

        def exclude_updated_keys(df: DataFrame) -> DataFrame:
            return join_null_safe(
                df, updates.select(*self._key), self._key, "left_anti"
            )

        snapshot, changes = self._layers(version)
        if not snapshot:
            self._write(rows, _FULL, version)
        elif len(changes) < self._max_changes:
            self._write(updates, _CHANGES, version)
        elif self._bytes(changes) < self._bytes(snapshot):
            retained = exclude_updated_keys(
                self._latest(self._scan(changes)).select(*self.columns, "_removed")
            )
            self._write(
                retained.unionByName(updates, allowMissingColumns=True),
                _MERGED,
                version,
            )
        else:
            self._write(
                exclude_updated_keys(self.read(version)).union(rows), _FULL, version
            )

    def _read(self, before: int | None, bucket_filter: Column) -> DataFrame:
        snapshot, changes = self._layers(before)
        dfs = [self._scan(snapshot).filter(bucket_filter)] if snapshot else []
        if changes:
            updates = self._scan(changes).filter(bucket_filter)
            updated_keys = updates.select(*self._key).distinct()
            dfs = [
                join_null_safe(df, updated_keys, self._key, "left_anti") for df in dfs
            ]
            latest = (
                self._latest(updates) if self._key and len(changes) > 1 else updates
            )
            dfs.append(latest.filter(F.isnull("_removed")))
        if not dfs:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return reduce(DataFrame.union, (df.select(*self.columns) for df in dfs))

    def _latest(self, updates: DataFrame) -> DataFrame:
        latest_versions = updates.groupBy(*self._key).agg(
            F.max("version").alias("version")
        )
        return join_null_safe(
            updates, latest_versions, [*self._key, "version"], "left_semi"
        )

    def _layers(self, before: int | None) -> tuple[list[_Layer], list[_Layer]]:
        """Return the latest full snapshot, if any, and the change layers to apply on top of it."""
        snapshot, changes = [], []
        for layer in self._complete():
            if layer.version >= (math.inf if before is None else before):
                break
            if layer.kind == _FULL:
                snapshot, changes = [layer], []
            else:
                changes = [layer] if layer.kind == _MERGED else [*changes, layer]
        return snapshot, changes

    def _complete(self) -> list[_Layer]:
        pattern = f"{filesystem.escape_glob(self._path)}/kind=*/version=*"
        layers = {}
        for folder in sorted(list_completed_attempts(self._spark, pattern)):
            kind, version = (
                part.partition("=")[2] for part in folder.split("/")[-3:-1]
            )
            layers[version] = _Layer(int(version), kind, folder)
        return sorted(layers.values())

    def _bytes(self, layers: Sequence[_Layer]) -> int:
        return sum(
            filesystem.get_size_bytes(self._spark, layer.folder) for layer in layers
        )

    def _bucket(self) -> Column:
        stored_type = StructType.fromDDL(self._schema)[self._bucket_by].dataType
        return F.pmod(F.hash(F.col(self._bucket_by).cast(stored_type)), F.lit(BUCKETS))

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        metadata_ddl = (
            "_removed boolean, kind string, version bigint, attempt string, bucket int"
        )
        reader = self._spark.read.schema(f"{self._schema}, {metadata_ddl}").option(
            "basePath", self._path
        )
        return reader.parquet(
            *(filesystem.escape_glob(layer.folder) for layer in layers)
        )

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        writer = rows.write
        if self._bucket_by is not None:
            writer = rows.withColumn("bucket", self._bucket()).write.partitionBy(
                "bucket"
            )
        write_attempt(writer, f"{self._path}/kind={kind}/version={version}")
