"""Hadoop FileSystem helpers for any storage that the Spark session can access."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern; a literal path matches itself if it exists."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def create_marker_file(spark: SparkSession, location: str) -> bool:
    """Create an empty file and its parent folders; return False if the file already exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.createNewFile(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a path's fully qualified URI, which resolves the same way on every cluster node."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Return a URI that tasks can open with Arrow, which expects the ``s3`` scheme for S3."""
    return re.sub(r"^s3[an]:", "s3:", to_qualified_uri(spark, location))


def delete_scratch_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a scratch folder created by this application."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.delete(path, True)
    filesystem.cancelDeleteOnExit(path)


def delete_scratch_folder_on_exit(spark: SparkSession, location: str) -> None:
    """Register a scratch folder created by this application for deletion on exit."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.deleteOnExit(path)
