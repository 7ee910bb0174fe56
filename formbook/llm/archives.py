"""Convert legacy ARC web archives to WARC, deduplicating payloads.

Archives are passed as a DataFrame with one ``path`` per file; tasks open each file through Arrow
and stream its records. Conversion reads every file twice: first to build a digest index, from which
Spark selects the original capture of each payload, and then to write. Payloads are never shuffled.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress
from datetime import datetime
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import archive_formats as formats
from formbook.llm.archive_formats import (
    ArcRecord,
    CorruptArchiveError,
    compute_digest,
    split_http,
)
from formbook.llm.batches import Columns, limit_batch_size, map_batches
from formbook.llm.staging import staged
from formbook.sources import filesystem

Row = dict[str, Any]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CORRUPTION_ERRORS = (CorruptArchiveError, gzip.BadGzipFile, EOFError, zlib.error)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1
_BATCH_BYTES = 4 * 1024 * 1024
_TASKS_PER_CORE = 4


def list_archive_files(
    spark: SparkSession, location: str, glob_pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Return the ``path`` of every file under ``location`` whose name matches ``glob_pattern``."""
    files = spark.read.load(
        location, "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files.select(
        F.regexp_replace("_metadata.file_path", "^s3[an]:", "s3:").alias("path")
    )


def write_arc(captures: DataFrame, folder: str) -> DataFrame:
    """Write one ARC file per partition and ``version`` to a new ``folder``, and return the paths.

    Each capture has ``version`` (1 or 2), ``url``, ``ip``, ``captured_at``, ``content_type``,
    ``status`` and binary ``content``. Null content defaults to empty, a null timestamp to the Unix
    epoch, a null version to 1, and any other null to a dash. Other columns are ignored, and empty
    input produces no files.
    """
    limit_batch_size(captures.sparkSession)
    date = F.date_format(F.col("captured_at").cast("timestamp_ntz"), "yyyyMMddHHmmss")
    header_columns = (
        "url",
        "ip",
        F.coalesce(date, F.lit("19700101000000")),
        "content_type",
        "status",
    )
    records = captures.select(
        F.coalesce("version", F.lit(1)),
        F.coalesce("content", F.lit(b"")),
        *header_columns,
    ).toDF("version", "content", *formats.ARC_FIELDS[2][: len(header_columns)])
    write_partition = partial(
        _write_arc_files, folder=_prepare_output_uri(captures.sparkSession, folder)
    )
    return staged(records.mapInArrow(write_partition, "path string"))


def index_arc(files: DataFrame) -> DataFrame:
    """Return each capture's location, metadata and digest, up to any corruption in its file."""
    schema = """
        path string, number long, url string, captured_at timestamp_ntz, content_type string,
        http_head string, payload_bytes long, payload_digest string
    """
    return _flat_map_files(files.select("path"), schema, _iter_index_rows)


def convert_arc(
    files: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ARC file, optionally gzipped, to a WARC file in the new ``folder``.

    The version block becomes a ``warcinfo`` record, an HTTP capture a ``response`` and any other a
    ``resource``. Record IDs are derived from the file path and record number, so retries write
    identical bytes. Among HTTP captures with identical payloads of at least ``min_revisit_bytes``,
    only the one with the highest ``precedence`` keeps the payload; the others become ``revisit``
    records that refer to it. ``precedence`` is an expression over the ``index_arc`` columns that by
    default prefers the earliest capture; ties go to the last file and record.

    Each result row has the ``source`` file, the output ``path``, the number of ``captures``, and in
    ``damage`` the error, if any, that stopped conversion of that file. Input paths are
    deduplicated, null paths and other columns are ignored, and empty input produces no rows.
    """
    output_uri = _prepare_output_uri(files.sparkSession, folder)
    files = staged(files.select("path").dropna().distinct())
    if precedence is None:
        precedence = F.expr("TIMESTAMP_NTZ '1970-01-01' - captured_at")
    captures = staged(
        index_arc(files)
        .filter(
            (F.col("http_head") != "") & (F.col("payload_bytes") >= min_revisit_bytes)
        )
        .select(
            "payload_digest",
            precedence.alias("rank"),
            "path",
            "number",
            "url",
            "captured_at",
        )
    )
    original_capture = F.max(
        F.struct("rank", "path", "number", "url", "captured_at")
    ).dropFields("rank")
    originals = staged(
        captures.groupBy("payload_digest")
        .agg(original_capture.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = (
        captures.join(originals, "payload_digest")
        .filter("path <> original.path OR number <> original.number")
        .groupBy("path")
        .agg(F.collect_list(F.struct("number", "original")).alias("revisits"))
    )
    schema = "source string, path string, captures long, damage string"
    convert = partial(_convert_file, folder=output_uri)
    return staged(
        _flat_map_files(files.join(revisits, "path", "left"), schema, convert)
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Read WARC records. Corruption or a digest mismatch raises an error with the file path."""
    schema = """
        path string, record_id string, record_type string, url string, captured_at string,
        content_type string, payload_digest string, refers_to string, http_head string,
        payload binary
    """
    records = _flat_map_files(files.select("path"), schema, _iter_warc_rows)
    return records.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp_ntz")
    )


def _prepare_output_uri(spark: SparkSession, folder: str) -> str:
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    return filesystem.to_arrow_uri(spark, folder)


def _flat_map_files(
    files: DataFrame, schema: str, process_file: Callable[..., Iterator[Row]]
) -> DataFrame:
    """Repartition the files, apply ``process_file`` to each, and batch the output rows by size."""

    def iter_output_batches(batch: pa.RecordBatch) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for file in batch.to_pylist():
            for row in process_file(**file):
                rows.append(row)
                buffered_bytes += sum(
                    len(value)
                    for value in row.values()
                    if isinstance(value, str | bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _rows_to_columns(rows)

    valid_files = files.dropna(subset="path")
    num_partitions = (
        _TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )
    return map_batches(
        valid_files.repartition(num_partitions), schema, iter_output_batches
    )


def _rows_to_columns(rows: list[Row]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


@contextmanager
def _open_archive(uri: str) -> Iterator[BinaryIO]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw, _BATCH_BYTES)
        yield gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream


@contextmanager
def _open_archive_writer(uri: str) -> Iterator[Callable[[bytes], object]]:
    """Yield a writer that gzips each record separately into a temp file, renamed on success."""
    fs, path = FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        yield lambda record: stream.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
    fs.move(temp_path, path)


def _write_arc_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_names, writers, offsets = {}, {}, {}
    with ExitStack() as stack:
        for row in (row for batch in batches for row in batch.to_pylist()):
            version = row["version"]
            if version not in writers:
                file_names[version] = (
                    f"part-{TaskContext.get().partitionId():05d}-v{version}.arc.gz"
                )
                writers[version] = stack.enter_context(
                    _open_archive_writer(f"{folder}/{file_names[version]}")
                )
                version_block = formats.encode_arc_version_block(
                    version, file_names[version], row["Archive-date"]
                )
                writers[version](version_block)
                offsets[version] = len(version_block)
            header = {
                **row,
                "Offset": offsets[version],
                "Filename": file_names[version],
            }
            record = formats.encode_arc_record(version, header, row["content"])
            writers[version](record)
            offsets[version] += len(record)
    paths = [f"{folder}/{name}" for name in file_names.values()]
    yield pa.record_batch({"path": pa.array(paths, pa.string())})


def _iter_index_rows(path: str) -> Iterator[Row]:
    with _open_archive(path) as stream, suppress(*_CORRUPTION_ERRORS):
        for record_index, record in enumerate(formats.read_arc(stream)):
            http_headers, payload = split_http(record.content)
            if record_index:
                yield {
                    "path": path,
                    "number": record_index,
                    "url": record.header["URL"],
                    "captured_at": record.captured_at,
                    "content_type": record.header["Content-type"],
                    "http_head": http_headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": compute_digest(payload),
                }


def _convert_file(path: str, revisits: list[Row] | None, folder: str) -> Iterator[Row]:
    originals = {revisit["number"]: revisit["original"] for revisit in revisits or ()}
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    file_name = f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:16]}.warc.gz"
    record_index, error_message = 0, None
    with _open_archive(path) as stream, _open_archive_writer(
        f"{folder}/{file_name}"
    ) as write:
        try:
            for record_index, record in enumerate(formats.read_arc(stream)):
                common_fields = {
                    "WARC-Record-ID": _record_id(path, record_index),
                    "WARC-Date": _format_warc_date(record.captured_at),
                }
                if record_index:
                    fields, block = _build_capture_record(
                        record, originals.get(record_index)
                    )
                    fields["WARC-Warcinfo-ID"] = _record_id(path, 0)
                else:
                    fields, block = _build_warcinfo(record, unquote(file_name))
                write(formats.encode_warc_record(fields | common_fields, block))
        except _CORRUPTION_ERRORS as error:
            error_message = str(error)
    yield {
        "source": path,
        "path": f"{folder}/{file_name}",
        "captures": record_index,
        "damage": error_message,
    }


def _record_id(path: str, record_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record_index}').urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return f"{timestamp.isoformat(timespec='seconds')}Z"


def _build_warcinfo(version_block: ArcRecord, file_name: str) -> tuple[Row, bytes]:
    source = version_block.header["URL"].removeprefix("filedesc://")
    block = f"software: formbook\r\nformat: WARC File Format 1.1\r\ndescription: from {source}\r\n"
    fields = {"WARC-Type": "warcinfo", "WARC-Filename": file_name}
    return fields | {"Content-Type": "application/warc-fields"}, block.encode()


def _build_capture_record(
    record: ArcRecord, original: Mapping[str, Any] | None
) -> tuple[Row, bytes]:
    present_fields = {
        name: value
        for name, value in record.header.items()
        if value != formats.MISSING_FIELD
    }
    http_headers, payload = split_http(record.content)
    fields = {
        "WARC-Type": "response" if http_headers else "resource",
        "WARC-Target-URI": present_fields.get("URL", "about:blank"),
        "WARC-IP-Address": present_fields.get("IP-address"),
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": (
            "application/http;msgtype=response"
            if http_headers
            else present_fields.get("Content-type")
        ),
    }
    if original is None:
        return fields, record.content
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["path"], original["number"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": _format_warc_date(original["captured_at"]),
    }
    return fields | revisit_fields, http_headers


def _iter_warc_rows(path: str) -> Iterator[Row]:
    try:
        with _open_archive(path) as stream:
            for fields, block in formats.read_warc(stream):
                http_headers, payload = split_http(block)
                yield {
                    "path": path,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "captured_at": fields.get("warc-date"),
                    "content_type": fields.get("content-type"),
                    "payload_digest": fields.get("warc-payload-digest"),
                    "refers_to": fields.get("warc-refers-to"),
                    "http_head": http_headers.decode("latin-1"),
                    "payload": payload,
                }
    except _CORRUPTION_ERRORS as error:
        raise CorruptArchiveError(f"{path}: {error}") from error
