"""Read and encode web archive records in the ARC (versions 1 and 2) and WARC 1.1 formats."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The fields of an ARC header line in each version of the format.
ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: (
        "URL",
        "IP-address",
        "Archive-date",
        "Content-type",
        "Result-code",
        "Checksum",
        "Location",
        "Offset",
        "Filename",
        "Archive-length",
    ),
}
MISSING_FIELD = "-"

_VERSION_BLOCK = re.compile(rb"filedesc://.*? \S+ \d{8,17} (.*)", re.DOTALL)
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_READ_CHUNK_BYTES = 16 * 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed and the rest of it cannot be read reliably."""


class ArcRecord(NamedTuple):
    """A parsed ARC record: header fields, capture timestamp and content bytes."""

    header: dict[str, str]
    captured_at: datetime
    content: bytes


def compute_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Non-HTTP content is treated as payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    blank_line = _HEADER_TERMINATOR.search(content)
    header_end = blank_line.end() if blank_line else len(content)
    return content[:header_end], content[header_end:]


def encode_arc_record(
    version: int, header: Mapping[str, object], content: bytes
) -> bytes:
    """Encode an ARC record, escaping spaces and line breaks that would corrupt the header line."""
    values = {**header, "Archive-length": len(content)}
    fields = (_escape_field(values.get(name)) for name in ARC_FIELDS[version])
    return b"%b\n%b\n" % (" ".join(fields).encode(), content)


def encode_arc_version_block(version: int, file_name: str, date: str) -> bytes:
    """Encode the version block, the first record of an ARC file."""
    url = f"filedesc://{file_name}"
    values = (url, "0.0.0.0", date, "text/plain", 200, None, None, 0, file_name)
    content = f"{version} 0 formbook\n{' '.join(ARC_FIELDS[version])}\n"
    return encode_arc_record(
        version, dict(zip(ARC_FIELDS[2], values)), content.encode()
    )


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield ARC records, starting with the version block, which determines the header fields."""
    fields = None
    for line in _iter_header_lines(stream):
        fields = fields or _detect_arc_fields(line)
        # Split from the right because legacy crawlers left unescaped spaces in URLs.
        values = line.decode(errors="replace").rsplit(" ", len(fields) - 1)
        if len(values) < len(fields):
            raise CorruptArchiveError(
                f"not a header line of {len(fields)} fields: {line[:80]!r}"
            )
        header = dict(zip(fields, map(_escape_field, values)))
        captured_at = _parse_arc_timestamp(header["Archive-date"])
        yield ArcRecord(
            header, captured_at, _read_exact_bytes(stream, header["Archive-length"])
        )


def encode_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a WARC record with the non-null ``fields``, plus the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (with lowercase names) and block, verifying any SHA-1 digest."""
    for line in _iter_header_lines(stream):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"not the start of a record: {line[:80]!r}")
        fields = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = _read_exact_bytes(stream, fields.get("content-length", ""))
        expected_digest = fields.get("warc-block-digest", "")
        if expected_digest.startswith("sha1:") and expected_digest != compute_digest(
            block
        ):
            raise CorruptArchiveError(
                f"{fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def _escape_field(value: object) -> str:
    text = "" if value is None else str(value)
    return re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), text) or MISSING_FIELD


def _iter_header_lines(stream: BinaryIO) -> Iterator[bytes]:
    return filter(None, map(bytes.strip, iter(stream.readline, b"")))


def _detect_arc_fields(first_line: bytes) -> tuple[str, ...]:
    match = _VERSION_BLOCK.fullmatch(first_line)
    for fields in ARC_FIELDS.values():
        if match and len(match[1].split()) == len(fields) - 3:
            return fields
    raise CorruptArchiveError(
        f"not the version block of an ARC file: {first_line[:80]!r}"
    )


def _parse_arc_timestamp(digits: str) -> datetime:
    """Parse a 14-digit UTC timestamp; some crawlers omit the seconds or append milliseconds."""
    padded = digits.ljust(14, "0")
    try:
        return datetime(
            int(padded[:4]), *(int(padded[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError as error:
        raise CorruptArchiveError(f"not a date: {digits[:80]!r}") from error


def _read_exact_bytes(stream: BinaryIO, length: str) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length hits EOF without a huge allocation."""
    if not (length.isascii() and length.isdigit()):
        raise CorruptArchiveError(f"not a length: {length[:80]!r}")
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"the file ends {remaining} bytes before its last record does"
        )
    return b"".join(chunks)
