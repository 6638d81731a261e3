"""Parse and serialize individual WARC records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

DAMAGED = "damaged"

_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record: header fields, mapping lowercase names to all their values, and a content block."""

    fields: dict[str, list[str]]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return the first value of a header field, or None if it is absent."""
        return self.fields[name][0] if name in self.fields else None

    def http_message(self) -> tuple[bytes | None, bytes]:
        """Split the block into HTTP headers and raw payload. Headers are None for non-HTTP blocks."""
        if (
            not (self.field("content-type") or "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        separator = _END_OF_HEADERS.search(self.block)
        return (
            (self.block[: separator.start()], self.block[separator.end() :])
            if separator
            else (self.block, b"")
        )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def serialize_gzip_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record as its own gzip member to allow random access by offset. Null fields are omitted."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return zlib.compress(record, level=1, wbits=31)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream records from a plain or gzipped archive. On corrupt input, yield one `DAMAGED` record and stop."""
    stream = io.BufferedReader(stream)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.strip():
                yield _read_record(line, stream)
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        yield Record({"warc-type": [DAMAGED]}, str(error).encode())


def _read_record(version_line: bytes, stream: BinaryIO) -> Record:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no record begins here")
    fields, values = {}, [""]
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())

    # Read in chunks so a bad Content-Length cannot force an allocation far larger than the file.
    remaining_bytes = int(fields.get("content-length", [""])[0])
    chunks = []
    while remaining_bytes > 0 and (
        chunk := stream.read(min(remaining_bytes, _READ_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise EOFError("the archive ends inside a record")
    return Record(fields, b"".join(chunks))
