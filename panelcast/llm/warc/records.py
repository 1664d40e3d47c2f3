"""Serialize and parse individual WARC records."""

import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(
    rb"WARC/\d\.\d+\r\n((?:[\w!#$%&'*+.^`|~-]+:[^\r\n]*(?:\r\n[ \t][^\r\n]*)*\r\n)++)\r\n"
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_PLAIN_MAGIC = re.compile(rb"WARC/\d")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 18
_DECOMPRESS_CHUNK_BYTES = 1 << 12

WarcHeaders = dict[str, str]


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    scheme, rest = re.fullmatch(
        r"(?:([a-z][a-z0-9+]+):)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:{quote(rest, safe='/:@')}"
    )


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting null header fields. Fields must not contain line breaks."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def extract_payload(fields: WarcHeaders, block: bytes) -> bytes:
    """Return the raw body of an HTTP message, or the entire block for other content types."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block


class ArchiveRange:
    """A buffered byte range of an archive. Records that extend past its end are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, is_gzip: bool):
        self.start = start
        self.end = end
        self.file_size = file.size()
        self._file, self._is_gzip = file, is_gzip
        self._buffer = file.read_at(end - start + _MAX_HEADER_BYTES, start)

    def magic_offsets(self) -> list[int]:
        """Return every offset in the range where magic bytes suggest the start of a record."""
        matches = (_GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC).finditer(
            self._buffer
        )
        return [
            offset
            for match in matches
            if (offset := self.start + match.start()) < self.end
        ]

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or None if it is not well-formed."""
        if self._is_gzip:
            return self._inflate(offset, None)
        in_range = offset < self.end
        data, base = (
            (self._buffer, self.start) if in_range else (self._read(offset), offset)
        )
        header = _parse_header(data, offset - base)
        if header is None:
            return None
        end = base + header[2]
        return (
            end + len(_BLANK_LINE)
            if self._read(end, len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def unpack(self, offset: int) -> tuple[int, list[tuple[WarcHeaders, bytes]]] | None:
        """Parse the record or gzip member at ``offset`` into its end and (fields, block) pairs."""
        chunks: list[bytes] = []
        end = self._inflate(offset, chunks) if self._is_gzip else self.successor(offset)
        if end is None:
            return None
        data = b"".join(chunks) if self._is_gzip else self._read(offset, end - offset)
        records = list(_parse_records(data))
        return (end, records) if records and None not in records else None

    def _read(self, offset: int, n_bytes: int = _MAX_HEADER_BYTES) -> bytes:
        buffer_offset = offset - self.start
        n_bytes = min(n_bytes, self.file_size - offset)
        if n_bytes <= 0:
            return b""
        if buffer_offset + n_bytes <= len(self._buffer):
            return self._buffer[buffer_offset : buffer_offset + n_bytes]
        return self._file.read_at(n_bytes, offset)

    def _inflate(self, offset: int, chunks: list[bytes] | None) -> int | None:
        """Decompress the gzip member at ``offset`` and return its end if its checksum is valid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            is_buffered = offset < self.start + len(self._buffer)
            data = self._read(
                offset, _DECOMPRESS_CHUNK_BYTES if is_buffered else _MAX_HEADER_BYTES
            )
            try:
                chunk = decompressor.decompress(data)
            except zlib.error:
                return None
            if not data:
                return None
            if chunks is not None:
                chunks.append(chunk)
            offset += len(data)
        return offset - len(decompressor.unused_data)


def _parse_header(data: bytes, offset: int) -> tuple[WarcHeaders, int, int] | None:
    """Return the header fields, with lowercase names, and the block's start and end offsets."""
    match = _HEADER.match(data, offset)
    if match is None:
        return None
    lines = _HEADER_CONTINUATION.sub(" ", match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return fields, match.end(), match.end() + int(fields["content-length"])


def _parse_records(data: bytes) -> Iterator[tuple[WarcHeaders, bytes] | None]:
    """Yield consecutive records, followed by None if the remaining data is malformed."""
    offset = 0
    while offset < len(data):
        fields, start, end = _parse_header(data, offset) or ({}, 0, len(data))
        if not data.startswith(_BLANK_LINE, end):
            yield None
            return
        yield fields, data[start:end]
        offset = end + len(_BLANK_LINE)
