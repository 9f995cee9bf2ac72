"""Read and write WARC records (ISO 28500), parsing headers before loading content blocks.

Each record is written as a separate gzip member, with its size in the conventional `sl` extra
field. This lets a reader skip a record's block without decompressing it.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping

Headers = dict[str, str]

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with no timestamp or filename, and an eight-byte `sl` extra field.
_MEMBER_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_UINT32_PAIR_FORMAT = "<II"
_UINT32_PAIR_BYTES = struct.calcsize(_UINT32_PAIR_FORMAT)
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + _UINT32_PAIR_BYTES
_HEADER_BYTES = 1024
_CHUNK_BYTES = 2**16


class MalformedWarcError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(headers: Mapping[str, str], block: bytes, level: int = 3) -> bytes:
    """Encode a record as a gzip member, adding the `Content-Length` header."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    if any("\r" in field or "\n" in field for field in fields):
        raise ValueError("A WARC header must not hold a line break")
    header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR])
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    member_bytes = _MEMBER_HEADER_BYTES + len(compressed) + _UINT32_PAIR_BYTES
    sizes = struct.pack(_UINT32_PAIR_FORMAT, member_bytes, len(record))
    return (
        _MEMBER_HEADER_PREFIX
        + sizes
        + compressed
        + struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    )


def read_records(
    file: io.BufferedReader,
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its block.

    The callable is valid only until the iterator advances. The file may be uncompressed or gzipped.
    """
    try:
        while first_byte := file.peek(1)[:1]:
            if first_byte != _GZIP_MAGIC[:1]:
                yield from _read_stream(file)
                return
            member = _GzipMemberReader(file)
            yield from _read_stream(
                io.BufferedReader(member, _HEADER_BYTES), member.content_bytes
            )
            member.skip_rest()
    except zlib.error as error:
        raise MalformedWarcError(f"Damaged gzip member: {error}") from error


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    header, _, body = block.partition(_RECORD_TERMINATOR)
    if b"\ntransfer-encoding:chunked" not in header.lower().replace(b" ", b""):
        return body
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
    except ValueError:
        # Some crawlers store the decoded body but keep the Transfer-Encoding header.
        return body
    return b"".join(chunks)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file, self._position = file, 0
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._end = self.content_bytes = None
        start = file.tell()
        self._unread = file.read(_MEMBER_HEADER_BYTES)
        header = self._unread
        if (
            len(header) == _MEMBER_HEADER_BYTES
            and header[3] & 4
            and header[12:16] == _MEMBER_HEADER_PREFIX[12:]
        ):
            size, self.content_bytes = struct.unpack_from(
                _UINT32_PAIR_FORMAT, header, len(_MEMBER_HEADER_PREFIX)
            )
            self._end = start + max(size, len(header))

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            chunk = self._unread or self._file.read(min(len(buffer), _CHUNK_BYTES))
            data = self._inflater.decompress(chunk, len(buffer))
            self._unread = self._inflater.unconsumed_tail
            if not chunk and not data:
                raise MalformedWarcError("The file ends inside a gzip member")
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def skip_rest(self) -> None:
        """Advance the file to the start of the next gzip member."""
        end = self._end or self._file.tell() - len(self._inflater.unused_data)
        self._file.seek(end - 1)
        _read_exactly(self._file, 1)


def _read_stream(
    stream: io.BufferedReader, size: int | None = None
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield records from an uncompressed stream. A known `size` allows skipping the last block."""
    while (headers := _read_headers(stream)) is not None:
        if not headers.get("content-length", "").isdecimal():
            raise MalformedWarcError("A record has no valid Content-Length")
        end = stream.tell() + int(headers["content-length"]) + len(_RECORD_TERMINATOR)
        yield headers, lambda: _read_exactly(stream, end - stream.tell())[
            : -len(_RECORD_TERMINATOR)
        ]
        if stream.tell() < end == size:
            return
        if stream.tell() < end and stream.seekable():
            stream.seek(end - 1)
        while stream.tell() < end:
            _read_exactly(stream, min(end - stream.tell(), _CHUNK_BYTES))


def _read_headers(stream: io.BufferedReader) -> Headers | None:
    while (line := stream.readline(_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedWarcError(f"Expected a record, found {line[:20]!r}")
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) not in ("\r\n", "\n"):
        if not line:
            raise MalformedWarcError("The file ends inside a record's headers")
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t\r\n")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_exactly(stream: io.BufferedReader, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise MalformedWarcError("The file ends inside a record's block")
    return data
