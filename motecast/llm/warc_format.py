"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
# A gzip member ends with its uncompressed size as a little-endian uint32, so the last byte is zero below 2**24.
_MAX_MEMBER_BYTES = (1 << 24) - 1
_READ_BYTES = 8192
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or malformed."""


def base32_sha1(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC-Payload-Digest headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int
) -> bytes:
    """Serialize one record, gzipped independently so readers can seek to it. The last byte is always zero."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    members = []
    for start in range(0, len(record), _MAX_MEMBER_BYTES):
        compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WINDOW)
        members += (
            compressor.compress(record[start : start + _MAX_MEMBER_BYTES]),
            compressor.flush(),
        )
    return b"".join(members)


def parse_records(archive: memoryview) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive. Header names are lowercased."""
    chunks = _iter_decompressed(archive)
    buffer = bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while buffer or read_more():
        if buffer[:1] in b"\r\n":
            del buffer[:1]
            continue
        while (header_end := buffer.find(_BLANK_LINE)) < 0 and b"WARC/".startswith(
            buffer[:5]
        ):
            if not read_more():
                raise CorruptArchiveError("headers are cut short")
        if not buffer.startswith(b"WARC/"):
            raise CorruptArchiveError("no record starts here")
        lines = _FOLDED_LINE.sub(
            " ", buffer[:header_end].decode(errors="replace")
        ).split("\r\n")[1:]
        headers = [
            (name.lower(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        length = dict(headers).get("content-length", "")
        if not (length.isdecimal() and len(length) < 20):
            raise CorruptArchiveError("a record has no length")
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(length)
        while len(buffer) < block_end:
            if not read_more():
                raise CorruptArchiveError("a block is cut short")
        yield headers, bytes(buffer[block_start:block_end])
        del buffer[:block_end]


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded head (start line and headers) and its raw body."""
    head, _, body = block.partition(_BLANK_LINE)
    return head.decode("latin-1"), body


def _iter_decompressed(archive: memoryview) -> Iterator[bytes]:
    is_gzipped = archive[:2] == _GZIP_MAGIC
    decompressor = None
    for start in range(0, len(archive), _READ_BYTES):
        data = archive[start : start + _READ_BYTES]
        if not is_gzipped:
            yield data
        while is_gzipped and data:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WINDOW)
            try:
                yield decompressor.decompress(data)
            except zlib.error as error:
                raise CorruptArchiveError("its gzip data is invalid") from error
            data, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (b"", decompressor)
            )
    if decompressor:
        raise CorruptArchiveError("its gzip data is cut short")
