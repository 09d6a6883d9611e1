"""Serialise and parse WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = zlib.MAX_WBITS | 16
PADDING = re.compile(rb"\x00*")
CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
HEADER_END = re.compile(rb"\r?\n\r?\n")
CHUNKED_ENCODING_HEADER = re.compile(
    rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic record ID from ``name``, so task retries write the same ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(fields: dict, block: bytes) -> bytes:
    """Serialise one WARC record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + CRLF + CRLF


def format_segments(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Yield a record, followed by continuation records if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}#{segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield format_record(continuation, block[start:end])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(fields, block)`` for each record in an uncompressed or gzipped WARC file.

    Field names are lowercased. The block is None where the file is corrupt. Parsing resumes at the
    next record, or at the next gzip member if decompression fails.
    """
    if not archive.startswith(GZIP_MAGIC):
        yield from _parse_stream(io.BytesIO(archive))
        return
    start = 0
    while start >= 0:
        reader = _GzipMemberReader(archive, start)
        yield from _parse_stream(io.BufferedReader(reader, 2**16))
        start = archive.find(GZIP_MAGIC, reader.latest_start + 1)


class _GzipMemberReader(io.RawIOBase):
    """A gzip reader that, unlike ``gzip.GzipFile``, exposes the offset of a failed member."""

    def __init__(self, archive: bytes, start: int):
        self._archive = memoryview(archive)
        self._member = zlib.decompressobj(GZIP_WINDOW)
        self._position = self.latest_start = start

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = b""
        while not content:
            if self._member.eof:
                self.latest_start = PADDING.match(self._archive, self._position).end()
                if self.latest_start == len(self._archive):
                    break
                self._member, self._position = (
                    zlib.decompressobj(GZIP_WINDOW),
                    self.latest_start,
                )
            compressed = self._archive[self._position : self._position + 2**14]
            if not compressed:
                raise EOFError("the file ends within a gzip member")
            content = self._member.decompress(compressed, len(buffer))
            unread = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            self._position += len(compressed) - len(unread)
        buffer[: len(content)] = content
        return len(content)


def _parse_stream(
    stream: io.BufferedIOBase,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    fields, in_corrupt_region = {}, False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                length = parse_int64(fields.get("content-length"))
                block = (
                    None
                    if length is None or not 0 <= length < 2**31
                    else stream.read(length)
                )
                in_corrupt_region = block is None or len(block) < length
                yield fields, None if in_corrupt_region else block
                fields = {}
            elif line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield {}, None
    except (EOFError, zlib.error):
        yield fields, None


def parse_int64(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    is_integer = value is not None and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with any chunked encoding removed, or None if malformed."""
    header_end = HEADER_END.search(message)
    if not header_end:
        return None
    position = header_end.end()
    if not CHUNKED_ENCODING_HEADER.search(message, 0, position):
        return message[position:]
    chunks = []
    while size_line := CHUNK_SIZE_LINE.match(message, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if message[end : end + 2] != CRLF:
            break
        chunks.append(message[size_line.end() : end])
        position = end + 2
    return None


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    return fields
