"""WARC 1.1 serialization and parsing, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_CHUNK_BYTES = 16 * 1024
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class DamagedArchive(ValueError):
    """Raised when a record can't be decompressed, has invalid framing, or fails a digest check."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names.

    If the block is not an HTTP message, the payload is the entire block.
    """

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a base32 or hex labelled digest into its algorithm and raw bytes."""
    algorithm, _, value = labelled_digest.lower().replace("sha-", "sha").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise DamagedArchive(f"unknown digest {labelled_digest!r}")
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise DamagedArchive(f"unreadable digest {labelled_digest!r}") from error


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, level=3, wbits=_GZIP_WBITS)


def pack_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as one gzip member.

    Null headers are omitted, and headers for the block's digest and length are added.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip_member(raw_headers + _BLANK_LINE + block + _BLANK_LINE)


def unpack_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | DamagedArchive]]:
    """Yield the offset and content of each gzip member, holding only one in memory at a time.

    Each corrupt region yields a single error, and reading resumes at the next valid member.
    """
    reader = _PushbackReader(stream)
    in_corrupt_region = False
    while not reader.at_end():
        offset = reader.position
        try:
            content = _inflate(reader)
        except DamagedArchive as error:
            if not in_corrupt_region:
                yield offset, error
            in_corrupt_region = True
            reader.skip_to(_GZIP_MAGIC)
        else:
            in_corrupt_region = False
            if content:
                yield offset, content


def parse_record(content: bytes) -> Record:
    """Parse a record and verify its digests. The block is delimited only by Content-Length."""
    raw_headers, _, rest = content.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = get_content_length(headers)
    if not raw_headers.startswith(b"WARC/") or length is None:
        raise DamagedArchive("not a WARC record")
    block = rest[:length]
    if rest[length:] != _BLANK_LINE:
        raise DamagedArchive("the block doesn't end where Content-Length says")
    _verify_digest(headers, "warc-block-digest", block)

    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(headers, _parse_headers(raw_http_headers), payload)


def get_content_length(headers: Mapping[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) <= 18 else None


class _PushbackReader:
    """A chunked stream reader that allows bytes to be pushed back and read again."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._returned: list[bytes] = []
        self.position = 0

    def read(self) -> bytes:
        chunk = (
            self._returned.pop()
            if self._returned
            else self._stream.read(_READ_CHUNK_BYTES)
        )
        self.position += len(chunk)
        return chunk

    def unread(self, *chunks: bytes) -> None:
        self._returned += filter(None, reversed(chunks))
        self.position -= sum(map(len, chunks))

    def at_end(self) -> bool:
        self.unread(chunk := self.read())
        return not chunk

    def skip_to(self, marker: bytes) -> None:
        buffer = b""
        while chunk := self.read():
            buffer = buffer[-len(marker) :] + chunk
            if marker in buffer:
                self.unread(buffer[buffer.index(marker) :])
                return


def _inflate(reader: _PushbackReader) -> bytes:
    """Decompress one gzip member.

    On failure only one byte is consumed, since the read may have overrun into the next member.
    """
    offset = reader.position
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    input_chunks = []
    output_chunks = []
    failure_reason = "cut off"
    try:
        while not decompressor.eof and (chunk := reader.read()):
            input_chunks.append(chunk)
            output_chunks.append(decompressor.decompress(chunk))
    except zlib.error:
        failure_reason = "corrupt"
    if not decompressor.eof:
        reader.unread(input_chunks[0][1:], *input_chunks[1:])
        raise DamagedArchive(f"the gzip member at byte {offset} is {failure_reason}")
    reader.unread(decompressor.unused_data)
    return b"".join(output_chunks)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    if header_name in headers:
        algorithm, expected = parse_digest(headers[header_name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise DamagedArchive(f"{header_name} doesn't match")
