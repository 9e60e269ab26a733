"""Serialise and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


class Record(NamedTuple):
    """A WARC record with the byte offset and length of its gzip member. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as one gzip member, adding block digest and length headers and omitting None values."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    compressor = zlib.compressobj(3, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        )
        + compressor.flush()
    )


class _GzipMemberReader:
    """A streaming reader that decompresses gzip members in chunks of bounded size."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self.offset = 0

    def at_end(self) -> bool:
        self._pending = self._pending or self._stream.read(_READ_BYTES)
        return not self._pending

    def inflate_next(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if self.at_end():
                raise ValueError("the file ends within a gzip member")
            chunk = decompressor.decompress(self._pending, _INFLATE_BYTES)
            remaining = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self.offset += len(self._pending) - len(remaining)
            self._pending = remaining
            yield chunk

    def skip_damaged(self, start: int) -> None:
        """Skip a corrupt member by scanning for the next gzip magic bytes after ``start``."""
        self._stream.seek(start + 1)
        buffer = b""
        while (magic_index := buffer.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
        self._pending = buffer[magic_index:] if magic_index >= 0 else b""
        self.offset = self._stream.tell() - len(self._pending)


def _parse_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse one decompressed member into headers and block. Content-Length delimits the block regardless of content."""
    data = bytearray()
    while (header_end := data.find(_BLANK_LINE)) < 0:
        if len(data) > _MAX_HEADER_BYTES or (chunk := next(chunks, None)) is None:
            raise ValueError("the headers do not end")
        data += chunk
    unfolded = (
        data[:header_end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("not a WARC record with a Content-Length")
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while (
        len(data) <= end + len(_BLANK_LINE)
        and (chunk := next(chunks, None)) is not None
    ):
        data += chunk
    if data[end:] != _BLANK_LINE:
        raise ValueError("the block does not match Content-Length")
    return headers, bytes(data[start:end])


def _has_digest_mismatch(data: bytes, declared_digest: str | None) -> bool:
    """Return whether the data fails its declared base32 or hex digest. Unknown algorithms are not a mismatch."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _extract_payload(
    headers: Mapping[str, str], block: bytes
) -> tuple[bytes, str | None]:
    """Return the block without its HTTP headers, along with any digest validation error.

    The payload digest of a revisit record is not checked because it describes the original record's payload.
    """
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if _has_digest_mismatch(block, headers.get("warc-block-digest")):
        return payload, "the block digest differs"
    if headers.get("warc-type") != "revisit" and _has_digest_mismatch(
        payload, headers.get("warc-payload-digest")
    ):
        return payload, "the payload digest differs"
    return payload, None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, keeping one in memory at a time.

    A corrupt gzip member yields a record with an error and no headers or payload.
    """
    reader = _GzipMemberReader(stream)
    while not reader.at_end():
        start = reader.offset
        try:
            headers, block = _parse_record(reader.inflate_next())
        except (ValueError, zlib.error) as error:
            reader.skip_damaged(start)
            yield Record(start, reader.offset - start, {}, None, str(error))
        else:
            yield Record(
                start, reader.offset - start, headers, *_extract_payload(headers, block)
            )
