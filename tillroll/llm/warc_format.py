"""Encode and sequentially read WARC 1.1 records, stored as one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
READ_BYTES = 2**14
INFLATE_BYTES = 2**18
MAX_HEADER_BYTES = 2**24
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
DAMAGED_MEMBER = "damaged gzip member"


class CorruptRecordError(Exception):
    """Raised when a record cannot be decompressed, parsed or verified."""


@dataclass
class Record:
    """A parsed WARC record, incomplete if ``error`` is set. Header names are lowercase."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_sha1: str | None = None
    error: str | None = None


def encode_record(headers: Mapping[str, str], block: bytes, level: int = 6) -> bytes:
    """Encode a record as a gzip member, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in fields.items())]
    return gzip.compress(
        b"\r\n".join(lines) + BLANK_LINE + block + BLANK_LINE, level, mtime=0
    )


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def read_records(stream: BinaryIO, keep_payloads: bool = True) -> Iterator[Record]:
    """Read and verify each record of an archive.

    A corrupt record is yielded with an ``error`` and no payload, and reading resumes at the next
    gzip member. Seeking is only needed to find that member. With ``keep_payloads=False``, memory
    use is independent of record size.
    """
    member_reader = _GzipMemberReader(stream)
    while member_reader.has_more():
        record = Record(member_reader.offset)
        chunks = member_reader.inflate_next()
        try:
            try:
                _read_record(_ChunkReader(chunks), record, keep_payloads)
            finally:
                for _ in chunks:
                    pass
        except CorruptRecordError as error:
            record.error = str(error)
        yield record


class _GzipMemberReader:
    """Decompresses the gzip members of a stream in bounded-size chunks."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = stream.tell()
        self._stream, self._pending = stream, b""

    def has_more(self) -> bool:
        self._pending = self._pending or self._stream.read(READ_BYTES)
        return bool(self._pending)

    def inflate_next(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        start = self.offset
        while not decompressor.eof:
            has_input = self.has_more()
            try:
                chunk = decompressor.decompress(self._pending, INFLATE_BYTES)
            except zlib.error as error:
                self._skip_to_member(after=start)
                raise CorruptRecordError(DAMAGED_MEMBER) from error
            if not (chunk or has_input or decompressor.eof):
                self._skip_to_member(after=start)
                is_last = not self.has_more()
                raise CorruptRecordError(
                    "archive ends within a record" if is_last else DAMAGED_MEMBER
                )
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._consume(len(self._pending) - len(unconsumed))
            if chunk:
                yield chunk

    def _skip_to_member(self, after: int) -> None:
        """Rescan from the corrupt member's start, as reading a truncated member overruns the next."""
        self._stream.seek(after + 1)
        self._pending, self.offset = b"", after + 1
        while (magic_index := self._pending.find(GZIP_MAGIC)) < 0:
            chunk = self._stream.read(READ_BYTES)
            if not chunk:
                magic_index = len(self._pending)
                break
            self._consume(max(0, len(self._pending) - len(GZIP_MAGIC)))
            self._pending += chunk
        self._consume(magic_index)

    def _consume(self, n_bytes: int) -> None:
        self._pending, self.offset = self._pending[n_bytes:], self.offset + n_bytes


class _ChunkReader:
    """Reads headers and fixed-length byte ranges from an iterator of chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces, self._held = chunks, b""

    def header(self) -> bytes:
        while (end := self._held.find(BLANK_LINE)) < 0:
            chunk = next(self._pieces, b"")
            if not chunk or len(self._held) > MAX_HEADER_BYTES:
                raise CorruptRecordError("header does not end")
            self._held += chunk
        raw_header, self._held = self._held[:end], self._held[end + len(BLANK_LINE) :]
        return raw_header

    def take(self, n_bytes: int) -> Iterator[bytes]:
        while n_bytes:
            self._held = self._held or next(self._pieces, b"")
            if not self._held:
                raise CorruptRecordError("record is shorter than its Content-Length")
            chunk, self._held = self._held[:n_bytes], self._held[n_bytes:]
            n_bytes -= len(chunk)
            yield chunk

    def rest(self) -> Iterator[bytes]:
        yield self._held
        while chunk := next(self._pieces, b""):
            yield chunk


class _DigestVerifier:
    """Hashes streamed chunks and verifies them against an expected base32 or hex digest."""

    def __init__(self, expected_digest: str | None) -> None:
        label, _, self._stated = (
            (expected_digest or "").lower().rstrip("=").partition(":")
        )
        algorithm = label.replace("-", "")
        self._hash = hashlib.new(algorithm) if algorithm in DIGEST_ALGORITHMS else None

    def watch(self, chunks: Iterator[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            if self._hash:
                self._hash.update(chunk)
            yield chunk

    def verify(self, digest_name: str) -> None:
        if self._hash:
            base32_digest = (
                base64.b32encode(self._hash.digest()).decode().lower().rstrip("=")
            )
            if self._stated not in (base32_digest, self._hash.hexdigest()):
                raise CorruptRecordError(f"{digest_name} digest does not match")


def _read_record(member: _ChunkReader, record: Record, keep_payload: bool) -> None:
    headers = record.headers = _parse_headers(member.header())
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise CorruptRecordError("no valid Content-Length")

    # A revisit's payload digest describes the referenced record, so it cannot be verified here.
    is_revisit = headers.get("warc-type") == "revisit"
    payload_verifier = _DigestVerifier(
        None if is_revisit else headers.get("warc-payload-digest")
    )
    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    block = _ChunkReader(block_verifier.watch(member.take(int(length))))
    if int(length) and headers.get("content-type", "").startswith("application/http"):
        block.header()

    sha1, size, payload_chunks = hashlib.sha1(), 0, []
    for chunk in payload_verifier.watch(block.rest()):
        sha1.update(chunk)
        size += len(chunk)
        if keep_payload:
            payload_chunks.append(chunk)
    if b"".join(member.take(len(BLANK_LINE))) != BLANK_LINE or any(member.rest()):
        raise CorruptRecordError("record is longer than its Content-Length")
    block_verifier.verify("block")
    payload_verifier.verify("payload")
    record.payload = b"".join(payload_chunks) if keep_payload else None
    record.payload_bytes, record.payload_sha1 = size, sha1.hexdigest()


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    if not raw_header.startswith(b"WARC/"):
        raise CorruptRecordError("not a WARC record")
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
