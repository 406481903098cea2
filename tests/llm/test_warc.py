"""Test WARC archive handling. All pages and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import tracemalloc

import pytest

from tests.comparing import assert_rows_equal
from tillroll.llm import warc, warc_format
from tillroll.llm.warc_format import encode_record, read_records

FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b\x08"


def member(block: bytes, **headers: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, block)


def make_corrupted_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member(b"middle")).replace(old, new))


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        record.error or record.payload for record in read_records(io.BytesIO(archive))
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 2**14])
def test_records_are_framed_by_length_regardless_of_chunk_size(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr(warc_format, "READ_BYTES", piece_bytes)
    monkeypatch.setattr(warc_format, "INFLATE_BYTES", piece_bytes)
    blocks = [
        b"",
        FAKE_RECORD_HEADER.encode(),
        random.Random(0).randbytes(3000),
        b"a" * 5000,
    ]
    assert read_payloads_or_errors(b"".join(map(member, blocks))) == blocks


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_corrupted_member(b"middle", b"muddle"), "block digest does not match"),
        (
            make_corrupted_member(b"Length: 6", b"Length: 5"),
            "record is longer than its Content-Length",
        ),
        (
            make_corrupted_member(b"Length: 6", b"Length: 60"),
            "record is shorter than its Content-Length",
        ),
        (make_corrupted_member(b"Length: 6", b"Length: -6"), "no valid Content-Length"),
        (make_corrupted_member(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (
            member(b"x", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "payload digest does not match",
        ),
        (member(b"middle")[:-8] + bytes(8), "damaged gzip member"),
        (b"stray bytes" * 5000, "damaged gzip member"),
        (gzip.compress(b"WARC/1.1"), "header does not end"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    assert read_payloads_or_errors(member(b"first") + damaged + member(b"last")) == [
        b"first",
        error,
        b"last",
    ]


def test_reports_truncated_archive():
    for n_missing_bytes in (1, 9, 40):
        truncated = (member(b"first") + member(b"last"))[:-n_missing_bytes]
        assert read_payloads_or_errors(truncated) == [
            b"first",
            "archive ends within a record",
        ]


@pytest.mark.parametrize(
    "max_loaded_bytes", [0, warc.MAX_LOADED_BYTES], ids=["streamed", "loaded"]
)
def test_read_archives_recovers_after_truncated_member(
    spark, tmp_path, max_loaded_bytes
):
    truncated = member(random.Random(0).randbytes(60_000))[:40_000]
    (tmp_path / "cut.warc.gz").write_bytes(truncated + member(b"last"))
    records = warc.read_archives(
        spark, str(tmp_path), max_loaded_bytes=max_loaded_bytes
    )
    expected = [(0, None, "damaged gzip member"), (len(truncated), b"last", None)]
    assert_rows_equal(records.select("offset", "payload", "error"), expected)


def test_parses_third_party_digests_and_folded_headers():
    digest = hashlib.sha256(b"abc").hexdigest().upper()
    header = f"WARC/1.0\r\nwarc-block-digest: SHA-256:{digest}\r\nNote: a\r\n b\r\ncontent-length:3"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode()))
    )
    assert (record.error, record.payload, record.headers["note"]) == (
        None,
        b"abc",
        "a b",
    )


def test_verifies_large_record_with_bounded_memory():
    archive = io.BytesIO(member(bytes(50_000_000)))
    tracemalloc.start()
    (record,) = read_records(archive, keep_payloads=False)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record.payload_bytes == 50_000_000 and peak < 3_000_000
