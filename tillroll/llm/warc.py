"""Read and write web pages as WARC archives. Each task processes whole archives sequentially."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.batches import split_batches_by_bytes, limit_arrow_batch_size
from tillroll.llm.documents import text_bytes
from tillroll.llm.warc_format import (
    Record,
    encode_record,
    format_sha1_digest,
    read_records,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import repartition_if_small
from tillroll.sources import files
from tillroll.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
MAX_LOADED_BYTES = 2**26
BATCH_BYTES, ROW_BYTES = 2**22, 2**10

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = """file string, offset long, record_type string, record_id string, refers_to string,
    page_id long, url string, headers map<string, string>, payload binary, payload_bytes long,
    payload_digest string, error string"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row and one archive per partition.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` is stored as a response, and the others as revisits that refer to it. Rows that
    share that id or have a null id are also stored as responses. A null ``html`` is written as an
    empty payload, and a null ``url`` as ``about:blank``.

    ``output_dir`` must be new or empty, and accessible to both Spark and PyArrow. Each archive is
    renamed to its final name once complete, and ``_SUCCESS`` is written after all have finished.
    """
    spark = pages.sparkSession
    if files.names_in(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    limit_arrow_batch_size(spark)
    uri = files.qualify_path(spark, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches_by_bytes(batches, "payload", BATCH_BYTES)
        members = (
            _encode_page(page, warc_date)
            for batch in slices
            for page in batch.to_pylist()
        )
        if first := next(members, None):
            yield pa.record_batch(
                {"file": [_write_archive(uri, chain([first], members))]}
            )

    written_files = _with_original_page(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string"
    )
    written_files.write.format("noop").mode("append").save()
    files.create_marker(spark, f"{output_dir}/_SUCCESS")


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_loaded_bytes: int = MAX_LOADED_BYTES,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record.

    Lengths and digests are verified. A corrupt record has ``error`` set, and subsequent records
    are still read. ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the record's own
    payload. Spark loads archives of up to ``max_loaded_bytes`` fully into memory; larger ones are
    streamed through PyArrow.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri, stream in _open_archives(batches):
            for record in read_records(stream, payloads):
                rows.append(_record_to_row(uri, record))
                n_bytes += ROW_BYTES + len(record.payload or b"")
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    binary_files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
    is_small = col("length") <= max_loaded_bytes
    archives = binary_files.where(is_small).select("path", "content")
    archives = archives.unionByName(
        binary_files.where(~is_small).select("path"), allowMissingColumns=True
    )
    return archives.mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits, giving each revisit its original's payload, size and digest.

    ``original_page_id`` is the page id of the referenced response. If that response is missing or
    corrupt, these columns are null and ``error`` is set. ``records`` is scanned more than once.
    """
    payload_columns = ("payload", "payload_bytes", "payload_digest")
    is_revisit = col("record_type") == "revisit"
    responses = records.where(col("record_type") == "response")
    referenced_ids = (
        records.where(is_revisit).select(col("refers_to").alias("record_id")).distinct()
    )
    originals = (
        lookup_join(
            responses.where(col("error").isNull()),
            referenced_ids,
            "record_id",
            "left_semi",
        )
        .select("record_id", "page_id", *payload_columns)
        .toDF("refers_to", "original_page_id", *payload_columns)
        .dropDuplicates(["refers_to"])
    )
    revisits = lookup_join(
        records.where(is_revisit).drop(*payload_columns), originals, "refers_to", "left"
    )
    not_found_error = when(col("payload_digest").isNull(), "revisited record not found")
    revisits = revisits.withColumn("error", coalesce("error", not_found_error))
    return responses.unionByName(revisits, allowMissingColumns=True)


def _with_original_page(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, if that is duplicated, the ``original`` page id."""
    payload = text_bytes("html")
    payload_hash = when(octet_length(payload) >= min_revisit_bytes, sha2(payload, 256))
    hashed = repartition_if_small(pages).select(
        "page_id", "url", payload.alias("payload"), payload_hash.alias("sha")
    )
    originals = (
        hashed.groupBy("sha")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("lowest"))
        .where(col("sha").isNotNull() & (col("lowest") < col("original")))
    )
    return lookup_join(
        hashed, materialize(originals.drop("lowest")), "sha", "left"
    ).drop("sha")


def _encode_page(page: dict, warc_date: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    payload = page["payload"]
    digest = hashlib.sha1(payload).digest()
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": format_sha1_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_HEADER] = str(page_id)
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += f"Content-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers, http_header.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: bytes) -> str:
    """Build a deterministic record id that revisits can derive and task retries reproduce."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}').urn}>"


def _write_archive(output_uri: str, members: Iterable[bytes]) -> str:
    """Write to a hidden temp file, then rename it, so task attempts only replace whole archives."""
    task = TaskContext.get()
    file_system, output_dir = _resolve(output_uri)
    name = f"part-{task.partitionId():06d}.warc.gz"
    temp_path = f"{output_dir}/_{name}.attempt-{task.taskAttemptId()}"
    file_system.create_dir(output_dir)
    with file_system.open_output_stream(temp_path, None, BATCH_BYTES) as archive:
        for member in members:
            archive.write(member)
    file_system.move(temp_path, f"{output_dir}/{name}")
    return name


def _open_archives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, io.IOBase]]:
    for batch in batches:
        for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
            if content.is_valid:
                stream = pa.BufferReader(content.as_buffer())
            else:
                file_system, path = _resolve(quote(uri, safe=":/@"))
                stream = io.BufferedReader(
                    file_system.open_input_file(path), BATCH_BYTES
                )
            with stream:
                yield uri, stream


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, mapping Hadoop's ``s3a`` to ``s3``."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def _record_to_row(file: str, record: Record) -> dict:
    headers = record.headers
    page_id = headers.get(PAGE_ID_HEADER.lower(), "")
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "file": file,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": int(page_id) if is_int64 else None,
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": record.payload,
        "payload_bytes": record.payload_bytes,
        "payload_digest": record.payload_sha1,
        "error": record.error,
    }
