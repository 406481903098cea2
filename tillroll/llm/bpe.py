"""Byte-level BPE tokenization using tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillroll.llm.batches import iter_utf8_bytes, limit_arrow_batch_size
from tillroll.llm.documents import text_bytes

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 2**14
MAX_RANKS = 2**21

# Characters that the split pattern treats as whitespace (Unicode's White_Space property).
WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITESPACE_RUN_PATTERN = re.compile(f"[{WHITESPACE_CHARS}]*")
# Safe chunk boundaries: no split pattern match spans the start of a whitespace run or the
# transition from a letter or digit to punctuation.
CHUNK_BOUNDARY_PATTERN = re.compile(
    f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"
    "|(?<=[0-9A-Za-z\u3041-\u3096\u4e00-\u9fa5])(?=[!-/:-@\u3001\u3002\uff0c])"
)


class BytePairCodec:
    """Column expressions for BPE encoding and decoding with one vocabulary and no special tokens.

    ``rank_file`` can be any path that Spark can read. It defaults to ``RANK_FILE`` under
    ``$TOKENIZER_DIR`` on the driver. The vocabulary is broadcast to the executors. Rows are
    processed independently, so other columns, duplicates and empty tables need no special handling.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None) -> None:
        limit_arrow_batch_size(spark)
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=read_ranks(spark, rank_file),
            special_tokens={},
        )
        self._encoding = spark.sparkContext.broadcast(encoding)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text returns an empty array.

        Long text is encoded in chunks, which does not affect the ids. Invalid UTF-8 bytes are
        encoded as U+FFFD.
        """
        broadcast_encoding = self._encoding

        def encode_udf(texts: pa.Array) -> pa.Array:
            return _encode_batch(broadcast_encoding.value, texts)

        return arrow_udf(encode_udf, "array<int>")(text_bytes(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. Null input returns null.

        An out-of-vocabulary id raises an error.
        """
        broadcast_encoding = self._encoding

        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return _decode_batch(broadcast_encoding.value, id_lists)

        return arrow_udf(decode_udf, "binary")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning a struct of ``token_ids`` and ``decoded`` bytes.

        Unlike chaining ``encode`` and ``decode``, this needs only one Python worker per task.
        """
        broadcast_encoding = self._encoding

        def round_trip_udf(texts: pa.Array) -> pa.Array:
            ids = _encode_batch(broadcast_encoding.value, texts)
            decoded = _decode_batch(broadcast_encoding.value, ids)
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        return arrow_udf(round_trip_udf, "token_ids array<int>, decoded binary")(
            text_bytes(text)
        )


def read_ranks(spark: SparkSession, rank_file: str | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file with one base64 token and its rank per line."""
    if rank_file is None:
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), encoding="ascii"
        ) as file:
            lines = file.readlines()
    else:
        lines = [row.value for row in spark.read.text(rank_file).take(MAX_RANKS + 1)]
    if len(lines) > MAX_RANKS:
        raise ValueError(f"A rank file may have at most {MAX_RANKS} lines")
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode_text(encoding: tiktoken.Encoding, text: str, chunk_chars: int) -> np.ndarray:
    """Encode text in chunks, giving the same ids as encoding each split pattern match alone."""
    ids = [np.empty(0, np.int32)]
    for chunk in split_into_chunks(text, chunk_chars):
        # tiktoken's regex engine overflows on very long whitespace runs, so encode them separately.
        n_whitespace = WHITESPACE_RUN_PATTERN.match(chunk).end()
        if n_whitespace > chunk_chars:
            end = n_whitespace - (n_whitespace < len(chunk))
            ids.append(np.array(encoding._encode_single_piece(chunk[:end]), np.int32))
            chunk = chunk[end:]
        ids.append(np.array(encoding.encode_ordinary(chunk), np.int32))
    return np.concatenate(ids)


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks of about ``chunk_chars`` without breaking a split pattern match.

    A whitespace run longer than a chunk always starts a new chunk. A span with no safe boundary
    is not split.
    """
    start = 0
    while len(text) - start > chunk_chars:
        reversed_chunk = text[start : start + chunk_chars][::-1]
        n_whitespace = WHITESPACE_RUN_PATTERN.match(reversed_chunk).end()
        if 0 < n_whitespace < chunk_chars:
            end = start + chunk_chars - n_whitespace
        elif boundary := CHUNK_BOUNDARY_PATTERN.search(text, start + chunk_chars):
            end = boundary.start()
        else:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def _encode_batch(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
    strings = (data.decode(errors="replace") for data in iter_utf8_bytes(texts))
    ids = (encode_text(encoding, text, CHUNK_CHARS) for text in strings)
    return pa.array(ids, pa.list_(pa.int32()), size=len(texts))


def _decode_batch(encoding: tiktoken.Encoding, id_lists: pa.Array) -> pa.Array:
    rows = (
        row.values.to_numpy().tolist() if row.is_valid else None for row in id_lists
    )
    decoded = (None if ids is None else encoding.decode_bytes(ids) for ids in rows)
    return pa.array(decoded, pa.binary(), size=len(id_lists))
