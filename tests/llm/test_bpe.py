"""Test that byte-level BPE matches tiktoken regardless of chunking and round-trips exactly."""

from __future__ import annotations

import hashlib
import os

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tillroll.llm import bpe

TEXT_FRAGMENTS = [
    *"aZ9'.,-é中。😀\x1c\x85\xa0\u2003\u200b\u3000\n\r\t  ",
    "   ",
    "'s",
    "'ll",
    "the",
]


@pytest.fixture(scope="module")
def encoding(spark) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(spark),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def codec(spark) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    )


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    st.integers(1, 6),
)
def test_chunking_preserves_token_ids(encoding, text, chunk_chars):
    assert "".join(bpe.split_into_chunks(text, chunk_chars)) == text
    assert bpe.encode_text(
        encoding, text, chunk_chars
    ).tolist() == encoding.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["word ", "中文。", "a=1;"])
def test_chunks_long_text_even_without_spaces(unit):
    assert max(map(len, bpe.split_into_chunks(unit * 5000, 100))) <= 100 + len(unit)


@pytest.mark.parametrize("form", ["x{}y", "{}", "x{}", " x{}y{}z"])
@pytest.mark.parametrize("filler", [" ", "\n", "a", "="])
def test_encodes_regex_match_over_one_million_characters(encoding, form, filler):
    text = form.replace("{}", filler * 1_050_000)
    matches = regex.findall(bpe.SPLIT_PATTERN, text)
    expected = [
        token for match in matches for token in encoding._encode_single_piece(match)
    ]
    assert bpe.encode_text(encoding, text, bpe.CHUNK_CHARS).tolist() == expected
