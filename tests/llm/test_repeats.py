"""Test suffix arrays and substring deduplication against brute-force implementations."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size
from tillroll.llm.kernels.suffix_array import build_lcp_array, build_suffix_array
from tillroll.llm.repeats import remove_repeats, deduplicate_substrings
from tillroll.llm.routing import Limits

TIGHT_LIMITS = Limits(
    runs_per_bucket=400, runs_per_part=4, windows_per_route=16, fan_out=9
)


def brute_force_remove_repeats(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return each row's ID, removed span count and remaining bytes after deduplication."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\x01" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def run_remove_repeats(docs, **options):
    return remove_repeats(docs, **options).select(
        "doc_id", size("removed_spans"), "kept_bytes"
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 97, 97, 98, 255]), min_size=1),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    text = np.array(values, np.uint8)
    padded = bytes(values) + bytes(depth)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [padded[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert build_lcp_array(text, suffix_array, depth).tolist() == [0, *lcp_lengths]


def test_full_depth_sort_returns_exact_suffix_array():
    text = np.frombuffer(b"mississippi", np.uint8)
    assert build_suffix_array(text, 11).tolist() == [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]
