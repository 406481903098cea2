"""Test column expressions against pure Python reference implementations."""

from __future__ import annotations

import csv
import io
import random
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr

from tillroll.functions import draws, text

EDGE_CASE_CHARACTERS = "aZ9_ '-.,\"\\\t\n\r\x0b\x1f\x85\xa0 \u200b\u3000ÉİßΣ\u0301中½😀"
EDGE_CASE_TEXT = st.text(EDGE_CASE_CHARACTERS, max_size=20)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def reference_tokenize(value: str) -> list[str]:
    return "".join(
        c for c in value.lower() if c.isalnum() or c.isspace() or c == "_"
    ).split()


def test_draws_are_uniform_and_uncorrelated_across_salts_and_seeds(spark):
    draw = draws.uniform(1, "a", "id")
    seed_salt_pairs = [(1, "b"), (2, "a")]
    corr_exprs = [corr(draw, draws.uniform(*pair, "id")) for pair in seed_salt_pairs]
    low, high, mean, *correlations = (
        spark.range(100_000)
        .agg(F.min(draw), F.max(draw), avg(draw), *corr_exprs)
        .first()
    )
    assert 0 <= low and high < 1 and abs(mean - 0.5) < 0.005
    assert all(abs(correlation) < 0.015 for correlation in correlations)
