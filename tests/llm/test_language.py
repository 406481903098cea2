"""Test language identification: exact n-gram counts and accuracy on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.comparing import assert_rows_equal, collect_rows
from tillroll.llm import jobs

EXAMPLES = [(1, "aab  AB", "x"), (2, "abab", "x"), (3, "bbc cb", "y")]
EXAMPLES += [(4, "ccc", None), (5, "1", "z")]


def count_ngrams(text: str) -> Counter:
    padded = f" {' '.join(text.lower().split())} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = jobs.read_corpus_table(spark, corpus, "documents")
    relabeled = docs.withColumn("lang", when(is_held_out, "xx").otherwise(col("lang")))
    relabeled.write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_rows(jobs.language_report(spark, corpus))
    assert_rows_equal(jobs.language_report(spark, str(tmp_path)), expected)
