"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See each stage's operator for how it handles nulls,
duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, size

from tillroll.llm import decontamination, quality, repeats, simhash
from tillroll.llm.bpe import BytePairCodec
from tillroll.llm.documents import read_corpus_table, table_fingerprint, text_bytes
from tillroll.operators.partitioning import repartition_if_small
from tillroll.session import build_session
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document. Emptied documents are kept."""
    deduplicated = repeats.deduplicate_substrings(docs)
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return deduplicated.withColumns(length_columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (true if lossless)."""
    encoded = BytePairCodec(spark).round_trip("text")
    token_columns = {
        "token_ids": encoded.token_ids,
        "n_tokens": size(encoded.token_ids).cast("long"),
        "round_trips": encoded.decoded == text_bytes(),
    }
    return repartition_if_small(docs).withColumns(token_columns).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output to Parquet.

    A rerun with the same ``output_dir`` resumes after the last completed stage. If an input
    table's files have changed, the pipeline restarts from the first stage that reads that table.
    """
    store = Store(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_fingerprint, benchmark_fingerprint = (
        table_fingerprint(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    for name, stage in STAGES:
        if stage is drop_contaminated:
            input_fingerprint = f"{input_fingerprint} {benchmark_fingerprint}"
        table = store.table(name)
        if table.batches()[-1:] != [input_fingerprint]:
            with scratch_scope(spark):
                table.replace(stage(spark, docs, sf_dir), input_fingerprint)
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    args = parser.parse_args()
    tokens = run(build_session(), args.input, args.output)
    tokens.agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    ).show()
