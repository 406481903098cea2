"""Jobs that apply a text operator to a table in a data directory and return a per-row report.

Large outputs, such as token IDs and retained text, are reported as digests. Each report is
therefore a compact manifest for comparing two runs, or two tools, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillroll.llm import (
    decontamination,
    language,
    licenses,
    quality,
    repeats,
    sharding,
    simhash,
    warc,
)
from tillroll.llm.bpe import BytePairCodec
from tillroll.llm.chat_layouts import collect_turns
from tillroll.llm.chat_template import ChatTemplate
from tillroll.llm.documents import read_corpus_table, text_bytes
from tillroll.llm.license_texts import TEMPLATES
from tillroll.operators.partitioning import repartition_if_small
from tillroll.sources.scratch import generate_unique_path, materialize

N_SHARDS = 16
N_FOLDS, HELD_OUT_FOLD = 4, 2

# Command-line options for the jobs that accept the corresponding parameter.
OPTIONS = {
    "rank_file": {"help": "the vocabulary, as a tiktoken rank file"},
    "templates_dir": {
        "help": "a folder of further licence texts, each named by its id"
    },
    "n_shards": {"type": int, "help": "how many shards to fill"},
}


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with the spans used to compute the loss."""
    return ChatTemplate().format(
        collect_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, and read them back.

    Reports each page's payload size and SHA-1, its record type and, for a revisit record, the
    page that stores the payload. Raises ``OSError`` if any record is corrupt.
    """
    archive_dir = output_dir or generate_unique_path(spark)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = materialize(
        warc.read_archives(spark, archive_dir, payloads=False).drop("headers")
    )
    if corrupt := records.filter(col("error").isNotNull()).first():
        raise OSError(f"{corrupt.file} at byte {corrupt.offset}: {corrupt.error}")
    return warc.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting token counts and digests of the IDs and bytes."""
    codec = BytePairCodec(spark, rank_file)
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    tokenized = docs.select("doc_id", codec.round_trip("text").alias("coded"))
    return tokenized.select(
        "doc_id",
        size("coded.token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("coded.token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def license_report(
    spark: SparkSession, data_dir: str, templates_dir: str | None = None
) -> DataFrame:
    """Report each document's best license match, its score and span, and all detected licenses.

    If nothing matches, ``license_id``, ``dice`` and the span are null. Ties go to the first match.
    Text files in ``templates_dir`` supplement the built-in license and notice templates.
    """
    custom_templates = (
        licenses.read_templates(spark, templates_dir) if templates_dir else []
    )
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    scanned = licenses.scan_licenses(docs, [*TEMPLATES, *custom_templates])
    scores = col("licenses.dice")
    best_match = get(
        "licenses", array_position(scores, array_max(scores)).cast("int") - 1
    )
    return scanned.select(
        "doc_id",
        best_match.license_id.alias("license_id"),
        best_match.dice.alias("dice"),
        best_match.start.alias("match_start"),
        best_match.end.alias("match_end"),
        size("licenses").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("licenses.license_id")), ",").alias(
            "licenses"
        ),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics and whether it is typical of its language and source."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict on all of them.

    ``held_out`` marks the quarter excluded from training, selected by a checksum of the ID.
    """
    fold = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    docs = docs.withColumn("held_out", fold.eqNullSafe(HELD_OUT_FOLD))
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.predict_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte repeats of earlier documents; report removal counts and an output digest."""
    deduplicated = repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_bytes = octet_length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_plan(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shard sizes.

    ``law`` records that shards are balanced by bytes. Changing the shard count requires a new
    plan, so ``grown_shard``, a row's target shard after scaling out, is always null.
    """
    plan = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards
    )
    return plan.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(item_ids).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
