"""Detect benchmark contamination with a prefix-filtered set join, using only Spark SQL.

Each window of a benchmark item is a set of shingles at known offsets, and a document that contains
the window must contain all of them. With shingles ordered by ascending frequency, the prefix filter
therefore needs only the first one, so that is the only shingle joined (Chaudhuri et al., 2006; Xiao
et al., 2008). Hashes only generate candidates: every match is verified against the actual words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    translate,
    xxhash64,
)

from tillroll.functions.evaluation import prevent_pushdown
from tillroll.llm.documents import KEY_COLUMNS, keyed, exclude_by_keys
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import repartition_if_small
from tillroll.sources.scratch import materialize

WINDOW_WORDS, SHINGLE_WORDS = 10, 5
MAX_BROADCAST_SHINGLES = 4_000_000
FILTER_WORDS = 2**22
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the key, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs``.

    ``hit_words`` holds the zero-based positions of words covered by ``find_window_matches``, and
    ``item_ids`` holds the distinct benchmark items matched. Both are sorted, and are empty for a
    clean document. An item with a null id contributes to ``hit_words`` but not to ``item_ids``.
    """
    windows = materialize(build_item_windows(benchmark, window_words))
    matches, word_counts = _find_matches_and_word_counts(docs, windows)
    matches = materialize(matches)
    matched_positions = sequence("start", col("start") + col("length") - 1)
    matched_words = (
        matches.select("key", explode(matched_positions).alias("word"))
        .groupBy("key")
        .agg(sort_array(collect_set("word")).alias("hit_words"))
    )
    matched_items = (
        lookup_join(matches, windows, "window")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return word_counts.join(
        matched_words.join(matched_items, "key"), "key", "left"
    ).select(
        "key.*",
        col("n_words").cast("long"),
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    windows = materialize(build_item_windows(benchmark, window_words))
    return exclude_by_keys(
        docs, materialize(find_window_matches(docs, windows).select("key.*").distinct())
    )


def tokenize(text: Column | str) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing only A-Z.

    Null text returns an empty array.
    """
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return array_remove(split(lowercased, SEPARATOR_PATTERN), "")


def build_item_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs using a sliding window over each item.

    A window is ``window_words`` consecutive words joined by spaces. A shorter item produces a
    single window, and an item with no words produces none.
    """
    items = benchmark.select(
        "item_id", prevent_pushdown(tokenize("text")).alias("words")
    )
    last_start = greatest(size("words") - window_words, lit(0))
    window = array_join(F.slice("words", col("start") + 1, window_words), " ")
    return (
        items.filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def find_window_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the document ``key``, ``start`` and ``length`` of each occurrence of a ``window``.

    Matches from duplicate rows are deduplicated. Null texts never match. Documents with a null id
    are still searched.
    """
    return _find_matches_and_word_counts(docs, windows)[0]


def _find_matches_and_word_counts(
    docs: DataFrame, windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the window matches and each row's ``n_words`` in a single pass over ``docs``."""
    distinct_windows = windows.select("window").distinct()
    shingles = materialize(_window_shingles(distinct_windows))
    scanned = materialize(_scan_shingles(docs, shingles))
    postings = scanned.filter("is_wanted")

    start = col("position") - col("offset")
    length = col("length")
    is_long_enough = col("n_words") >= length
    is_in_bounds = start.between(0, col("n_words") - length)
    words = F.slice("context.words", start - col("context.start") + 1, length)
    candidates = (
        lookup_join(postings, _select_rarest_shingles(shingles, postings), "shingle")
        .select("key", "n_words", "position", "context", inline("placings"))
        .filter(is_long_enough & is_in_bounds)
        .select(
            "key", start.alias("start"), length, array_join(words, " ").alias("window")
        )
        .distinct()
    )
    matches = lookup_join(
        materialize(candidates), distinct_windows, "window", "left_semi"
    )
    return matches, scanned.filter("is_first").select("key", "n_words")


def _word_ngrams(n_words: int) -> Column:
    """Return the n-gram at each word as fields ``w0``, ``w1``, ..., null-padded at the end."""
    shifted = (
        F.slice("words", k + 1, size("words")).alias(f"w{k}") for k in range(n_words)
    )
    return arrays_zip(*shifted)


def _shingle_hash(n_words: int) -> Column:
    """Hash the first ``n_words`` of the n-gram in ``run``. Nulls do not affect the hash."""
    return xxhash64(*(f"run.w{k}" for k in range(n_words)))


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Explode windows into one row per ``shingle``, with its ``offset`` and the window ``length``.

    A window shorter than ``SHINGLE_WORDS`` produces a single shingle.
    """
    return (
        windows.withColumn("words", split("window", " "))
        .select(
            "window",
            size("words").alias("length"),
            posexplode(_word_ngrams(SHINGLE_WORDS)).alias("offset", "run"),
        )
        .filter(col("offset") <= greatest(col("length") - SHINGLE_WORDS, lit(0)))
        .select(
            "window", "length", "offset", _shingle_hash(SHINGLE_WORDS).alias("shingle")
        )
    )


def _scan_shingles(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return each document ``position`` with a benchmark ``shingle``, flagged as ``is_wanted``.

    Every input row also produces one row flagged as ``is_first``, even if nothing matches.
    ``context`` holds the surrounding words that a window could span, so the documents are read once
    and never shuffled. If there are too many shingles to broadcast, a fixed-size bitmap filters out
    most positions before the join.
    """
    n_shingles, max_offset, shingle_sizes = shingles.agg(
        count_distinct("shingle"),
        coalesce(F.max("offset"), lit(0)),
        collect_set(least("length", lit(SHINGLE_WORDS))),
    ).first()
    shingle_sizes = shingle_sizes or [SHINGLE_WORDS]
    ngrams = posexplode_outer(_word_ngrams(max(shingle_sizes))).alias("position", "run")
    hashes = posexplode(array(*map(_shingle_hash, shingle_sizes))).alias(
        "size_no", "shingle"
    )
    doc_shingles = (
        keyed(repartition_if_small(docs), "text")
        .select(prevent_pushdown(struct(*KEY_COLUMNS)).alias("key"), "text")
        .select("key", prevent_pushdown(tokenize("text")).alias("words"))
        .select("key", "words", ngrams)
        .select("key", "words", "position", hashes)
        .withColumn("is_first", coalesce("position", lit(0)) + col("size_no") == 0)
    )

    start = greatest(col("position") - max_offset, lit(0))
    context_words = F.slice("words", start + 1, 2 * max_offset + max(shingle_sizes))
    context = struct(start.alias("start"), context_words.alias("words")).alias(
        "context"
    )
    output_columns = [
        "key",
        size("words").alias("n_words"),
        "position",
        "shingle",
        "is_first",
        context,
    ]
    benchmark_shingles = shingles.select(
        "shingle", lit(True).alias("is_wanted")
    ).distinct()
    if n_shingles <= MAX_BROADCAST_SHINGLES:
        flagged = doc_shingles.join(broadcast(benchmark_shingles), "shingle", "left")
        return flagged.filter(col("is_first") | col("is_wanted")).select(
            *output_columns, "is_wanted"
        )

    bitmap_index = pmod(shiftright("shingle", 6), lit(FILTER_WORDS))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), pmod("shingle", lit(64)))
    bitmap = benchmark_shingles.groupBy(bitmap_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    candidates = doc_shingles.withColumn("word", bitmap_index).join(
        broadcast(bitmap), "word", "left"
    )
    candidates = candidates.filter(
        col("is_first") | (bit_mask.bitwiseAND(col("bits")) != 0)
    )
    return lookup_join(
        materialize(candidates.select(output_columns)),
        benchmark_shingles,
        "shingle",
        "left",
    )


def _select_rarest_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's least frequent ``shingle`` in the corpus and collect its ``placings``.

    ``placings`` holds distinct (offset, window length) pairs, so it stays small regardless of how
    many windows select the same shingle.
    """
    shingle_counts = lookup_join(
        shingles, postings.groupBy("shingle").count(), "shingle", "left"
    )
    sort_key = struct(coalesce("count", lit(0)), "shingle", "offset", "length")
    return (
        shingle_counts.groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
        .groupBy("rarest.shingle")
        .agg(collect_set(struct("rarest.offset", "rarest.length")).alias("placings"))
    )
