"""Document quality filters: two fixed thresholds, then robust outlier detection per peer group."""

from __future__ import annotations

from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asin,
    col,
    greatest,
    isnull,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from tillroll.functions.numbers import row_hash
from tillroll.llm.batches import iter_utf8_bytes, limit_arrow_batch_size
from tillroll.llm.documents import KEY_COLUMNS, keyed, exclude_by_keys
from tillroll.llm.kernels.covariance import chi_square_quantile
from tillroll.llm.outliers import McdSettings, robust_distances
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import (
    ROW_ID_COL,
    stable_row_id,
    repartition_if_small,
)
from tillroll.sources.scratch import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MIN_PEERS = 20
CONFIDENCE = 0.9999

SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Minimum standard deviation for each of the ``features``. Most prose has no symbols or repeats, so
# without these floors a single occurrence would produce an infinite distance.
MIN_SCALES = (0.25, 0.06, 0.04, 0.2, 0.2)


def evaluate_quality(
    docs: DataFrame,
    min_peers: int = MIN_PEERS,
    confidence: float = CONFIDENCE,
    settings: McdSettings = McdSettings(MIN_SCALES),
) -> DataFrame:
    """Return each row's key, ``STATISTIC_COLUMNS``, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or
    more than half its words are in repeated trigrams. Such rows have a null distance and are
    excluded from the fit. The rest are grouped by ``lang`` and ``source``, treating null as a
    regular value, and are kept if their squared robust ``distance`` is within the chi-square
    quantile ``confidence``. Sources with fewer than ``min_peers`` eligible rows are too small for
    a covariance estimate and are pooled by language. A single-row group has distance 0. Duplicate
    rows are all counted.
    """
    limit_arrow_batch_size(docs.sparkSession)
    group_keys = row_hash(["lang", "source"]).alias("group"), row_hash(["lang"]).alias(
        "pool"
    )
    stats = keyed(
        repartition_if_small(docs), *group_keys, text_statistics("text").alias("found")
    )
    stats = materialize(stats.select(*KEY_COLUMNS, "group", "pool", "found.*"))
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    eligible = stats.withColumn(ROW_ID_COL, stable_row_id(stats)).filter(~failed)
    small_groups = materialize(
        eligible.groupBy("group").count().filter(col("count") < min_peers)
    )
    points = lookup_join(eligible, small_groups, "group", "left").select(
        when(isnull("count"), col("group")).otherwise(col("pool")).alias("group"),
        features().alias("vector"),
        struct(*KEY_COLUMNS, *STATISTIC_COLUMNS, ROW_ID_COL).alias("row"),
    )
    scored = robust_distances(points, settings).select("row.*", "distance")
    is_inlier = col("distance") <= chi_square_quantile(
        confidence, len(settings.min_scales)
    )
    result_cols = (
        failed.alias("base_failed"),
        "distance",
        (~failed & is_inlier).alias("kept"),
    )
    all_rows = scored.unionByName(stats.filter(failed), allowMissingColumns=True)
    return all_rows.select(*KEY_COLUMNS, *STATISTIC_COLUMNS, *result_cols)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    rejected = evaluate_quality(docs).filter(~col("kept"))
    return exclude_by_keys(docs, materialize(rejected.select(*KEY_COLUMNS).distinct()))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTIC_COLUMNS`` for the full text, with all zeros for null.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        stats = np.array(
            [_compute_statistics(data) for data in iter_utf8_bytes(texts)], np.int64
        )
        return pa.StructArray.from_arrays(
            list(stats.reshape(-1, len(STATISTIC_COLUMNS)).T), STATISTIC_COLUMNS
        )

    return arrow_udf(
        compute_batch_statistics,
        ", ".join(f"{name} long" for name in STATISTIC_COLUMNS),
    )(text)


def features() -> Column:
    """Build a feature vector from the text statistics, transformed to be approximately normal.

    The features are word count, mean word length, and the fractions of symbols, duplicate lines
    and repeated words. The text must have more than one word.
    """
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines = map(
        col, STATISTIC_COLUMNS
    )
    word_chars = greatest(word_chars, lit(1))
    ratios = (n_symbols / word_chars, n_dup_lines / n_lines, n_repeat_words / n_words)
    return array(
        log(log(n_words)),
        log(word_chars / n_words),
        *(asin(sqrt(ratio)) for ratio in ratios),
    )


def _compute_statistics(data: bytes) -> tuple[int, ...]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, UNCOUNTED_BYTES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(islice(words, k, None) for k in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, bool)))
