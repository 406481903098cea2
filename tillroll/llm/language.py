"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language, and Spark sums the partial counts. Feature hashing keeps the
model size independent of the corpus size, so the log-probability matrix can be broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from tillroll.llm.batches import iter_utf8_bytes, limit_arrow_batch_size
from tillroll.llm.kernels.arrays import change_mask

UNDETERMINED = "und"
MAX_ORDER, HASH_BITS, SMOOTHING = 3, 18, 0.1
MAX_MODEL_CELLS, MAX_TASK_CELLS = 2**26, 2**23
CHARS_PER_BATCH = 2**15
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, each with a log prior and a row of hash bucket log-probabilities."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    hash_bits: int


def fit_language_model(
    train_df: DataFrame,
    max_order: int = MAX_ORDER,
    hash_bits: int = HASH_BITS,
    smoothing: float = SMOOTHING,
) -> LanguageModel:
    """Fit a model on the full ``text`` of rows with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. If no row qualifies, the model has no languages.
    """
    limit_arrow_batch_size(train_df.sparkSession)
    labeled = train_df.filter(col("lang").isNotNull()).select("lang", "text")
    labeled = labeled.filter(_has_letter())
    n_buckets = 2**hash_bits
    max_languages = MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(sorted(labeled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{hash_bits} hash bits leave room for only {max_languages} languages"
        )
    languages = pa.array(list(doc_counts), pa.string())

    def flush_counts(partial_counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while partial_counts:
            label, counts = partial_counts.popitem()
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": label * n_buckets + nonzero, "n": counts[nonzero]}
            )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in batches:
            labels = pc.index_in(batch["lang"], languages).to_numpy()
            for label in np.unique(labels).tolist():
                texts = batch["text"].filter(labels == label)
                for _, buckets in hashed_ngrams(texts, max_order, hash_bits):
                    np.add.at(partial_counts[label], buckets, 1)
                if len(partial_counts) * n_buckets > MAX_TASK_CELLS:
                    yield from flush_counts(partial_counts)
        yield from flush_counts(partial_counts)

    totals = (
        labeled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    # Ignore n-grams unseen in training, which would favor the language with the least text.
    is_seen = counts.any(axis=0)
    sums = counts.sum(axis=1, keepdims=True) + smoothing * np.float32(is_seen.sum())
    log_probabilities = np.log((counts + smoothing) / sums) * is_seen
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    )
    return LanguageModel(
        list(doc_counts), log_priors, log_probabilities, max_order, hash_bits
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior ``score``, using only the full ``text``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language. Rows are scored independently.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = pa.array(model.languages)
    log_priors = model.log_priors
    max_order = model.max_order
    hash_bits = model.hash_bits

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = np.tile(log_priors[:, None], len(texts))
        for rows, buckets in hashed_ngrams(texts, max_order, hash_bits):
            starts = np.flatnonzero(change_mask(rows))
            for totals, weights in zip(scores, broadcast_log_probs.value):
                totals[rows[starts]] += np.add.reduceat(
                    weights[buckets], starts, dtype=np.float64
                )
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        best_languages = languages.take(scores.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [best_languages, posteriors], ["lang", "score"]
        )

    prediction = arrow_udf(predict_batch, "lang string, score double")("text")
    fallback = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    scored = docs.withColumn(
        "score", when(_has_letter(), prediction).otherwise(fallback)
    )
    return scored.withColumns(
        {"lang_pred": col("score.lang"), "score": col("score.score")}
    )


def hashed_ngrams(
    texts: pa.Array, max_order: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse count matrix as bounded batches of ascending row indices and n-gram buckets.

    Texts are lowercased and normalized to a single space before, between and after words.
    """
    for chunks in _pieces(texts, overlap=max_order - 1):
        rows, strings = zip(*chunks)
        sizes = np.array([len(string) for string in strings])
        joined = "".join(strings) + " " * max_order
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        hashes = np.ones(sizes.sum(), np.uint32)
        for order in range(max_order):
            hashes = (
                hashes ^ hashes >> 15 ^ chars[order : order + len(hashes)]
            ) * HASH_MULTIPLIER
            n_valid = np.clip(sizes - order, 0, CHARS_PER_BATCH)
            run_lengths = np.column_stack([n_valid, sizes - n_valid]).ravel()
            is_valid = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
            yield np.repeat(rows, n_valid), (hashes[is_valid] >> 32 - hash_bits).astype(
                np.intp
            )


def _pieces(texts: pa.Array, overlap: int) -> Iterator[list[tuple[int, str]]]:
    """Batch short texts and chunk long ones, with an overlap to preserve boundary n-grams."""
    chunks, n_chars = [], 0
    for row, data in enumerate(iter_utf8_bytes(texts)):
        text = b" ".join([b"", *data.split(), b""]).decode(errors="replace").lower()
        for start in range(0, len(text), CHARS_PER_BATCH):
            chunks.append((row, text[start : start + CHARS_PER_BATCH + overlap]))
            n_chars += len(chunks[-1][1])
            if n_chars >= CHARS_PER_BATCH:
                yield chunks
                chunks, n_chars = [], 0
    if chunks:
        yield chunks


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
