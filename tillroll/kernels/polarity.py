"""Vectorized, lexicon-based sentiment scoring for batches of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word scores are fixed-point: weight (hundredths) * intensity (hundredths) * negation (tenths).
NO_INTENSITY, NOT_NEGATED, NEGATED = 100, 10, -5
POLARITY_SCALE = 100 * NO_INTENSITY * NOT_NEGATED

ASCII_PUNCTUATION_PATTERN = r"[\x00-\x08\x0E-\x1B!-/:-@\[-^`{-\x7F]"


def split_words(lowercased: pa.Array) -> pa.ListArray:
    """Split lowercased texts like ``tokenize``, possibly leaving an empty token at either end.

    Only ASCII punctuation and whitespace are handled. Non-ASCII characters must already be letters
    or digits, because Arrow and Java use different Unicode versions.
    """
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(lowercased, ASCII_PUNCTUATION_PATTERN, "")
    )


def sum_polar_words(
    lowercased: pa.Array, lexicon: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and total score of the polar words in each lowercased text."""
    tokens = split_words(lowercased)
    word_ids = pc.index_in(tokens.flatten(), lexicon["word"]).fill_null(-1).to_numpy()
    doc_ids = pc.list_parent_indices(tokens).to_numpy()
    # Append a sentinel for word ID -1: an out-of-vocabulary word or a position outside the text.
    weights = np.append(lexicon["hundredths"].fill_null(0).to_numpy(), 0)

    def is_kind(kind: str, ids: np.ndarray) -> np.ndarray:
        return np.append(pc.equal(lexicon["kind"], kind).to_numpy(), False)[ids]

    polar_idx = np.flatnonzero(is_kind("polar", word_ids))

    def get_previous_ids(lag: int) -> np.ndarray:
        idx = np.maximum(polar_idx - lag, 0)
        return np.where(
            (polar_idx >= lag) & (doc_ids[idx] == doc_ids[polar_idx]), word_ids[idx], -1
        )

    previous_ids = get_previous_ids(1)
    is_intensified = is_kind("intensifier", previous_ids)
    is_negated = is_kind(
        "negator", np.where(is_intensified, get_previous_ids(2), previous_ids)
    )
    scores = (
        weights[word_ids[polar_idx]]
        * np.where(is_intensified, weights[previous_ids], NO_INTENSITY)
        * np.where(is_negated, NEGATED, NOT_NEGATED)
    )
    totals = np.zeros(len(lowercased), dtype=np.int64)
    np.add.at(totals, doc_ids[polar_idx], scores.clip(-POLARITY_SCALE, POLARITY_SCALE))
    return (
        np.bincount(doc_ids[polar_idx], minlength=len(lowercased)).astype(np.int32),
        totals,
    )
