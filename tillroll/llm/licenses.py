"""Detect license texts and notices in documents using the Dice coefficient of word bigrams.

A notice is usually a small part of its document, so every contiguous range of sentences or lines
is a candidate, up to the whole text. Dice is ``2 |A & B| / (|A| + |B|)`` over bigram multisets. To
reach a threshold ``t``, a passage must have between ``t / (2 - t)`` and ``(2 - t) / t`` times a
template's bigram count, and the overlap must be at least the lower bound. These bounds prune most
templates at the document level and cap the passage length to search.
"""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, regexp_replace, substring_index

from tillroll.llm.batches import iter_utf8_bytes, limit_arrow_batch_size
from tillroll.llm.license_texts import TEMPLATES, Template

MIN_DICE = 0.8
MAX_TEMPLATE_CHARS = 2**23
FLOAT_TOLERANCE = 1e-9

WORD_PATTERN = re.compile(r"[^\W_]+")
SENTENCE_PATTERN = re.compile(r"\S(?:[^\n.!?]++|[.!?](?!\s))*+[.!?]?")
SPELLING_REPLACEMENTS = {"licenc": "licens", "https:": "http:"}
MATCHES_TYPE = "array<struct<license_id: string, dice: double, start: long, end: long>>"
MATCH_ARROW_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

Bigram = tuple[str, str]


class Match(NamedTuple):
    """A passage that matches a template, with its offsets in code points."""

    license_id: str
    dice: float
    start: int
    end: int


class _Passage(NamedTuple):
    """A candidate match over sentences ``[first, stop)``. The best candidate sorts first."""

    shortfall: int
    template: int
    first: int
    stop: int
    dice: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add or replace ``licenses``, the matches in each ``text`` ordered by position.

    Each match has ``license_id``, ``dice`` and the code point offsets ``[start, end)``. Null or
    empty texts have no matches, and a repeated license matches once per occurrence. Rows are
    processed independently, and all other columns are preserved.
    """
    _validate_template_size(sum(len(template.text) for template in templates))
    limit_arrow_batch_size(docs.sparkSession)
    index = TemplateIndex(templates, min_dice)

    def match_licenses(texts: pa.Array) -> pa.Array:
        matches = [
            index.matches(data.decode(errors="replace"))
            for data in iter_utf8_bytes(texts)
        ]
        return pa.array(matches, pa.list_(MATCH_ARROW_TYPE))

    return docs.withColumn("licenses", arrow_udf(match_licenses, MATCHES_TYPE)("text"))


def read_templates(spark: SparkSession, folder: str) -> list[Template]:
    """Read one template per file in ``folder``, using the file name without ``.txt`` as its id."""
    files = spark.read.load(folder, "binaryFile")
    _validate_template_size(files.agg(F.sum("length")).first()[0] or 0)
    name = regexp_replace(substring_index("path", "/", -1), r"\.txt$", "")
    rows = files.select(name, "content").collect()
    return sorted(
        Template(license_id, data.decode(errors="replace")) for license_id, data in rows
    )


def normalized_words(text: str) -> list[str]:
    """Tokenize text, normalizing Unicode (NFKC), case and spelling and dropping punctuation."""
    text = unicodedata.normalize("NFKC", text).casefold()
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, canonical)
    return WORD_PATTERN.findall(text)


class TemplateIndex:
    """Word bigram counts per template, with an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[Template], min_dice: float) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError("The least Dice coefficient must be above 0 and at most 1")
        templates = sorted(templates)
        self._min_dice = min_dice * (1 - FLOAT_TOLERANCE)
        self._ids = [template.license_id for template in templates]
        self._bigrams = [
            Counter(pairwise(normalized_words(text))) for _, text in templates
        ]
        self._fewest = [
            _size_bounds(counts.total(), self._min_dice)[0] for counts in self._bigrams
        ]
        self._holders = defaultdict(list)
        for idx, bigrams in enumerate(self._bigrams):
            for bigram in bigrams.elements():
                self._holders[bigram].append(idx)
        self._known = frozenset(self._holders)

    def matches(self, text: str) -> list[Match]:
        """Return the non-overlapping matches in ``text``, ordered by position.

        Overlapping candidates are ranked by shared bigrams minus unmatched bigrams on either side,
        so a full license outranks the notice it begins with. Ties are broken by license id, then
        by earliest start, then by shortest passage.
        """
        shared = self._known.intersection(pairwise(normalized_words(text)))
        overlaps = Counter(
            chain.from_iterable(self._holders[bigram] for bigram in shared)
        )
        candidates = [
            idx for idx, overlap in overlaps.items() if overlap >= self._fewest[idx]
        ]
        if not candidates:
            return []

        spans, boundaries, words = _split_sentences(text)
        positions = defaultdict(list)
        for position, bigram in enumerate(pairwise(words)):
            if bigram in shared:
                positions[bigram].append(position)
        matchers = {
            idx: _TemplateMatcher(
                idx, self._bigrams[idx], positions, boundaries, self._min_dice
            )
            for idx in candidates
        }
        return [
            Match(self._ids[idx], dice, spans[first][0], spans[stop - 1][1])
            for _, idx, first, stop, dice in _select_non_overlapping(
                matchers, len(spans)
            )
        ]


class _TemplateMatcher:
    """Scores the passages of one text against one template. Positions are word offsets.

    If a bigram occurs ``n`` times in the template, only its first ``n`` occurrences in a passage
    count as shared, i.e. those whose ``n``-th previous occurrence is outside the passage.
    """

    def __init__(
        self,
        template_idx: int,
        bigrams: Counter[Bigram],
        positions: Mapping[Bigram, list[int]],
        boundaries: np.ndarray,
        min_dice: float,
    ) -> None:
        self._number = template_idx
        self._size = bigrams.total()
        self._borders = boundaries
        self._min_dice = min_dice
        self._fewest, self._most = _size_bounds(self._size, min_dice)
        occurrences = (
            zip(positions[bigram], [-1] * bigrams[bigram] + positions[bigram])
            for bigram in bigrams.keys() & positions.keys()
        )
        self._at, self._earlier = np.array(
            sorted(chain.from_iterable(occurrences))
        ).T.copy()

    def openings(self) -> list[int]:
        """Return candidate start sentences: those with a template bigram and enough in range."""
        starts = np.unique(self._borders.searchsorted(self._at, "right") - 1)
        low, high = (
            self._at.searchsorted(self._borders[starts] + n) for n in (0, self._most)
        )
        return starts[high - low >= self._fewest].tolist()

    def best_from(self, first: int, limit: int) -> _Passage | None:
        """Return the best match from sentence ``first`` that ends before ``limit``, if any."""
        start = self._borders[first]
        low, high = self._at.searchsorted([start, start + self._most])
        shared = self._at[low:high][self._earlier[low:high] < start]
        stop_bound = min(
            limit + 1, self._borders.searchsorted(start + self._most + 1, "right")
        )
        sizes = self._borders[first + 1 : stop_bound] - start - 1
        n_shared = shared.searchsorted(start + sizes)
        n_total = sizes + self._size
        dice = 2 * n_shared / n_total
        shortfalls = n_total - 3 * n_shared
        if not len(candidates := np.flatnonzero(dice >= self._min_dice)):
            return None
        best = int(candidates[shortfalls[candidates].argmin()])
        stop = first + 1 + best
        return _Passage(
            int(shortfalls[best]), self._number, first, stop, float(dice[best])
        )


def _select_non_overlapping(
    matchers: Mapping[int, _TemplateMatcher], n_sentences: int
) -> list[_Passage]:
    """Greedily select the best passages, retrying with a shorter range on overlap."""
    heap = sorted(
        passage
        for matcher in matchers.values()
        for first in matcher.openings()
        if (passage := matcher.best_from(first, n_sentences))
    )
    selected, covered = [], bytearray(n_sentences)
    while heap:
        passage = heapq.heappop(heap)
        _, idx, first, stop, _ = passage
        if (overlap_start := covered.find(1, first, stop)) < 0:
            covered[first:stop] = b"\x01" * (stop - first)
            selected.append(passage)
        elif overlap_start > first and (
            shorter := matchers[idx].best_from(first, overlap_start)
        ):
            heapq.heappush(heap, shorter)
    return sorted(selected, key=lambda passage: passage.first)


def _size_bounds(n_bigrams: int, min_dice: float) -> tuple[int, int]:
    """Return the minimum and maximum bigram counts at which a passage can reach ``min_dice``."""
    ratio = min_dice / (2 - min_dice)
    return math.ceil(n_bigrams * ratio), math.floor(n_bigrams / ratio)


def _split_sentences(text: str) -> tuple[list[tuple[int, int]], np.ndarray, list[str]]:
    """Return the spans, word offsets and tokens of the sentences and lines that contain words."""
    spans, boundaries, words = [], [0], []
    for match in SENTENCE_PATTERN.finditer(text):
        sentence = match[0].rstrip()
        words += normalized_words(sentence)
        if len(words) > boundaries[-1]:
            spans.append((match.start(), match.start() + len(sentence)))
            boundaries.append(len(words))
    return spans, np.array(boundaries), words


def _validate_template_size(n_chars: int) -> None:
    if n_chars > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
