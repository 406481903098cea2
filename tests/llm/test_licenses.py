"""Test license detection. All documents and notices are synthetic."""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest
from tillroll.llm.license_texts import TEMPLATES, Template
from tillroll.llm.licenses import (
    MIN_DICE,
    TemplateIndex,
    normalized_words,
    scan_licenses,
)

INDEX = TemplateIndex(TEMPLATES, MIN_DICE)
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def find_license_ids(text: str) -> list[str]:
    return [match.license_id for match in INDEX.matches(text)]


def count_shared_and_total_bigrams(text_a: str, text_b: str) -> tuple[int, int]:
    a, b = (Counter(pairwise(normalized_words(text))) for text in (text_a, text_b))
    return (a & b).total(), a.total() + b.total()


def dice(text_a: str, text_b: str) -> float:
    n_shared, n_total = count_shared_and_total_bigrams(text_a, text_b)
    return 2 * n_shared / n_total


def brute_force_matches(
    lines: list[str], templates: list[Template], min_dice: float
) -> list[tuple]:
    """Score all line ranges against all templates, then greedily pick non-overlapping matches."""
    candidates = []
    for first, stop in combinations(range(len(lines) + 1), 2):
        for license_id, text in templates:
            n_shared, n_total = count_shared_and_total_bigrams(
                " ".join(lines[first:stop]), text
            )
            candidates.append(
                (
                    n_total - 3 * n_shared,
                    license_id,
                    first,
                    stop,
                    2 * n_shared / n_total,
                )
            )
    matches, matched_lines = [], set()
    for _, license_id, first, stop, score in sorted(candidates):
        if score >= min_dice and matched_lines.isdisjoint(range(first, stop)):
            matched_lines.update(range(first, stop))
            start, end = (
                sum(len(line) + 1 for line in lines[:n]) for n in (first, stop)
            )
            matches.append((license_id, score, start, end - 1))
    return sorted(matches, key=lambda match: match[2])


@pytest.mark.parametrize(
    "template", TEMPLATES[:12], ids=lambda template: template.license_id
)
def test_line_wrapping_does_not_affect_score(template):
    for width in range(1, 101):
        text = textwrap.fill(template.text, width, break_long_words=False)
        assert INDEX.matches(text) == [(template.license_id, 1.0, 0, len(text))]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("n_words", [3, 99])
def test_size_pruning_matches_brute_force(min_dice, n_words):
    rng, n_matches = random.Random(0), 0
    for _ in range(300):
        words = [f"w{rng.randrange(n_words)}" for _ in range(24)]
        boundaries = [0, *sorted(rng.sample(range(1, 24), 9)), 24]
        lines = [" ".join(words[start:end]) for start, end in pairwise(boundaries)]
        spans = (sorted(rng.sample(range(0, 25, 2), 2)) for _ in range(4))
        templates = [
            Template(str(n), " ".join(words[a:b])) for n, (a, b) in enumerate(spans)
        ]
        matches = TemplateIndex(templates, min_dice).matches("\n".join(lines))
        assert matches == brute_force_matches(lines, templates, min_dice)
        n_matches += len(matches)
    assert n_matches > 50
