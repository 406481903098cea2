"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tillroll.llm import simhash
from tillroll.llm.kernels import hamming


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_duplicate_components(fingerprints, radius: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= radius),
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = near_duplicate_components([value for _, value in fingerprints])
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


def make_clustered_fingerprints(n: int) -> np.ndarray:
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints[:20]) ^ flip_mask
            if len(fingerprints) % 4
            else rng.getrandbits(64)
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = np.append(make_clustered_fingerprints(300), np.uint64(0))
    rng = np.random.default_rng(radius)
    n = len(fingerprints)
    starts = rng.integers(0, 150, n)
    ends = rng.integers(100, n + 1, n)
    pair_batches = hamming.find_near_pairs(fingerprints, starts, ends, radius)
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(len(fingerprints))
        for j in range(starts[i], ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11, 10**15])
def test_at_least_one_band_matches_at_hamming_distance_four(n_fingerprints):
    masks = (
        simhash.band_masks(n_fingerprints, 4, simhash.TILE_SIZE)
        .view(np.uint64)
        .tolist()
    )
    rng = random.Random(0)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)
