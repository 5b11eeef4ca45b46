import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from closebell.llm.simhash import (
    close_pairs,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm.corpus import (
    to_multiset,
    make_df,
    nulls_last,
    make_edge_case_documents,
    generate_text,
)


def compute_fingerprint_brute_force(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def generate_random_walk_fingerprints(seed, count):
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.mark.parametrize(("distance", "pivots"), [(0, 32), (2, 1), (2, 32), (5, 13)])
def test_pivot_pruning_finds_all_pairs_within_distance(distance, pivots):
    fingerprints = generate_random_walk_fingerprints(distance, 400)
    index_batches = close_pairs(
        fingerprints, np.zeros(len(fingerprints), np.int64), distance, pivots
    )
    pairs = [
        sorted(pair)
        for left, right in index_batches
        for pair in zip(fingerprints[left], fingerprints[right], strict=True)
    ]
    assert to_multiset(pairs) == to_multiset(
        map(sorted, find_pairs_within_distance(fingerprints.tolist(), distance))
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_cell_partitioning_preserves_connected_components(spark, distance):
    fingerprints = [*generate_random_walk_fingerprints(9, 400).tolist(), *range(256)]
    edges = build_fingerprint_edges(
        make_df(spark, zip(fingerprints), "fingerprint long"), distance
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_near_duplicates_and_edge_cases_match_brute_force(no_broadcast):
    words = generate_text(1, 600).split()
    documents = [(50 - n, " ".join(words[2 * n :])) for n in range(12)] + [
        (60, "Two  WORDS"),
        (61, "two\twords\n"),
    ]
    documents += make_edge_case_documents()
    fingerprints = [compute_fingerprint_brute_force(text) for _, text in documents]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )
    assert max(map(len, components.values())) > 2

    def get_component_id(fingerprint):
        member_ids = (
            row[0]
            for row, other in zip(documents, fingerprints, strict=True)
            if other in components[fingerprint]
        )
        return min(member_ids, key=nulls_last)

    result = find_near_duplicates(make_df(no_broadcast, documents)).collect()
    expected = [
        (doc_id, fingerprint, get_component_id(fingerprint))
        for (doc_id, _), fingerprint in zip(documents, fingerprints, strict=True)
    ]
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ) == to_multiset(expected)
    assert to_multiset([row.doc_id] for row in result if row.kept) == to_multiset(
        [get_component_id(min(c))] for c in set(components.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_df(spark, [])).isEmpty()
