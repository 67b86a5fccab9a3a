"""Test SimHash groups against bitwise reference fingerprints and brute-force comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from storetide.llm import queries
from storetide.llm.hamming import find_close_pairs
from storetide.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import make_edge_case_rows, generate_prose, read_sample_rows
from tests.support import sort_rows, collect_sorted_rows

UINT64_MASK = (1 << 64) - 1


def compute_reference_simhash(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance: int) -> list[tuple]:
    pairs = itertools.combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if (left ^ right).bit_count() <= max_distance
    ]


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = find_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )

    def get_group_id(fp):
        ids = (
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fp] and doc_id is not None
        )
        return min(ids, default=None)

    return sort_rows((doc_id, fp, get_group_id(fp)) for doc_id, fp in doc_fingerprints)


@pytest.mark.parametrize(
    ("distance", "cell_variants"), [(0, 10**6), (3, 10**6), (4, 10**6), (4, 9000)]
)
def test_close_pairs_form_same_components_as_brute_force(
    frame, distance, cell_variants
):
    rng = random.Random(distance)

    def flip_bits(value: int, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = {
        0,
        0b1111,
        0b1111 << 60,
        0b11111 << 30,
        UINT64_MASK,
        UINT64_MASK >> 1,
    }
    for _ in range(25):
        flip_counts = [rng.randint(1, 6) for _ in range(8)]
        fingerprints.update(
            itertools.accumulate(flip_counts, flip_bits, initial=rng.getrandbits(64))
        )
    centre = rng.getrandbits(64)
    fingerprints.update(flip_bits(centre, rng.randint(0, 5)) for _ in range(200))

    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = frame(
        "fingerprint bigint", [(value,) for value in signed.tolist()]
    )
    pairs = collect_sorted_rows(
        find_close_pairs(fingerprints_df, distance, cell_variants)
    )
    edges = [(a & UINT64_MASK, b & UINT64_MASK) for a, b in pairs]
    assert len(set(edges)) == len(edges)
    assert all(0 < (a ^ b).bit_count() <= distance for a, b in edges)
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_edge_case_and_duplicate_groups_match_brute_force(documents):
    original = generate_prose(1, 400)
    near_duplicates = (
        f"{original} {generate_prose(seed, seed % 12)}" for seed in range(60)
    )
    rows = make_edge_case_rows() + list(
        enumerate([original.upper(), *[original] * 40, *near_duplicates], 200)
    )
    actual = find_near_duplicate_groups(documents(rows)).collect()
    assert sort_rows(
        (doc_id, fp & UINT64_MASK, group_id) for doc_id, fp, group_id in actual
    ) == compute_expected_groups(rows)


def test_keeps_exactly_one_row_per_group(documents):
    a, b, c, d = (generate_prose(seed, 300) for seed in range(4))
    expected = [(3, a), (7, b), (7, c), (None, d), (10, None)]
    input_df = documents(
        [*expected, (5, a), (None, a), (7, b), (8, c), (None, d), (11, "")]
    )
    result_df = drop_near_duplicates(input_df)
    assert result_df.columns == input_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(documents(expected))


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_sample_document_groups_match_brute_force(spark, medium_data):
    expected = compute_expected_groups(
        read_sample_rows(medium_data, "documents", "doc_id", "text")
    )
    actual = collect_sorted_rows(queries.simhash_groups(spark, medium_data))
    assert actual == [
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    ]
