"""Tests for SimHash fingerprints, bit-sliced comparison and connected components against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from hazecast.llm.bit_slices import find_pairs_within_radius
from hazecast.llm.components import connected_components
from hazecast.llm.simhash import (
    band_masks,
    drop_near_duplicates,
    near_duplicate_components,
    find_spanning_edges,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    split_words,
    table,
    with_clashes,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints, radius):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def make_near_duplicate_fingerprints(count):
    rng = random.Random(7)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base_fingerprint = (
            rng.choice(fingerprints) if rng.random() < 0.95 else rng.getrandbits(64)
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_pairs_match_brute_force(radius):
    fingerprints = make_near_duplicate_fingerprints(400)
    offsets = np.array([0, 1, 3, 64, 64, 130, 400])
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), offsets, radius
    )
    pairs = (
        pair
        for start, stop in pairwise(offsets)
        for pair in combinations(range(start, stop), 2)
    )
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**11, 10**14])
def test_band_masks_guarantee_recall_and_keep_buckets_small(radius, count):
    masks = band_masks(radius, count)
    differences = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)
    )
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )
    assert max(count >> mask.bit_count() for mask in masks) < 8192


@pytest.mark.parametrize(
    ("radius", "planned_for", "slice_rows"),
    [(2, 400, 16), (2, 10**11, 16), (3, 10**11, 1000), (0, 400, 1000)],
)
def test_splitting_buckets_preserves_connectivity(
    spark, radius, planned_for, slice_rows
):
    fingerprints = dict(enumerate(set(make_near_duplicate_fingerprints(400))))
    signed_rows = [
        (node, int(np.uint64(bits).astype(np.int64)))
        for node, bits in fingerprints.items()
    ]
    fingerprints_df = table(spark, signed_rows, "node long, fingerprint long")
    edges = find_spanning_edges(
        fingerprints_df, radius, band_masks(radius, planned_for), slice_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_components(
        fingerprints, radius
    )


@pytest.mark.parametrize("rows_per_slice", [50, 1000])
def test_connected_components_handles_chains_stars_and_degenerate_edges(
    spark, rows_per_slice
):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    actual = connected_components(
        table(spark, [*edges, (None, 1)], "a long, b long"), rows_per_slice
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_components_match_brute_force(spark):
    original = generate_text(9, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(original + generate_text(seed, seed % 5) for seed in range(30)),
        original.replace("t", "T"),
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    rows = near_duplicate_components(
        with_clashes(make_documents(spark, texts))
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == brute_force_components(
        fingerprints, 2
    )
    assert any(
        fingerprints[row.doc_id] != fingerprints[row.component_id] for row in rows
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (3, text_a),
        (3, text_a),
        (4, text_a),
        (4, text_b),
        (None, text_a),
        (None, text_a),
        (7, None),
        (8, " "),
    ]
    docs_df = with_clashes(table(spark, rows, "doc_id long, text string"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        get_physical_plan(deduplicated_df).count("Exchange hashpartitioning(has_id")
        <= 2
    )
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        (3, text_a),
        (4, text_b),
        (7, None),
        (None, text_a),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
