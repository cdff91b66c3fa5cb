"""Test SimHash fingerprints, pigeonhole search and connected components against brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    split_on_whitespace,
    documents,
    create_df,
    sort_rows,
    generate_text,
    read_table_rows,
)
from voltledger.llm import hamming, queries, simhash


def fingerprint(text):
    words = split_on_whitespace(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def components(docs):
    fingerprints = [fingerprint(text) for _, text in docs]
    for (doc_id, _), doc_fingerprint in zip(docs, fingerprints):
        visited, frontier = set(), {doc_fingerprint}
        while frontier:
            visited |= frontier
            frontier = {
                p
                for p in fingerprints
                if any((p ^ q).bit_count() <= 2 for q in frontier)
            } - visited
        member_ids = [
            i for (i, _), p in zip(docs, fingerprints) if p in visited and i is not None
        ]
        yield doc_id, f"{doc_fingerprint:016x}", min(member_ids, default=None)


def generate_skewed_keys():
    """Generate clusters of keys close in Hamming distance, mostly sharing their lower 30 bits."""
    rng = random.Random(5)
    centres = [rng.getrandbits(34) << 30 for _ in range(60)] + [rng.getrandbits(64)]
    keys = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in centres
        for _ in range(12)
    }
    return np.array(sorted(keys), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "distance, parts", [(2, None), (2, 2), (3, 3), (1, 4), (0, None)]
)
def test_hamming_pairs_match_brute_force(spark, distance, parts):
    keys = generate_skewed_keys()
    keys_df = create_df(spark, "key BIGINT", zip(keys)).select("key")
    actual = hamming.find_hamming_pairs(
        keys_df, distance, parts, keys_per_lane=4
    ).collect()
    assert set(actual) == {
        (high, low)
        for low, high in itertools.combinations(sorted(keys), 2)
        if ((low ^ high) % 2**64).bit_count() <= distance
    }


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for key, actual in enumerate(hamming.allocate_thresholds(costs).T):
        expected = min(
            valid_allocations, key=lambda t: costs[[0, 1, 2], np.add(t, 1), key].sum()
        )
        assert tuple(actual) == expected


def test_skips_skewed_bit_group(spark):
    keys = np.random.default_rng(1).integers(1 << 42, size=3000) << 21
    bit_groups = [list(range(21)), list(range(21, 42)), list(range(42, 64))]
    plan = hamming.ProbePlan.measure(
        create_df(spark, "key BIGINT", zip(keys)), bit_groups, len(keys), 2
    )
    thresholds = hamming.allocate_thresholds(plan.costs(keys))
    assert set(thresholds[0]) == {-1} and set(thresholds.sum(axis=0)) == {0}


def test_groups_correlated_bits_together(spark):
    rng = np.random.default_rng(2)
    correlated_bits = [3, 17, 40, 58]
    mask = sum(1 << bit for bit in correlated_bits)
    keys = rng.integers(1 << 63, size=4000) & ~mask | rng.integers(2, size=4000) * mask
    bit_groups = hamming.group_bits(
        hamming.compute_bit_correlations(create_df(spark, "key BIGINT", zip(keys))), 3
    )
    assert sorted(itertools.chain(*bit_groups)) == list(range(64))
    assert any(set(correlated_bits) <= set(group) for group in bit_groups)


LONG_TEXT = generate_text(1, 70_000)
EDGE_CASE_DOCS = [
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "One",
            "oNE",
            "É b",
            "é b",
            "a\u00a0b c\x0bd e",
            "x y z x y z",
        ]
    ),
    (20, LONG_TEXT),
    (15, LONG_TEXT + " end"),
    (15, LONG_TEXT + " end"),
    (15, LONG_TEXT + " END"),
    (15, "another text of the same id"),
    (None, "one"),
    (None, "only here"),
    (None, "only here"),
]


def test_assigns_components_to_edge_case_rows(spark, as_at_scale):
    actual = simhash.find_near_duplicates(documents(spark, EDGE_CASE_DOCS)).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(components(EDGE_CASE_DOCS))


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        zip([0, 3, 5, 6, 7, 8, 15, 15, None])
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_tables):
    actual = sort_rows(queries.simhash_components(spark, small_tables))
    assert actual == sort_rows(
        components(read_table_rows(small_tables, "documents", "doc_id", "text"))
    )
    assert any(doc_id != component_id for doc_id, _, component_id in actual)
