"""Test forest-based similarity search against an all-pairs comparison, on synthetic vectors."""

import numpy as np

from tests.llm.corpus import create_df, sort_rows, read_table_rows
from voltledger.llm import queries
from voltledger.llm.embeddings import ForestSettings, find_similar_vectors
from voltledger.llm.forest import Forest, l2_normalize

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_similar_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = np.arange(len(vectors))
    while (
        component_ids
        != (min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1))
    ).any():
        component_ids = min_ids
    n_links = adjacency.sum(axis=1) - 1
    return [
        (n, n_links[n], component_ids[n], n == component_ids[n])
        for n in range(len(vectors))
    ]


def search(spark, vectors, **settings):
    vectors_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    return sorted(
        find_similar_vectors(vectors_df, 0.9, ForestSettings(**settings)).collect()
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(2000, 48)) + 0.5)
    above_threshold = make_similar_vectors(base[:1500], 0.9001, rng)
    below_threshold = make_similar_vectors(base[1500:], 0.899, rng)
    vectors = np.vstack([base, above_threshold, below_threshold])
    actual = np.array(
        [row.n_links for row in search(spark, vectors, leaf_rows=64, sample_rows=500)]
    )
    expected = np.array(
        [n_links for _, n_links, _, _ in brute_force_duplicates(vectors)]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_leaf_quantization_does_not_change_matches(spark):
    rng = np.random.default_rng(3)
    # One dominant component leaves few quantization levels for the others, increasing the error.
    base = l2_normalize(
        rng.normal(size=(70, 96)) + 12 * np.eye(96)[rng.integers(96, size=70)]
    )
    near_threshold = [
        make_similar_vectors(base[n::2], 0.9 + delta, rng)
        for n, delta in enumerate((1e-9, -1e-9))
    ]
    vectors = np.vstack([base, *near_threshold])
    expected = brute_force_duplicates(vectors)
    assert sum(n_links for _, n_links, _, _ in expected) == 70
    assert search(spark, vectors) == expected


def test_forest_prunes_candidate_pairs_and_spills_across_splits():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(20_000, 32)))
    forest = Forest.fit(vectors[:2000], len(vectors), 0.9, 0.99, leaf_size=100, seed=0)
    leaf_ids, leaves_per_vector = forest.leaves(vectors)
    assert leaves_per_vector.min() >= len(
        forest.trees
    ) > 1 and leaves_per_vector.mean() > len(forest.trees)
    assert (np.unique(leaf_ids, return_counts=True)[1] ** 2).sum() < 0.1 * len(
        vectors
    ) ** 2


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark, as_at_scale):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.normal(size=(2, 16)))
    angles = np.arange(12)[:, None] * 0.25
    vectors = np.vstack(
        [
            rng.normal(size=(100, 16)),
            centroids[0] + rng.normal(size=(150, 16)) * 0.01,
            centroids[0] + rng.normal(size=(40, 16)) * 0.1,
            centroids[1] + rng.normal(size=(40, 16)) * 0.05,
            np.tile(centroids, (20, 1)),
            np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1],
        ]
    )
    vectors = rng.permutation(vectors)
    actual = search(
        spark, vectors, recall=1, leaf_rows=100, block_rows=50, sample_rows=200
    )
    assert actual == brute_force_duplicates(vectors)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [3.0]), (23, [3.0]), (24, [-3.0])]
    assert sort_rows(find_similar_vectors(create_df(spark, SCHEMA, rows))) == sort_rows(
        [(n, 0, n, True) for n in [*range(12), 22, 24]]
        + [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
        + [(23, 1, 23, True)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(create_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, sample_tables):
    rows = sorted(read_table_rows(sample_tables, "embeddings", "vec_id", "embedding"))
    expected = brute_force_duplicates(np.array([embedding for _, embedding in rows]))
    assert (
        sorted(queries.similar_embeddings(spark, sample_tables).collect()) == expected
    )
