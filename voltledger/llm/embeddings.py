"""Cluster near-duplicate vectors by comparing them within the leaves of a random-projection forest.

Each vector belongs to many leaves, so it is quantized to int8 before the shuffle. The quantization
error is bounded, so only candidate matches are shuffled at full precision for verification.

Pairs are never shuffled. Each leaf emits a link count per vector and one edge to its connected
component, and a pair that shares several leaves is counted only in the first. Skew is handled
without approximation, in three ways:

- Identical vectors are deduplicated and indexed once, with a count.
- Vectors within half the threshold angle of a hub (the centroid of a dense cluster) are all linked
  by the triangle inequality, and are not compared with each other.
- A leaf that is still too large is split into blocks, and each block pair is processed as a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
)

from voltledger.functions.columns import aliased_exprs
from voltledger.llm.batches import lengths_to_offsets, pack_runs, unpack_runs
from voltledger.llm.forest import Forest, l2_normalize
from voltledger.llm.rows import bounded_sample, broadcast_if_small, assign_component_ids
from voltledger.operators.components import find_local_roots
from voltledger.operators.joins import join_lookup
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

MIN_COSINE = 0.9

_NO_HUB = 0
_MIN_HUB_SAMPLE = 8
_TILE_ROWS = 128
_BLOCK_PAIR_KEY = ("dimension", "leaf", "low", "high")
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the random-projection forest index.

    Splits and hubs are fitted on at most ``sample_rows`` vectors; every vector is indexed.
    ``recall`` is the target for pairs exactly at the cosine threshold; more similar pairs have
    higher recall. Larger leaves need fewer trees, and so less shuffling; leaf size grows with the
    square root of the row count, up to ``leaf_rows``. Each group processed by a task has at most
    about twice ``block_rows`` vectors.
    """

    recall: float = 0.99
    leaf_rows: int = 4096
    block_rows: int = 8192
    sample_rows: int = 4096
    seed: int = 0


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` with cosine similarity of at least ``min_cosine``.

    Similarity is computed in double precision. For every row, returns ``vec_id``, ``n_links``
    (number of other rows linked directly), ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that is its own id).

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows count as copies of
    each other. A row with a null id is linked normally but never supplies a component id.
    Empty input produces empty output, and extra columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    digest = "concat_ws('-', hex(xxhash64(embedding)), hex(xxhash64(size(embedding), embedding)))"
    hashed = vectors.selectExpr(
        "vec_id", "embedding", f"if({_IS_VALID_EMBEDDING}, {digest}, NULL) AS digest"
    )
    unique_vectors = materialize(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *aliased_exprs(
                first_id="min(vec_id)", copies="count(*)", embedding="first(embedding)"
            )
        )
        .withColumn("key", monotonically_increasing_id()),
        "vector-classes",
    )
    indexed = materialize(
        _build_index(unique_vectors, min_cosine, settings), "vector-leaves"
    )
    candidates = materialize(
        _candidates(_assign_block_pairs(indexed, settings.block_rows), min_cosine),
        "vector-candidates",
    )
    edges = materialize(
        _verify_candidate_links(candidates, unique_vectors, min_cosine).union(
            _count_intra_hub_links(indexed)
        ),
        "vector-links",
    )
    duplicate_links = unique_vectors.filter("copies > 1").selectExpr(
        "key", "copies - 1 AS links"
    )
    link_counts = edges.select("key", "links").union(duplicate_links)
    linked = link_counts.groupBy("key").agg(F.sum("links").alias("n_links"))
    linked = linked.join(
        assign_component_ids(unique_vectors, edges.select("key", "towards")), "key"
    )
    linked = linked.join(unique_vectors.select("key", "digest"), "key").drop("key")
    component_expr = "coalesce(component_id, vec_id)"
    return join_lookup(
        hashed.drop("embedding"), linked, ["digest"], "vec_id", "left", lanes=4
    ).select(
        "vec_id",
        *aliased_exprs(
            n_links="coalesce(n_links, 0)",
            component_id=component_expr,
            kept=f"vec_id <=> {component_expr}",
        ),
    )


def _build_index(
    unique_vectors: DataFrame, min_cosine: float, settings: ForestSettings
) -> DataFrame:
    """Compute each vector's quantized ``code``, ``hub`` and ``leaves``.

    A separate forest is fitted for each ``dimension``.
    """
    counts = dict(unique_vectors.groupBy(size("embedding")).count().collect())
    sampled = bounded_sample(
        unique_vectors, settings.sample_rows, "digest", sum(counts.values())
    )
    sampled = sampled.select("embedding").toArrow()["embedding"].combine_chunks()
    # Use slightly less than half the angle so rounding cannot link a pair below the threshold.
    hub_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    models = {}
    for dimension, count in counts.items():
        sample = _to_normalized_matrix(
            sampled.filter(pc.equal(sampled.value_lengths(), dimension)), dimension
        )
        hubs = _find_hubs(sample, hub_cosine)
        is_unassigned = _assign_hubs(sample, hubs, hub_cosine) == _NO_HUB
        forest = Forest.fit(
            np.vstack([sample[is_unassigned], hubs]),
            count,
            min_cosine,
            settings.recall,
            min(settings.leaf_rows, 12 * math.isqrt(count)),
            settings.seed,
        )
        models[dimension] = forest, hubs

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(lengths):
                rows = batch.filter(lengths == dimension)
                forest, hubs = models[dimension]
                matrix = _to_normalized_matrix(rows["embedding"], dimension)
                leaves, leaf_counts = forest.leaves(matrix)
                yield (
                    rows.drop_columns("embedding")
                    .append_column("code", _quantize_vectors(matrix))
                    .append_column(
                        "dimension", pa.array(np.full(len(rows), int(dimension)))
                    )
                    .append_column(
                        "hub", pa.array(_assign_hubs(matrix, hubs, hub_cosine))
                    )
                    .append_column(
                        "leaves",
                        pa.ListArray.from_arrays(
                            lengths_to_offsets(leaf_counts), leaves
                        ),
                    )
                )

    return unique_vectors.select("key", "copies", "embedding").mapInArrow(
        index_batches,
        "key LONG, copies LONG, code BINARY, dimension LONG, hub LONG, leaves ARRAY<LONG>",
    )


def _count_intra_hub_links(indexed: DataFrame) -> DataFrame:
    members = indexed.filter(f"hub != {_NO_HUB}").select(
        "dimension", "hub", "key", "copies"
    )
    hubs = members.groupBy("dimension", "hub").agg(
        *aliased_exprs(rows="sum(copies)", towards="min(key)")
    )
    # Safe to broadcast: there are fewer hubs than sampled vectors.
    return members.join(broadcast(hubs), ["dimension", "hub"]).selectExpr(
        "key", "rows - copies AS links", "towards"
    )


def _assign_block_pairs(indexed: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) in which it is compared.

    A block is a (hub, lane) within a leaf, where the lane is a hash bucket. A leaf that is not
    oversized is the single block (0, 0). ``earlier`` lists the vector's preceding leaves.
    """
    leaf_key = ["dimension", "leaf"]
    members = (
        indexed.select("*", posexplode("leaves").alias("place", "leaf"))
        .withColumn("earlier", expr("slice(leaves, 1, place)"))
        .drop("leaves", "place")
    )
    buckets_per_hub = (
        f"map_from_entries(collect_list(struct(hub, ceil(count / {block_rows}))))"
    )
    oversized_leaves = materialize(
        members.groupBy(*leaf_key, "hub")
        .count()
        .groupBy(*leaf_key)
        .agg(*aliased_exprs(rows="sum(count)", lanes=buckets_per_hub))
        .filter(f"rows > {block_rows}"),
        "crowded-leaves",
    )
    default_block = f"named_struct('hub', {_NO_HUB}L, 'lane', 0L)"
    assigned_block = "named_struct('hub', hub, 'lane', pmod(xxhash64(key), lanes[hub]))"
    partner_blocks = f"""flatten(transform(
        filter(map_keys(lanes), other -> other != hub OR hub = {_NO_HUB}),
        other -> transform(
            sequence(0L, lanes[other] - 1), lane -> named_struct('hub', other, 'lane', lane))))"""
    replicated = members.join(
        broadcast_if_small(oversized_leaves), leaf_key, "left"
    ).selectExpr(
        *members.columns,
        f"if(lanes IS NULL, {default_block}, {assigned_block}) AS own",
        f"explode(coalesce({partner_blocks}, array({default_block}))) AS partner",
    )
    return replicated.selectExpr(
        *members.columns,
        "least(own, partner) AS low",
        "greatest(own, partner) AS high",
        "own <= partner AS is_low",
        "own >= partner AS is_high",
    )


def _candidates(block_pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Keep rows whose quantized vector may match another in the same block pair."""
    return block_pairs.groupBy(*_BLOCK_PAIR_KEY).applyInArrow(
        lambda group: _filter_candidates(group, min_cosine),
        block_pairs.drop("code").schema,
    )


def _verify_candidate_links(
    candidates: DataFrame, unique_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Verify candidates against their full-precision embeddings.

    Returns ``key``, ``links`` (link count within one block pair) and ``towards`` (a key in the same
    connected component).
    """
    candidate_keys = broadcast_if_small(candidates.select("key"))
    embeddings = unique_vectors.select("key", "embedding").join(
        candidate_keys, "key", "left_semi"
    )
    return (
        candidates.join(embeddings, "key")
        .groupBy(*_BLOCK_PAIR_KEY)
        .applyInArrow(
            lambda group: _verify_block_pair(group, min_cosine),
            "key LONG, links LONG, towards LONG",
        )
    )


def _quantize_vectors(vectors: np.ndarray) -> pa.Array:
    """Quantize each vector to int8, scaled so that its maximum absolute value is 127."""
    codes = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )
    return pack_runs(codes.ravel(), np.full(len(codes), codes.shape[1]))


def _filter_candidates(group: pa.Table, min_cosine: float) -> pa.Table:
    dimension = group["dimension"][0].as_py()
    codes = unpack_runs(group["code"].combine_chunks(), "i1")[0].reshape(-1, dimension)
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    # Quantization changes each element by at most 0.5, which bounds the angular error.
    max_angle_error = math.asin(min(math.sqrt(dimension) / 2 / norms.min(), 1))
    max_angle = min(math.acos(min_cosine) + 2 * max_angle_error, math.pi)
    threshold = math.cos(max_angle) - (dimension + 4) * np.finfo(np.float32).eps
    is_candidate = np.zeros(len(group), bool)
    for left, right in _iter_similar_pairs(
        group, (codes / norms).astype(np.float32), threshold
    ):
        is_candidate[left] = is_candidate[right] = True
    return group.drop_columns("code").filter(is_candidate)


def _verify_block_pair(group: pa.Table, min_cosine: float) -> pa.Table:
    vectors = _to_normalized_matrix(
        group["embedding"].combine_chunks(), group["dimension"][0].as_py()
    )
    copies = group["copies"].to_numpy()
    link_counts = np.zeros(len(group), np.int64)
    roots = np.arange(len(group))
    for left, right in _iter_similar_pairs(group, vectors, min_cosine):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = find_local_roots(len(group), roots[left], roots[right])[roots]
    edges = pa.table(
        {"key": group["key"], "links": link_counts, "towards": group["key"].take(roots)}
    )
    return edges.filter(link_counts > 0)


def _iter_similar_pairs(
    group: pa.Table, vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """Yield row indices of similar pairs per tile, skipping pairs sharing a hub or earlier leaf."""
    hubs = group["hub"].to_numpy()
    earlier_leaves = group["earlier"].combine_chunks()
    low, high = (
        np.flatnonzero(group[side].to_numpy()) for side in ("is_low", "is_high")
    )
    is_same_block = np.array_equal(low, high)
    high_matrix = vectors[high].T
    for start in range(0, len(low), _TILE_ROWS):
        tile = low[start : start + _TILE_ROWS]
        col_offset = start if is_same_block else 0
        is_similar = vectors[tile] @ high_matrix[:, col_offset:] >= min_cosine
        left, right = np.nonzero(
            np.triu(is_similar, 1) if is_same_block else is_similar
        )
        left, right = tile[left], high[right + col_offset]
        is_new = (hubs[left] != hubs[right]) | (hubs[left] == _NO_HUB)
        if is_new.any():
            yield _filter_unseen_pairs(earlier_leaves, left[is_new], right[is_new])


def _filter_unseen_pairs(
    earlier_leaves: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> tuple:
    """Keep the row pairs that have no ``earlier_leaves`` in common."""
    rows = [np.flatnonzero(np.bincount(side)) for side in (left, right)]
    common_leaves = np.intersect1d(
        *(earlier_leaves.take(indices).flatten().to_numpy() for indices in rows)
    )

    def build_membership_matrix(indices: np.ndarray) -> np.ndarray:
        leaf_lists = earlier_leaves.take(indices)
        leaves = leaf_lists.flatten().to_numpy()
        parent_indices = leaf_lists.value_parent_indices().to_numpy()
        is_common = np.isin(leaves, common_leaves)
        matrix = np.zeros((len(indices), len(common_leaves)), np.float32)
        matrix[
            parent_indices[is_common], np.searchsorted(common_leaves, leaves[is_common])
        ] = 1
        return matrix

    shared_counts = (
        build_membership_matrix(rows[0]) @ build_membership_matrix(rows[1]).T
    )
    is_unseen = (
        shared_counts[np.searchsorted(rows[0], left), np.searchsorted(rows[1], right)]
        == 0
    )
    return left[is_unseen], right[is_unseen]


def _find_hubs(sample: np.ndarray, hub_cosine: float) -> np.ndarray:
    """Return the normalized centroids of the sample's dense clusters, largest first."""
    blocks = np.array_split(sample, len(sample) // 512 + 1)
    is_neighbor = np.vstack([block @ sample.T >= hub_cosine for block in blocks])
    hubs = []
    is_unassigned = np.ones(len(sample), bool)
    for row in np.argsort(-is_neighbor.sum(axis=1), kind="stable"):
        if (cluster_mask := is_neighbor[row] & is_unassigned).sum() >= _MIN_HUB_SAMPLE:
            hubs.append(sample[cluster_mask].mean(axis=0))
            is_unassigned &= ~cluster_mask
    return l2_normalize(np.reshape(hubs, (-1, sample.shape[1])))


def _assign_hubs(
    vectors: np.ndarray, hubs: np.ndarray, hub_cosine: float
) -> np.ndarray:
    """Return the 1-based index of each vector's first matching hub, or ``_NO_HUB`` if none."""
    return np.pad(vectors @ hubs.T >= hub_cosine, ((0, 0), (1, 0))).argmax(axis=1)


def _to_normalized_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    return l2_normalize(
        embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    )
