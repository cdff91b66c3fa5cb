"""Exact Hamming-distance self-join of 64-bit keys, based on the general pigeonhole principle.

Implements Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The bits are split into
m parts, each with a threshold of at least -1, such that the thresholds sum to
``max_distance - m + 1``. Two keys within ``max_distance`` are then within the threshold in at least
one part. Any such allocation finds every pair, so each key uses its lowest-cost one: it skips parts
where its value is common and uses a larger search radius where its value is rare.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, posexplode

from voltledger.llm.rows import broadcast_if_small
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

BITS = 64
# Maximum segment width. Candidate counts are estimated from exact histograms of a part's segments.
SEGMENT_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 8
# Index buckets with more keys than this are salted to spread them across tasks.
KEYS_PER_SALT_BUCKET = 256

register_pickle_by_value(__name__)


def find_hamming_pairs(
    keys_df: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    keys_per_lane: int = KEYS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return all pairs ``key`` > ``other`` that differ in at most ``max_distance`` bits.

    ``keys_df`` must be materialized and contain distinct keys. A pair appears once per matching
    part. The default ``num_parts`` gives roughly one bucket per key. Both ``num_parts`` and
    ``keys_per_lane`` (the target size of a salted bucket) affect only performance.
    """
    num_keys = keys_df.count()
    num_parts = num_parts or max(
        1, min(max_distance + 1, round(BITS / math.log2(num_keys + 2)))
    )
    plan = ProbePlan.measure(
        keys_df,
        group_bits(compute_bit_correlations(keys_df), num_parts),
        num_keys,
        max_distance,
    )
    probes_df = keys_df.mapInArrow(plan.probes, "key BIGINT, part INT, bucket BIGINT")
    buckets = array(
        *(col("key").bitwiseAND(_build_bitmask(bits)) for bits in plan.parts)
    )
    index_df = keys_df.select(
        col("key").alias("other"), posexplode(buckets).alias("part", "bucket")
    )

    salt_counts_df = index_df.groupBy("part", "bucket").agg(
        ceil(F.count("*") / keys_per_lane).alias("lanes")
    )
    skewed_buckets_df = broadcast_if_small(
        materialize(salt_counts_df.filter("lanes > 1"), "crowded-buckets")
    )
    index_df = index_df.join(skewed_buckets_df, ["part", "bucket"], "left").selectExpr(
        *index_df.columns, "pmod(xxhash64(other), coalesce(lanes, 1)) AS lane"
    )
    probes_df = probes_df.join(
        skewed_buckets_df, ["part", "bucket"], "left"
    ).selectExpr(
        *probes_df.columns, "explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane"
    )
    return (
        probes_df.join(index_df, ["part", "bucket", "lane"])
        .filter(f"other < key AND bit_count(key ^ other) <= {max_distance}")
        .select("key", "other")
    )


def compute_bit_correlations(keys_df: DataFrame) -> np.ndarray:
    """Return the absolute pairwise bit correlations over all keys, with 0 for constant bits."""
    counts_df = (
        keys_df.mapInArrow(_count_bit_cooccurrences, "cell INT, keys DOUBLE")
        .groupBy("cell")
        .sum("keys")
    )
    joint = np.zeros((BITS + 1, BITS + 1))
    for cell, count in counts_df.collect():
        joint.flat[cell] = count
    joint = joint[:BITS, :BITS] / max(joint[BITS, BITS], 1)
    mean = joint.diagonal()
    std = np.sqrt(mean * (1 - mean))
    return np.abs(joint - np.outer(mean, mean)) / np.maximum(np.outer(std, std), 1e-12)


def group_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into equal-sized parts, greedily adding the bit most correlated with each part.

    Correlated bits skew a part's bucket sizes. Grouping them in one part keeps the other parts
    selective, and threshold allocation can then avoid the skewed one.
    """
    affinity = correlations - np.diag(correlations.diagonal())
    unassigned, parts = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_parts)):
        part = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(affinity[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds by part and key, using dynamic programming over the parts.

    ``costs[part, t + 1, key]`` is the cost of threshold t, for t from -1 to the maximum distance.
    Threshold t uses t + 1 units of budget, and the total must equal the maximum distance + 1.
    """
    num_parts, num_levels, num_keys = costs.shape
    min_costs = np.full((num_levels, num_keys), np.inf)
    min_costs[0] = 0
    best_units = np.empty(costs.shape, np.int64)
    for part in range(num_parts):
        options = [
            min_costs[units::-1] + costs[part, : units + 1]
            for units in range(num_levels)
        ]
        best_units[part] = [option.argmin(axis=0) for option in options]
        min_costs = np.array([option.min(axis=0) for option in options])
    thresholds = np.empty((num_parts, num_keys), np.int64)
    remaining = np.full(num_keys, num_levels - 1)
    for part in reversed(range(num_parts)):
        units = best_units[part, remaining, np.arange(num_keys)]
        thresholds[part], remaining = units - 1, remaining - units
    return thresholds


@dataclass(frozen=True)
class BitSegment:
    """A subset of a part's bits; ``shares[d, v]`` is the fraction of keys at distance d from value v."""

    part: int
    bits: list[int]
    shares: np.ndarray


@dataclass(frozen=True)
class ProbePlan:
    """Maps each key to the index buckets it must probe."""

    parts: list[list[int]]
    pieces: list[BitSegment]
    count: int
    distance: int

    @classmethod
    def measure(
        cls,
        keys_df: DataFrame,
        parts: list[list[int]],
        num_keys: int,
        max_distance: int,
    ) -> ProbePlan:
        """Build a plan from per-segment histograms, whose size is independent of the key count."""
        segment_specs = [
            (part, segment_bits.tolist())
            for part, bits in enumerate(parts)
            for segment_bits in np.array_split(
                bits, math.ceil(len(bits) / SEGMENT_BITS)
            )
        ]
        values_sql = ", ".join(
            " + ".join(
                f"getbit(key, {bit}) * {1 << position}"
                for position, bit in enumerate(bits)
            )
            for _, bits in segment_specs
        )
        values_df = keys_df.selectExpr(
            f"posexplode(array({values_sql})) AS (piece, value)"
        )
        histograms = [np.zeros(1 << len(bits)) for _, bits in segment_specs]
        for segment_id, value, count in (
            values_df.groupBy("piece", "value").count().collect()
        ):
            histograms[segment_id][value] = count / num_keys
        segments = [
            BitSegment(
                part,
                bits,
                _compute_distance_distribution(histogram, len(bits), max_distance),
            )
            for (part, bits), histogram in zip(segment_specs, histograms)
        ]
        return cls(parts, segments, num_keys, max_distance)

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Estimate candidate count plus probe cost per threshold, assuming independent segments."""
        num_levels = self.distance + 1
        distance_probs = np.zeros((len(self.parts), num_levels, len(keys)))
        distance_probs[:, 0] = 1
        for segment in self.pieces:
            values = sum(
                ((keys >> bit) & 1) << position
                for position, bit in enumerate(segment.bits)
            )
            segment_probs, part_probs = (
                segment.shares[:, values],
                distance_probs[segment.part],
            )
            distance_probs[segment.part] = [
                (part_probs[d::-1] * segment_probs[: d + 1]).sum(axis=0)
                for d in range(num_levels)
            ]
        probe_counts = np.array(
            [
                [math.comb(len(bits), d) for d in range(num_levels)]
                for bits in self.parts
            ]
        )
        cumulative_costs = np.cumsum(
            self.count * distance_probs + PROBE_COST * probe_counts[:, :, None], axis=1
        )
        return np.pad(cumulative_costs, ((0, 0), (1, 0), (0, 0)))

    def probes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            thresholds = allocate_thresholds(self.costs(keys))
            for part, bits in enumerate(self.parts):
                for num_flips in range(thresholds[part].max(initial=-1) + 1):
                    probe_keys = keys[thresholds[part] >= num_flips]
                    flip_masks = _build_flip_masks(bits, num_flips)
                    buckets = (
                        (probe_keys & _build_bitmask(bits))[:, None] ^ flip_masks
                    ).ravel()
                    yield pa.record_batch(
                        {
                            "key": probe_keys.repeat(len(flip_masks)),
                            "part": np.full(len(buckets), part, np.int32),
                            "bucket": buckets,
                        }
                    )


def _build_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _build_flip_masks(bits: Iterable[int], num_flips: int) -> np.ndarray:
    return np.array(
        [_build_bitmask(subset) for subset in itertools.combinations(bits, num_flips)],
        np.int64,
    )


def _compute_distance_distribution(
    histogram: np.ndarray, num_bits: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << num_bits)[:, None]
    return np.array(
        [
            histogram[values ^ _build_flip_masks(range(num_bits), d)].sum(axis=1)
            for d in range(max_distance + 1)
        ]
    )


def _count_bit_cooccurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the keys with each pair of bits set. An extra always-set bit gives the total key count."""
    counts = np.zeros((BITS + 1, BITS + 1))
    for batch in batches:
        bits = np.ones((len(batch), BITS + 1))
        bits[:, :BITS] = (batch["key"].to_numpy()[:, None] >> np.arange(BITS)) & 1
        counts += bits.T @ bits
    yield pa.record_batch(
        {"cell": np.arange(counts.size, dtype=np.int32), "keys": counts.ravel()}
    )
