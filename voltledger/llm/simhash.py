"""Near-duplicate text detection using SimHash, Hamming distance and connected components."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr

from voltledger.functions.columns import aliased_exprs
from voltledger.llm.hamming import find_hamming_pairs
from voltledger.llm.rows import assign_component_ids, match_documents, text_hash
from voltledger.operators.joins import join_lookup
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLES_PER_BATCH = 1 << 16

register_pickle_by_value(__name__)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text: the bitwise majority of its shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return arrow_udf(hash_batch, "long")(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` (the smallest id in the
    connected component) for every row, including duplicates. Null and empty texts are duplicates of
    each other. Rows with a null id are linked normally but never supply the component id.
    Fingerprints are deduplicated before the search, so exact duplicates generate no pairs. Texts
    are never truncated. Empty input gives empty output. Only ``doc_id`` and ``text`` are read.
    """
    key = fingerprint(col("text"), shingle_words).alias("key")
    fingerprints = materialize(docs.select("doc_id", text_hash(), key), "fingerprints")
    groups = materialize(
        fingerprints.groupBy("key").agg(
            *aliased_exprs(first_id="min(doc_id)", copies="count(*)")
        ),
        "classes",
    )
    components = assign_component_ids(
        groups, find_hamming_pairs(groups.select("key"), max_distance)
    )
    return join_lookup(
        fingerprints, components, ["key"], "doc_id", "left", lanes=4
    ).selectExpr(
        "doc_id",
        "text_hash",
        "key AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    If several rows share that id, one is kept. Rows with a null id are kept only if every id in
    their component is null, in which case one row per fingerprint is kept.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance)
    doc_counts = components.groupBy(*components.columns).agg(count("*").alias("copies"))
    min_text_hash = "min(text_hash) OVER (PARTITION BY doc_id, fingerprint)"
    is_canonical = expr(f"doc_id <=> component_id AND text_hash = {min_text_hash}")
    duplicates = materialize(
        doc_counts.withColumn("stays", is_canonical).filter("NOT stays OR copies > 1"),
        "near-duplicates",
    )
    unique_docs = match_documents(docs, duplicates, "left_anti")
    if (canonical_duplicates := duplicates.filter("stays")).isEmpty():
        return unique_docs
    deduplicated = match_documents(
        docs, canonical_duplicates, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
