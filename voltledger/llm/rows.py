"""Sampling, grouping and filtering helpers for rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from voltledger.operators.components import connected_components
from voltledger.operators.joins import join_lookup
from voltledger.sources.scratch import materialize

# Broadcast threshold in rows, about 50 MB for a table with a few narrow columns.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the threshold."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def bounded_sample(
    rows: DataFrame, limit: int, key: str, row_count: int | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows with distinct ``key`` by key hash, independent of partitioning.

    Rows are prefiltered during the scan, since a top-k takes ``limit`` rows from every task.
    Pass ``row_count`` to skip counting the rows; an estimate is sufficient.
    """
    row_count = rows.count() if row_count is None else row_count
    sample_hash = xxhash64(key, lit("sample"))
    candidates = rows.filter(pmod(sample_hash, lit(max(row_count, 1))) < 2 * limit)
    return candidates.dropDuplicates([key]).orderBy(sample_hash).limit(limit)


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents that share an id."""
    return xxhash64("text").alias("text_hash")


def match_documents(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to a materialized table of distinct ``(doc_id, text_hash)``."""
    listed = broadcast_if_small(listed.select("doc_id", "text_hash")).alias("listed")
    condition = expr(
        "doc.doc_id <=> listed.doc_id AND xxhash64(doc.text) = listed.text_hash"
    )
    return docs.alias("doc").join(listed, condition, how)


def assign_component_ids(exact_groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``key`` and ``component_id`` for groups that are linked or have multiple rows.

    ``exact_groups`` has one row per group of exact duplicates, with its ``key``, row count
    (``copies``) and smallest id (``first_id``). ``links`` holds the edges between keys. Groups
    omitted from the result are singleton components.
    """
    node_roots = connected_components(links)
    roots = node_roots.selectExpr("root AS key", "root").distinct()
    members = node_roots.selectExpr("node AS key", "root").union(roots)
    grouped = materialize(
        exact_groups.select("key", "copies", "first_id")
        .join(members, "key", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("key", "first_id", "coalesce(root, key) AS root"),
        "grouped",
    )
    min_ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_lookup(grouped, min_ids, ["root"], "key", lanes=4).select(
        "key", "component_id"
    )
