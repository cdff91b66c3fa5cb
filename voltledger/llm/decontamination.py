"""Detect benchmark contamination in a corpus with a positional inverted index, in pure Spark SQL.

The index is partitioned by document, as in a search engine: every task writes the postings of its
own documents, clustered by term. Building it requires no shuffle, and the posting list of a
frequent term is spread across all files. An index can be reused for any number of benchmarks.

Phrase search starts from the rarest terms. Subtracting a term's offset in the phrase from its
positions gives candidate start positions. The two shortest posting lists are intersected first,
and the lists of the more frequent terms are then read only for the remaining documents.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    translate,
    when,
)

from voltledger.functions.columns import aliased_exprs
from voltledger.llm.rows import broadcast_if_small, match_documents, text_hash
from voltledger.operators.joins import join_lookup
from voltledger.sources.scratch import materialize, new_scratch_path

WINDOW_WORDS = 10
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEX_SCHEMA = "term STRING, doc BIGINT, position INT, doc_id BIGINT, text_hash BIGINT"
# Sentinel appended to every document's words. Tokenization never produces it.
_END_MARKER = "."


def words(text_col: str) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters; lowercase A-Z."""
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized inverted index with one posting per word occurrence in a corpus.

    ``doc`` is a surrogate key that distinguishes rows with duplicate or null ids. Each document has
    an end-marker posting that stores its length and id.
    """

    table: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index rows of ``doc_id`` and ``text`` in a new directory, by default in scratch space."""
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "postings")
        keyed_docs = docs.select(
            monotonically_increasing_id().alias("doc"), "doc_id", text_hash(), "text"
        )
        terms = posexplode(array_append(words("text"), _END_MARKER)).alias(
            "position", "term"
        )
        is_end = col("term") == _END_MARKER
        postings = keyed_docs.select("doc", "doc_id", "text_hash", terms).select(
            "term",
            "doc",
            "position",
            when(is_end, col("doc_id").cast("long")).alias("doc_id"),
            when(is_end, col("text_hash")).alias("text_hash"),
        )
        # A single integer sort key lets Spark cluster each term's postings with a radix sort.
        postings.sortWithinPartitions(F.hash("term")).write.parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    @property
    def postings(self) -> DataFrame:
        return self.table.select("term", "doc", "position")

    @property
    def documents(self) -> DataFrame:
        end_markers = self.table.filter(col("term") == _END_MARKER)
        return end_markers.selectExpr(
            "doc", "doc_id", "text_hash", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, a materialized table of ``terms`` per unique ``phrase``.

        Returns ``phrase``, ``doc``, ``start``, ``length`` and ``exact``. In a proximity match, each
        term is within ``slop`` positions of its expected position relative to the rarest term.
        """
        phrase_terms = materialize(self._rarest_first(phrases), "phrase-slots")
        candidates = materialize(
            self._candidates(phrase_terms, slop), "phrase-candidates"
        )
        probes = (
            candidates.join(broadcast_if_small(phrase_terms), "phrase")
            .select("*", _explode_slop_offsets(slop))
            .withColumn("position", expr("start + offset + shift"))
        )
        candidate_docs = broadcast_if_small(
            materialize(candidates.select("doc").distinct(), "shortlist")
        )
        terms = broadcast_if_small(phrase_terms.select("term"))
        candidate_postings = self.postings.join(terms, "term", "left_semi").join(
            candidate_docs, "doc", "left_semi"
        )
        return (
            probes.join(candidate_postings, ["doc", "position", "term"], "left_semi")
            .groupBy("phrase", "doc", "start", "length")
            .agg(
                *aliased_exprs(
                    found="size(collect_set(offset))", in_place="count_if(shift = 0)"
                )
            )
            .filter("found = length")
            .selectExpr(
                "phrase", "doc", "start", "length", "in_place = length AS exact"
            )
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, ranked by ``rarity`` (1 is the shortest posting list)."""
        phrase_terms = phrases.selectExpr(
            "phrase", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        terms = broadcast_if_small(phrase_terms.select("term"))
        term_counts = (
            self.postings.join(terms, "term", "left_semi").groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return join_lookup(
            phrase_terms, term_counts, ["term"], "phrase", "left"
        ).select(
            *phrase_terms.columns, row_number().over(rarity_window).alias("rarity")
        )

    def _candidates(self, phrase_terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts by intersecting the postings of each phrase's two rarest terms."""
        postings = self.postings.join(
            broadcast_if_small(phrase_terms.filter("rarity <= 2")), "term"
        )
        postings = postings.selectExpr(
            "phrase", "doc", "position - offset AS start", "rarity", "length"
        )
        # A single-term phrase uses its only term as the second rarest too.
        second_rarest = postings.filter("rarity = least(2, length)").select(
            "phrase", "doc", "start"
        )
        rarest = postings.filter("rarity = 1").select(
            "phrase", "doc", "start", _explode_slop_offsets(slop)
        )
        return (
            rarest.selectExpr(
                "phrase", "doc", "start AS anchored", "start + shift AS start"
            )
            .join(second_rarest, ["phrase", "doc", "start"], "left_semi")
            .selectExpr("phrase", "doc", "anchored AS start")
            .distinct()
        )


def find_contamination(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Check every indexed document against benchmark ``items`` (``item_id`` and ``text``).

    Items are split into sliding windows of ``window_words`` words; a shorter item is one window.
    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (number of words covered by an exact
    window match), the sorted ``item_ids`` of those windows, and the ``near_item_ids`` that have
    only proximity matches within ``slop``.

    Null and empty texts have no words, in both documents and items. Duplicate documents each get a
    row, and duplicate items count once. An item with a null id adds to ``n_hit`` but is not listed.
    """
    windows = _build_word_windows(items, window_words)
    phrases = materialize(
        windows.select("terms")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id()),
        "phrases",
    )
    matches = materialize(index.search(phrases, slop), "phrase-matches")
    matched_word_counts = (
        matches.filter("exact")
        .selectExpr("doc", "explode(sequence(start, start + length - 1)) AS position")
        .groupBy("doc")
        .agg(count_distinct("position").alias("n_hit"))
    )
    phrase_items = materialize(
        windows.join(phrases, "terms").select("phrase", "item_id"), "owners"
    )
    matched_items = (
        matches.join(broadcast_if_small(phrase_items), "phrase")
        .groupBy("doc")
        .agg(
            *aliased_exprs(
                exact="collect_set(if(exact, item_id, NULL))",
                near="collect_set(item_id)",
            )
        )
    )
    hits = matched_items.join(matched_word_counts, "doc", "left")
    return index.documents.join(hits, "doc", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        *aliased_exprs(
            n_hit="coalesce(n_hit, 0)",
            item_ids="coalesce(sort_array(exact), array())",
            near_item_ids="coalesce(sort_array(array_except(near, exact)), array())",
        ),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows of ``docs`` that contain any word window of ``items``, preserving all columns."""
    report = find_contamination(PositionalIndex.build(docs), items, window_words)
    contaminated = report.filter("n_hit > 0").select("doc_id", "text_hash").distinct()
    return match_documents(docs, materialize(contaminated, "contaminated"), "left_anti")


def _build_word_windows(items: DataFrame, window_words: int) -> DataFrame:
    last_start = f"greatest(size(words) - {window_words} + 1, 1)"
    windows = (
        f"transform(sequence(1, {last_start}), i -> slice(words, i, {window_words}))"
    )
    # The explode prevents Spark from re-tokenizing the text for every window.
    tokenized = items.select("item_id", explode(array(words("text"))).alias("words"))
    return (
        tokenized.filter("size(words) > 0")
        .selectExpr("item_id", f"explode({windows}) AS terms")
        .distinct()
    )


def _explode_slop_offsets(slop: int) -> Column:
    return explode(lit(list(range(-slop, slop + 1)))).alias("shift")
