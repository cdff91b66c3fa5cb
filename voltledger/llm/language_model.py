"""Score texts with a hidden Markov language model trained on the corpus itself.

The most frequent words each get their own symbol. All other words share one symbol, whose
probability is divided among them according to their exact corpus counts. This keeps the model size
fixed, while the vocabulary remains a DataFrame that grows with the corpus. Tasks look up words in
its bounded head (the most frequent words) locally, and tail words are resolved with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
)

from voltledger.functions.columns import aliased_exprs
from voltledger.llm.batches import (
    lengths_to_offsets,
    pack_runs,
    split_batches,
    unpack_runs,
)
from voltledger.llm.hmm import SYMBOL_TYPE, HiddenMarkovModel
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

SMOOTHING = 0.1
END, RARE, FIRST_WORD = range(3)

_TEXT_BYTES_PER_BATCH = 2 * 1024 * 1024
_MAX_BUFFERED_WORDS = 400_000
_ENCODED_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, symbols BINARY, n_tokens BIGINT, n_rare BIGINT, "
    "n_head BIGINT, head_evidence DOUBLE, rare_evidence DOUBLE, tail ARRAY<STRING>"
)

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    Up to ``symbols`` words seen at least ``min_count`` times get their own emission probabilities.
    Training stops when an iteration improves the log10 probability per token by less than
    ``min_gain``. ``head_words`` caps the vocabulary sent to tasks and does not affect scores.
    """

    states: int = 8
    min_gain: float = 0.005
    symbols: int = 30_000
    min_count: int = 3
    head_words: int = 250_000

    def __post_init__(self):
        if self.symbols > min(self.head_words, np.iinfo(SYMBOL_TYPE).max - FIRST_WORD):
            raise ValueError("symbols must fit into head_words and into 16 bits")


@dataclass(frozen=True)
class Vocabulary:
    """Training word counts (``table``), corpus totals and the top words by descending count (``head``)."""

    table: DataFrame
    texts: int
    words: int
    distinct_words: int
    head: pa.Array
    head_counts: np.ndarray
    symbols: int

    @classmethod
    def count(cls, texts_df: DataFrame, settings: ModelSettings) -> Vocabulary:
        partial_counts_df = texts_df.select("text").mapInArrow(
            _count_words, "word STRING, seen BIGINT"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(*aliased_exprs(seen="sum(seen)")),
            "vocabulary",
        )
        # Words are never empty, so the empty string can represent the end-of-text token.
        words_df = counts_df.filter("word != ''")
        total_exprs = aliased_exprs(
            texts="coalesce(sum(seen) FILTER (WHERE word = ''), 0)",
            words="coalesce(sum(seen) FILTER (WHERE word != ''), 0)",
            distinct_words="count_if(word != '')",
        )
        histogram_df = words_df.groupBy("seen").count().orderBy(desc("seen"))
        count_histogram = histogram_df.limit(settings.head_words + 1).collect()
        head = words_df.filter(
            col("seen") > _find_count_cutoff(count_histogram, settings.head_words)
        )
        head = head.toArrow().sort_by([("seen", "descending"), ("word", "ascending")])
        head_counts = head["seen"].to_numpy()
        rare_cutoff = max(
            settings.min_count - 1,
            _find_count_cutoff(count_histogram, settings.symbols),
        )
        return cls(
            counts_df,
            **counts_df.agg(*total_exprs).first().asDict(),
            head=head["word"].combine_chunks(),
            head_counts=head_counts,
            symbols=int((head_counts > rare_cutoff).sum()),
        )

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    @property
    def smoothed_tokens(self) -> float:
        """The total token count after adding SMOOTHING for each distinct token and one unknown token."""
        return self.tokens + SMOOTHING * (self.distinct_words + bool(self.texts) + 1)

    @property
    def symbol_counts(self) -> np.ndarray:
        """The smoothed count of each symbol."""
        frequent_counts = self.head_counts[: self.symbols]
        rare_count = (
            self.words
            - frequent_counts.sum()
            + SMOOTHING * (self.distinct_words - self.symbols)
        )
        return np.concatenate([[self.texts, rare_count], frequent_counts]) + SMOOTHING


def score_texts(
    docs_df: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the (``doc_id``, ``text``) rows that are not ``held_out``, then score all rows.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an
    end-of-text token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and two log10 probabilities of the whole text: ``base_score`` from
    a smoothed unigram model, and ``score`` from the HMM, along with its per-token ``perplexity``.

    Null text is treated as empty and contains only the end-of-text token. Duplicate rows are each
    used for training and scored. A null ``held_out`` is treated as false. With no training rows,
    every token is unknown, and empty input produces empty output. Scores are exact for texts of
    any length, and extra columns are ignored.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        coalesce("text", lit("")).alias("text"),
    )
    vocabulary = Vocabulary.count(texts_df.filter("NOT held_out"), settings)
    encoded_df = encode(texts_df, vocabulary)
    counts = vocabulary.symbol_counts
    model = HiddenMarkovModel.fit(
        encoded_df.filter("NOT held_out"),
        counts / counts.sum(),
        settings.states,
        settings.min_gain,
    )
    return _score_encoded_docs(encoded_df, vocabulary, model)


def encode(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and materialize each text as ``symbols``, head-word evidence sums and a tail-word list.

    A word's evidence is the log10 ratio of its smoothed count to that of an unknown word.
    """
    head = vocabulary.head
    num_word_symbols = vocabulary.symbols
    evidence = np.append(np.log10(vocabulary.head_counts / SMOOTHING + 1), 0)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            words, text_indices = _tokenize(batch["text"])
            ranks = pc.index_in(words, head).fill_null(len(head)).to_numpy()
            is_rare = ranks >= num_word_symbols
            is_tail = ranks == len(head)

            def sum_per_text(mask=slice(None), weights=None) -> np.ndarray:
                return np.bincount(text_indices[mask], weights, len(batch))

            lengths = sum_per_text()
            symbol_ids = np.where(is_rare, RARE, ranks + FIRST_WORD).astype(SYMBOL_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": pack_runs(
                        np.insert(symbol_ids, np.cumsum(lengths), END), lengths + 1
                    ),
                    "n_tokens": lengths + 1,
                    "n_rare": sum_per_text(is_rare),
                    "n_head": sum_per_text(~is_tail),
                    "head_evidence": sum_per_text(weights=evidence[ranks]).astype(
                        float
                    ),
                    "rare_evidence": sum_per_text(
                        is_rare, evidence[ranks[is_rare]]
                    ).astype(float),
                    "tail": pa.ListArray.from_arrays(
                        lengths_to_offsets(sum_per_text(is_tail)), words.filter(is_tail)
                    ),
                }
            )

    encoded_df = texts_df.mapInArrow(encode_batches, _ENCODED_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )
    return materialize(encoded_df, "encoded-texts")


def _score_encoded_docs(
    encoded_df: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    def compute_log_likelihoods(sequences: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"symbols": sequences})], "symbols", _TEXT_BYTES_PER_BATCH
        )
        unpacked = (unpack_runs(batch["symbols"], SYMBOL_TYPE) for batch in batches)
        return pa.array(
            np.concatenate(
                [[], *(model.log10_likelihoods(*arrays) for arrays in unpacked)]
            )
        )

    # Frequent words are all in the head, so no training word is a hot key in this join.
    tail_stats_df = (
        encoded_df.selectExpr("row", "explode(tail) AS word")
        .join(vocabulary.table, "word")
        .groupBy("row")
        .agg(
            *aliased_exprs(
                n_tail="count(*)", tail_evidence=f"sum(log10(seen / {SMOOTHING}D + 1))"
            )
        )
    )
    log_likelihood = arrow_udf(compute_log_likelihoods, "double")("symbols")
    doc_stats_df = encoded_df.withColumn("likelihood", log_likelihood).join(
        tail_stats_df, "row", "left"
    )
    n_tokens = col("n_tokens")
    tail_evidence = col("tail_evidence")
    base_score = (
        n_tokens * math.log10(SMOOTHING / vocabulary.smoothed_tokens)
        + (col("head_evidence") + tail_evidence)
        + math.log10(vocabulary.texts / SMOOTHING + 1)
    )
    score = (
        col("likelihood")
        + col("n_rare") * math.log10(SMOOTHING / vocabulary.symbol_counts[RARE])
        + (col("rare_evidence") + tail_evidence)
    )
    return doc_stats_df.fillna(0, ["n_tail", "tail_evidence"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_head") + col("n_tail") + int(vocabulary.texts > 0)).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _find_count_cutoff(count_histogram: list[tuple[int, int]], limit: int) -> int:
    """Return the lowest count exceeded by at most ``limit`` words.

    ``count_histogram`` holds (count, number of words) pairs in descending order of count.
    """
    for count, num_words in count_histogram:
        if (limit := limit - num_words) < 0:
            return count
    return 0


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and the index of each word's source text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(token_lists.flatten(), "")
    return (
        token_lists.flatten().filter(is_word),
        token_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for one partition, flushing the buffer when full to bound memory."""
    buffer = []
    for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        words, _ = _tokenize(batch["text"])
        buffer.append(pa.table(words.value_counts().flatten(), ["word", "seen"]))
        buffer.append(pa.table([[""], [len(batch)]], schema=buffer[0].schema))
        if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
            yield from _merge_word_counts(buffer)
            buffer = []
    yield from _merge_word_counts(buffer)


def _merge_word_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not partial_counts:
        return []
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("seen", "sum")])
    )
    return (
        totals.select(["word", "seen_sum"])
        .rename_columns(["word", "seen"])
        .to_batches()
    )
