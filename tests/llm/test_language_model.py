"""Test the HMM against brute-force path enumeration, and unigram counts against plain Python."""

import itertools
import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    split_on_whitespace,
    documents,
    create_df,
    sort_rows,
    generate_text,
    read_table_rows,
)
from voltledger.llm import hmm, queries
from voltledger.llm.language_model import ModelSettings, score_texts

_RNG = np.random.default_rng(0)
MODEL = hmm.HiddenMarkovModel(
    _RNG.dirichlet([1] * 3), _RNG.dirichlet([1] * 3, 3), _RNG.dirichlet([1] * 4, 3).T
)
SEQUENCES = [[2], [0, 1, 3, 3, 1], [1, 1], [3, 0, 2, 2, 0], [0, 2, 1]]
SMALL_MODEL_SETTINGS = ModelSettings(
    states=2, min_gain=0.02, symbols=4, min_count=2, head_words=8
)


def enumerate_state_paths(symbols):
    for path in itertools.product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            MODEL.transition[transition] for transition in itertools.pairwise(path)
        )
        yield path, MODEL.initial[path[0]] * transition_prob * MODEL.emission[
            symbols, path
        ].prod()


def expected_unigram_scores(docs, is_held_out):
    tokenized_docs = [[*split_on_whitespace(text), None] for _, text in docs]
    train_counts = Counter(
        t
        for (i, _), tokens in zip(docs, tokenized_docs)
        if not is_held_out(i)
        for t in tokens
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    for (doc_id, _), tokens in zip(docs, tokenized_docs):
        base_score = sum(
            math.log10((train_counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_in_vocab = sum(token in train_counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(tokens), n_in_vocab, round(
            smoothed_total - 0.1 * len(train_counts)
        ), base_score


def assert_scores_match(actual, expected):
    actual, expected = sort_rows(row[:6] for row in actual), sort_rows(expected)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


@pytest.fixture(params=[1, 2, 3, hmm.RUN_SYMBOLS])
def any_run_length(request, monkeypatch):
    monkeypatch.setattr(hmm, "RUN_SYMBOLS", request.param)


def test_forward_algorithm_matches_sum_over_all_paths(any_run_length):
    lengths = np.array([len(symbols) for symbols in SEQUENCES])
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(symbols)))
        for symbols in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(np.concatenate(SEQUENCES), lengths) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("chance", [0.25, 1e-30])
def test_long_sequences_do_not_underflow(chance):
    uniform_emission_model = replace(MODEL, emission=np.full((4, 3), chance))
    actual = uniform_emission_model.log10_likelihoods(
        np.arange(50_000) % 4, np.array([50_000])
    )
    assert actual == pytest.approx([50_000 * math.log10(chance)])


def create_sequences_df(spark, sequences):
    return create_df(
        spark, "symbols BINARY", [(np.array(s, "<u2").tobytes(),) for s in sequences]
    )


def test_expected_counts_are_summed_across_partitions(spark, any_run_length):
    initial_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((4, 3))
    for symbols in SEQUENCES:
        sequence_prob = sum(prob for _, prob in enumerate_state_paths(symbols))
        for path, prob in enumerate_state_paths(symbols):
            initial_counts[path[0]] += prob / sequence_prob
            np.add.at(emission_counts, (symbols, path), prob / sequence_prob)
            for transition in itertools.pairwise(path):
                transition_counts[transition] += prob / sequence_prob
    log_likelihood, *actual_counts = MODEL.expected_counts(
        create_sequences_df(spark, SEQUENCES)
    )
    sequence_probs = (
        sum(prob for _, prob in enumerate_state_paths(symbols)) for symbols in SEQUENCES
    )
    assert log_likelihood == pytest.approx(math.log10(math.prod(sequence_probs)))
    for actual, expected in zip(
        actual_counts, (initial_counts, transition_counts, emission_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_training_counts_every_symbol_and_transition_of_long_sequences(spark):
    sequences = [np.arange(length) % 4 for length in (hmm.RUN_SYMBOLS, 5000)]
    _, initial_counts, transition_counts, emission_counts = MODEL.expected_counts(
        create_sequences_df(spark, sequences)
    )
    np.testing.assert_allclose(
        emission_counts.sum(axis=1), np.bincount(np.concatenate(sequences))
    )
    assert initial_counts.sum() == pytest.approx(2)
    assert transition_counts.sum() == pytest.approx(
        sum(len(symbols) - 1 for symbols in sequences)
    )


def test_edge_case_scores_are_exact_regardless_of_head_vocabulary_size(spark):
    docs = [(n, generate_text(n, 40, vocabulary=3 + n)) for n in range(30)]
    docs += [docs[1], (None, "W1 É é\u00a0x\x0bw2"), (31, None), (32, ""), (40, " \n")]
    docs += [(50, generate_text(50, 20_000))]
    is_held_out = col("doc_id") % 10 == 0
    join_scores = score_texts(
        documents(spark, docs), is_held_out, SMALL_MODEL_SETTINGS
    ).collect()
    assert_scores_match(
        join_scores,
        expected_unigram_scores(
            docs, lambda doc_id: doc_id is not None and doc_id % 10 == 0
        ),
    )
    lookup_scores = score_texts(
        documents(spark, docs, 1),
        is_held_out,
        replace(SMALL_MODEL_SETTINGS, head_words=99),
    )
    assert sorted(row.score for row in join_scores) == pytest.approx(
        sorted(row.score for row in lookup_scores.collect())
    )


def test_single_state_model_token_probabilities_sum_to_one(spark):
    train_docs = [(1, "a a a b b c d"), (2, "a b e")]
    held_out_docs = [(0, word) for word in ("", "a", "b", "c", "d", "e", "never-seen")]
    single_state_settings = replace(SMALL_MODEL_SETTINGS, states=1)
    scores = score_texts(
        documents(spark, train_docs + held_out_docs),
        col("doc_id") == 0,
        single_state_settings,
    )
    eos_prob, *word_probs = (
        10**row.score for row in scores.filter("held_out").orderBy("n_tokens").collect()
    )
    assert eos_prob + sum(word_probs) / eos_prob == pytest.approx(1)


@pytest.mark.parametrize(
    "docs", [[], [(1, "a b")]], ids=["no rows", "no training rows"]
)
def test_handles_empty_training_set(spark, docs):
    actual = score_texts(
        documents(spark, docs), lit(True), SMALL_MODEL_SETTINGS
    ).collect()
    assert_scores_match(actual, expected_unigram_scores(docs, lambda doc_id: True))
    assert all(math.isfinite(row.score) for row in actual)


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    actual = queries.language_model_scores(spark, sample_tables).collect()
    docs = read_table_rows(sample_tables, "documents", "doc_id", "text")
    assert_scores_match(
        actual,
        expected_unigram_scores(
            docs, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
        ),
    )
    held_out = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.1
