"""Test that packing round-trips the token ids of synthetic texts and respects all limits."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, create_df, generate_text, read_table_rows
from voltledger.llm import packing, queries, tokens
from voltledger.llm.packing import SequenceLimits, Segment


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer_definition(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    definition = tokens.read_tokenizer_definition(request.param)
    return tokens.BatchEncoder(definition), Tokenizer.from_str(definition)


def group_by_sequence(segments):
    sorted_segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    return [
        list(group)
        for _, group in itertools.groupby(
            sorted_segments, lambda segment: segment.sequence_id
        )
    ]


def assert_valid_packing(limits, segments):
    for sequence in group_by_sequence(segments):
        end_offsets = list(itertools.accumulate(segment.length for segment in sequence))
        assert [segment.offset for segment in sequence] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= limits.tokens and len(sequence) <= limits.segments
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens


def example(doc_id, length, loss_tokens):
    return Segment(doc_id, length, length - loss_tokens, 0, np.zeros(length, "<u4"))


EDGE_CASE_FRAGMENTS = [
    *"  \n\t.,'sA1é\u00a0\u0085\u2003😀",
    "'ll",
    "<|endoftext|>",
    "\r\n",
    "the",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert lengths.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == list(itertools.chain(*expected))


def test_packs_examples_with_complementary_loss_token_counts_together():
    examples = [example(1, 5, 5), example(2, 5, 5), example(3, 5, 1), example(4, 5, 1)]
    sequences = packing.fill_sequences(
        examples, SequenceLimits(10, 4, 6), pool_pieces=4
    )
    assert [[segment.doc_id for segment in sequence] for sequence in sequences] == [
        [1, 3],
        [2, 4],
    ]


def test_fills_gaps_only_when_splitting_is_allowed():
    examples = [example(n, 60, 60) for n in range(50)]
    assert (
        len(list(packing.fill_sequences(examples, SequenceLimits(100, 9, 100), 8)))
        == 50
    )
    assert (
        len(
            list(
                packing.fill_sequences(
                    examples, SequenceLimits(100, 9, 100, max_gap=0), 8
                )
            )
        )
        == 30
    )


def test_packs_instruction_examples_within_limits_without_splitting(
    spark, definition, ids_of
):
    rng = random.Random(3)
    rows = [
        (n, generate_text(n, rng.randint(0, 12)), generate_text(-n, rng.randint(0, 8)))
        for n in range(300)
    ]
    rows += [(300, None, None)]
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=40)
    examples_df = create_df(spark, "doc_id BIGINT, question STRING, text STRING", rows)
    packed_df = packing.pack_examples(
        examples_df, definition, 7, limits, "question", pool_pieces=64
    )
    segments = packed_df.collect()
    assert_valid_packing(limits, segments)
    actual = [
        (s.doc_id, np.frombuffer(s.ids, "<u4").tolist(), s.loss_tokens)
        for s in segments
    ]
    assert sorted(actual) == [
        (n, ids_of(prompt) + ids_of(text) + [7], len(ids_of(text)) + 1)
        for n, prompt, text in rows
    ]
    min_sequences = max(
        sum(s.length for s in segments) / 96, sum(s.loss_tokens for s in segments) / 40
    )
    assert len(group_by_sequence(segments)) < 1.2 * min_sequences

    sequences = sorted(packing.assemble_sequences(packed_df, 96, pad_id=9).collect())
    for sequence, sequence_segments in zip(
        sequences, group_by_sequence(segments), strict=True
    ):
        token_bytes = b"".join(segment.ids for segment in sequence_segments)
        assert sequence.ids == token_bytes + b"\x09\0\0\0" * (
            96 - len(token_bytes) // 4
        )


@pytest.mark.parametrize(
    "limits", [SequenceLimits(64, 3, 64, max_gap=2), SequenceLimits(64, 8, 20)]
)
def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, definition, ids_of, limits
):
    docs = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 20_000)),
        (4, "x" * 5000),
        (None, "no id 😀"),
    ]
    docs += [(5, "twice"), (5, "twice")]
    segments = packing.pack_examples(
        documents(spark, docs), definition, 0, limits
    ).collect()
    assert_valid_packing(limits, segments)
    packed_tokens = [
        (segment.doc_id or 0, segment.start + offset, token)
        for segment in segments
        for offset, token in enumerate(np.frombuffer(segment.ids, "<u4").tolist())
    ]
    assert sorted(packed_tokens) == sorted(
        (doc_id or 0, *token)
        for doc_id, text in docs
        for token in enumerate(ids_of(text) + [0])
    )


def test_empty_input_returns_no_rows(spark, definition):
    assert packing.pack_examples(documents(spark, []), definition, 0).collect() == []


def test_query_packs_every_document_with_minimal_padding(spark, sample_tables, ids_of):
    segments = queries.packed_documents(spark, sample_tables).collect()
    assert_valid_packing(queries.DOCUMENT_LIMITS, segments)
    assert sum(segment.length for segment in segments) > 0.99 * 1024 * len(
        group_by_sequence(segments)
    )
    docs = sorted(read_table_rows(sample_tables, "documents", "doc_id", "text"))
    segments_by_doc = itertools.groupby(
        sorted(segments), lambda segment: segment.doc_id
    )
    for (_, text), (_, doc_segments) in zip(docs, segments_by_doc, strict=True):
        ids = np.array(ids_of(text) + [0], "<u4")
        offset = 0
        for segment in doc_segments:
            checksum = zlib.crc32(ids[offset : offset + segment.length])
            assert (segment.start, segment.ids_crc32, segment.doc_tokens) == (
                offset,
                checksum,
                len(ids),
            )
            offset += segment.length
        assert offset == len(ids)
