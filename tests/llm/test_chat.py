"""Test conversation snapshot deduplication against a brute-force reference, on synthetic turns."""

import random
import re

import pytest

from tests.llm.corpus import create_df, sort_rows, read_table_rows
from tests.support import LARGE_SCALE_CONF, recorded_plans, spark_settings
from voltledger.llm import queries
from voltledger.llm.chat import format_conversations

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def make_conversation_rows(conv_id, texts, first_turn=0, step=1):
    roles = ("user", "assistant")
    return [
        (conv_id, first_turn + step * i, roles[i % 2], text)
        for i, text in enumerate(texts)
    ]


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def expected_conversations(rows):
    turns_by_id = {}
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id.setdefault(conv_id, []).append((role, text))
    for conv_id, turns in turns_by_id.items():
        duplicate_ids = [
            other_id for other_id in turns_by_id if turns_by_id[other_id] == turns
        ]
        is_prefix = any(
            len(t) > len(turns) and t[: len(turns)] == turns
            for t in turns_by_id.values()
        )
        if conv_id == min(duplicate_ids) and not is_prefix:
            yield conv_id, len(turns), len(duplicate_ids), render_chatml(turns)


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["whole", "chunked"])
def test_drops_duplicate_and_prefix_conversations(spark, settings):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in range(150)
        for row in make_conversation_rows(
            conv_id, rng.choices("ab", k=rng.randint(1, 6)), conv_id % 3, 2
        )
    ]
    long_chat = rng.choices("ab", k=400)
    rows += (
        make_conversation_rows(200, long_chat)
        + make_conversation_rows(201, long_chat[:399])
        + make_conversation_rows(202, [*long_chat[:300], "c"])
        + rows[:9]
    )
    with spark_settings(spark, settings):
        actual = format_conversations(
            create_df(spark, SCHEMA, rng.sample(rows, len(rows)))
        )
        actual = sort_rows(actual.select("conv_id", "n_turns", "n_copies", "text"))
    assert actual == sort_rows(expected_conversations(rows))


def test_splits_long_conversations_into_parts_with_loss_spans(spark):
    texts = ["hi 😀", "hello", "x" * 200_000, "", "bye"]
    turns = create_df(spark, SCHEMA, make_conversation_rows(7, texts))
    parts = sorted(format_conversations(turns, turns_per_part=2).collect())
    assert [(part.part, part.n_turns) for part in parts] == [(0, 2), (1, 2), (2, 1)]
    assert "".join(part.text for part in parts) == render_chatml(
        row[2:] for row in make_conversation_rows(7, texts)
    )
    assert [
        [part.text[start:end] for start, end in part.loss_spans] for part in parts
    ] == [
        ["hello<|im_end|>\n"],
        ["<|im_end|>\n"],
        [],
    ]


def test_handles_nulls_tied_turns_and_concatenation_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (2, 0, None, ""),
        (None, 0, "user", "lost"),
        *[
            (conv_id, 0, "user", text)
            for conv_id in (3, 4)
            for text in ("tie a", "tie b")
        ],
        (5, 0, "user", "ab"),
        (6, 0, "usera", "b"),
    ]
    actual = {
        row.conv_id: row
        for row in format_conversations(create_df(spark, SCHEMA, rows)).collect()
    }
    assert {
        conv_id: (row.n_turns, row.n_copies) for conv_id, row in actual.items()
    } == {
        1: (2, 1),
        3: (2, 2),
        5: (1, 1),
        6: (1, 1),
    }
    assert actual[1].text == render_chatml([("unknown", ""), ("user", "last")])


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, small_tables):
    with recorded_plans(spark) as plans:
        actual = queries.formatted_conversations(spark, small_tables)
        actual = sort_rows(actual.select("conv_id", "n_turns", "n_copies", "text"))
    assert not re.search("Python|Arrow", "".join(plans))
    rows = read_table_rows(
        small_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    assert actual == sort_rows(expected_conversations(rows))
