"""Deduplicate logged chat snapshots and render the remaining conversations in pure Spark SQL.

A chat service logs the full history with every request, so a conversation of ten turns is also
logged with two, four, six and eight. Each turn gets a rolling hash of all turns up to it. A
conversation is a snapshot if its final hash matches a proper prefix of another conversation, and
an anti join removes it.

Only hashes are shuffled until the maximal conversations are known; their texts are then shuffled
once. The rolling hash is a running sum, so a conversation that is too long for one task is scanned
in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from voltledger.functions.columns import aliased_exprs
from voltledger.llm.expressions import let, running_totals
from voltledger.llm.rows import broadcast_if_small
from voltledger.operators.ordered import OrderedGroups, count_before, sum_before
from voltledger.sources.scratch import materialize

TURNS_PER_PART = 1024

# A 128-bit hash of a turn's content, which also breaks ties between turns with the same number.
_CONTENT_HASHES = {
    half: f"xxhash64('{half}', {{0}}role, {{0}}text)" for half in ("high", "low")
}
_ORDER_COLUMNS = ("turn", *_CONTENT_HASHES)
# The rolling hash sums these terms in four lanes. Terms are 32 bits, so the sums cannot overflow.
_HASH_TERMS = {
    f"lane_{n}": f"shiftright(xxhash64({n}, position, high, low), 32)" for n in range(4)
}
_EXCLUSIVE_PREFIX_HASH = f"struct({', '.join(_HASH_TERMS)})"
_INCLUSIVE_PREFIX_HASH = f"struct({', '.join(f'{lane} + {term} AS {lane}' for lane, term in _HASH_TERMS.items())})"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (number of identical conversations),
    ``text`` and ``loss_spans``: the ``start`` and ``end`` code point offsets of each message from a
    trained role, including the closing marker. A conversation longer than ``turns_per_part`` turns
    is split into parts that concatenate to the full text.

    Conversations are compared by their ordered roles and texts, ignoring the turn numbers. Among
    duplicates, the smallest id is kept. Duplicate rows count once; distinct turns with the same
    number are ordered by hash, and turns with a null number sort last. A null role becomes
    "unknown", a null text becomes empty, and rows with a null ``conv_id`` are dropped.
    Texts are compared and rendered without truncation.
    Empty input produces empty output, and extra columns are ignored.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        *aliased_exprs(
            turn=f"coalesce(bigint(turn), {2**63 - 1}L)",
            role="coalesce(role, 'unknown')",
            text="coalesce(text, '')",
        ),
    )
    turns = turns.select(
        "*",
        *aliased_exprs(
            **{half: expr.format("") for half, expr in _CONTENT_HASHES.items()}
        ),
    )
    prefix_hashes = materialize(
        _prefix_hashes(turns.select("conv_id", *_ORDER_COLUMNS)), "turn-prefixes"
    )
    is_long = f"n_turns > {turns_per_part}"
    special_cases = materialize(
        _copies(prefix_hashes).filter(f"n_copies != 1 OR {is_long}"), "conversations"
    )

    dropped_or_long = broadcast_if_small(
        special_cases.filter(f"n_copies = 0 OR {is_long}")
    )
    turns_with_part = turns.join(dropped_or_long, "conv_id", "left_anti").selectExpr(
        "*", "0L AS part"
    )
    if not (
        long_conversations := special_cases.filter(f"n_copies > 0 AND {is_long}")
    ).isEmpty():
        parts = prefix_hashes.join(
            broadcast_if_small(long_conversations), "conv_id", "left_semi"
        ).selectExpr(
            "conv_id", *_ORDER_COLUMNS, f"position DIV {turns_per_part} AS part"
        )
        turns_to_split = turns.join(
            broadcast_if_small(long_conversations), "conv_id", "left_semi"
        )
        turns_with_part = turns_with_part.unionByName(
            turns_to_split.join(parts, ["conv_id", *_ORDER_COLUMNS])
        )
    duplicate_counts = broadcast_if_small(
        special_cases.filter("n_copies > 1").select("conv_id", "n_copies")
    )
    return (
        _render(turns_with_part, template)
        .join(duplicate_counts, "conv_id", "left")
        .fillna(1, ["n_copies"])
        .select("conv_id", "part", "n_turns", "n_copies", "text", "loss_spans")
    )


def _prefix_hashes(digests: DataFrame) -> DataFrame:
    """Compute each distinct turn's ``position`` and the rolling hash lanes of preceding turns."""
    groups = OrderedGroups.sample(digests, ["conv_id"], _ORDER_COLUMNS)
    with_positions = groups.scan(
        groups.chunked(digests.distinct()), position=count_before()
    )
    with_hashes = groups.scan(
        with_positions, **{lane: sum_before(term) for lane, term in _HASH_TERMS.items()}
    )
    return with_hashes.select(*digests.columns, "position", *_HASH_TERMS)


def _copies(prefix_hashes: DataFrame) -> DataFrame:
    """Compute ``n_turns`` and ``n_copies`` per conversation; ``n_copies`` is 0 for dropped ones."""
    conversations = prefix_hashes.groupBy("conv_id").agg(
        *aliased_exprs(
            prefix=f"max_by({_INCLUSIVE_PREFIX_HASH}, position)", n_turns="count(*)"
        )
    )
    deduplicated = conversations.groupBy("prefix").agg(
        *aliased_exprs(conv_id="min(conv_id)", n_copies="count(*)")
    )
    prefixes = (
        prefix_hashes.filter("position > 0")
        .select(*aliased_exprs(prefix=_EXCLUSIVE_PREFIX_HASH))
        .distinct()
    )
    maximal = deduplicated.join(prefixes, "prefix", "left_anti").drop("prefix")
    return (
        conversations.drop("prefix")
        .join(maximal, "conv_id", "left")
        .fillna(0, ["n_copies"])
    )


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.opening), turn["role"], lit(template.separator))
        return struct(
            concat(header, turn["text"], lit(template.closing)).alias("text"),
            length(header).alias("head_chars"),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    hash_exprs = ", ".join(expr.format("one.") for expr in _CONTENT_HASHES.values())
    sorted_turns = f"sort_array(transform(said, one -> struct(one.turn, {hash_exprs}, one AS said))).said"
    return (
        turns.groupBy("conv_id", "part")
        .agg(*aliased_exprs(said="collect_set(struct(turn, role, text))"))
        .select(
            "conv_id",
            "part",
            transform(F.expr(sorted_turns), render_turn).alias("turns"),
        )
        .select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            array_join("turns.text", "").alias("text"),
            _loss_spans(col("turns")).alias("loss_spans"),
        )
    )


def _loss_spans(turns: Column) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["text"]) + turn["head_chars"]
        return when(turn["trained"], struct(start.alias("start"), end.alias("end")))

    return let(
        running_totals(transform(turns, lambda turn: length(turn["text"]))),
        lambda ends: array_compact(
            transform(turns, lambda turn, i: build_span(turn, ends[i]))
        ),
    )
