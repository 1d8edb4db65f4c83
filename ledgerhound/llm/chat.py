"""Format conversation turns as chat training texts with a loss mask, using only native Spark expressions.

A block is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role share a block, separated by
``<|im_sep|>``, so formatting is lossless and ``parse_turns`` recovers every turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.text import null_to_empty
from ledgerhound.operators.running import (
    Greatest,
    WindowFrame,
    Total,
    with_running_aggregates,
)

# Special tokens. All begin with "<|", a sequence that never appears in escaped text.
BLOCK_START = "<|im_start|>"
BLOCK_END = "<|im_end|>\n"
TURN_SEPARATOR = "<|im_sep|>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", segment_turns: int = 512
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    The result has ``conv_id``, ``segment``, the formatted ``text`` and its ``loss_spans``: the zero-based ``start``
    and ``end`` code point offsets of each text from ``trained_role``. Conversations with more than
    ``segment_turns`` turns are split into independently well-formed segments, one per row, which bounds the
    number of turns in a row. ``continues_block`` is true when a segment starts with the role that ended the
    previous segment; ``join_segments`` merges such blocks.

    Null roles and texts are treated as empty, and rows with a null id form one conversation. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are preserved. Texts are never truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    sort_keys = [F.col("turn").isNull().alias("is_unnumbered"), "turn", "role"]
    running_aggregates = {
        "position": Total(F.lit(1), WindowFrame.BEFORE),
        "previous": Greatest(F.struct(*sort_keys), WindowFrame.BEFORE),
    }
    numbered_turns = with_running_aggregates(
        normalized_turns, ["conv_id"], [*sort_keys, "text"], running_aggregates
    )
    continues_block = (F.col("position") % segment_turns == 0) & F.col(
        "previous.role"
    ).eqNullSafe(F.col("role"))
    segments = numbered_turns.groupBy(
        "conv_id", F.floor(F.col("position") / segment_turns).alias("segment")
    ).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(*sort_keys, "text"))), _escape_turn
        ).alias("turns"),
        F.bool_or(continues_block).alias("continues_block"),
    )
    return segments.select(
        "conv_id",
        "segment",
        F.array_join(
            F.transform(_merge_same_role(F.col("turns")), _render_block), ""
        ).alias("text"),
        _loss_spans(F.col("turns"), F.url_encode(F.lit(trained_role))).alias(
            "loss_spans"
        ),
        "continues_block",
    )


def join_segments(segments: Column) -> Column:
    """Reassemble a conversation's full text from its segments' ``text`` and ``continues_block``."""

    def render_segment(segment: Column) -> Column:
        without_header = F.regexp_replace(
            segment["text"], r"\A[^\n]*\n", TURN_SEPARATOR
        )
        return F.when(segment["continues_block"], without_header).otherwise(
            segment["text"]
        )

    joined = F.array_join(F.transform(segments, render_segment), "")
    return F.replace(joined, F.lit(BLOCK_END + TURN_SEPARATOR), F.lit(TURN_SEPARATOR))


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted text back into each turn's original ``role`` and ``text``."""
    # Escaped text contains no special tokens, so each block ends at the first end token.
    pattern = f"(?s){re.escape(BLOCK_START)}([^\n]*)\n(.*?){re.escape(BLOCK_END)}"
    roles, bodies = (
        F.regexp_extract_all(formatted_text, F.lit(pattern), group) for group in (1, 2)
    )

    def parse_block(role: Column, body: Column) -> Column:
        texts = F.split(body, re.escape(TURN_SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(
                F.url_decode(role).alias("role"), unescape(text).alias("text")
            ),
        )

    return F.flatten(F.zip_with(roles, bodies, parse_block))


def extract_loss_span_texts(formatted_text: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        spans,
        lambda span: unescape(
            formatted_text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    """Escape special tokens by adding a backslash wherever zero or more backslashes separate ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*\|)", r"<$1")


def _escape_turn(turn: Column) -> Column:
    return F.struct(
        F.url_encode(turn["role"]).alias("role"), escape(turn["text"]).alias("text")
    )


def _merge_same_role(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        is_same_role = last_block["role"] == turn["role"]
        completed_blocks = F.when(
            is_same_role, F.slice(blocks, 1, F.size(blocks) - 1)
        ).otherwise(blocks)
        texts = F.when(
            is_same_role, F.concat(last_block["texts"], F.array(turn["text"]))
        ).otherwise(F.array(turn["text"]))
        return F.concat(
            completed_blocks,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_block(block: Column) -> Column:
    body = F.array_join(block["texts"], TURN_SEPARATOR)
    return F.concat(
        F.lit(BLOCK_START), block["role"], F.lit("\n"), body, F.lit(BLOCK_END)
    )


def _loss_spans(turns: Column, trained_role: Column) -> Column:
    def update_state(state: Column, turn: Column) -> Column:
        block_overhead = len(BLOCK_END) + len(BLOCK_START) + F.length(turn["role"]) + 1
        start = state["end"] + F.when(
            state["role"] == turn["role"], len(TURN_SEPARATOR)
        ).otherwise(block_overhead)
        end = start + F.length(turn["text"])
        extended_spans = F.concat(
            state["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(turn["role"] == trained_role, extended_spans).otherwise(
            state["spans"]
        )
        return F.struct(
            end.alias("end"), turn["role"].alias("role"), spans.alias("spans")
        )

    # Start at a negative offset because no end token precedes the first block.
    initial_state = F.struct(F.lit(-len(BLOCK_END)), F.lit(None), F.array())
    state_type = (
        "struct<end: int, role: string, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(
        turns,
        initial_state.cast(state_type),
        update_state,
        lambda state: state["spans"],
    )
