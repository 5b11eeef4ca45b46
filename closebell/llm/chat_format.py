"""Format conversations for training, with a loss mask, and parse them back. Uses only built-in DataFrame functions.

The turn template is ``<s>[ROLE]role[/ROLE]text</s>``. To prevent turn injection, control strings in a text are escaped by
inserting a backslash after their first character. Already escaped ones get another backslash. Other text is unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from closebell.llm.documents import null_to_empty
from closebell.llm.reply_trees import select_best_paths

TURN_START = "<s>"
TURN_END = "</s>"
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"

# The template's delimiters, plus the instruction markers reserved by common tokenizers.
CONTROL_STRINGS = (TURN_START, TURN_END, ROLE_START, ROLE_END, "[INST]", "[/INST]")

TRAINED_ROLE = "assistant"

_PIECE_CHARS = 1024
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    """Escape all control strings in a text. ``unescape`` restores the original."""
    return regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Restore a text that was escaped with ``escape``."""
    return regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def format_turns(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format one conversation per ``keys`` group, from rows with a unique ``position``, a ``role`` and a ``text``.

    Returns the key columns, the formatted ``text`` and its ``loss_mask``: the ``start`` and exclusive ``end``, in
    code points, of each assistant message. A null role or text is treated as empty.
    """
    header = concat(
        lit(TURN_START + ROLE_START), escape(null_to_empty("role")), lit(ROLE_END)
    )
    escaped = turns.select(
        *keys,
        "position",
        "role",
        header.alias("heading"),
        escape(null_to_empty("text")).alias("body"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(length("heading") + length("body") + len(TURN_END)).over(
        running_window
    ) - len(TURN_END)
    span = struct((col("end") - length("body")).alias("start"), "end")
    turn = struct("position", concat("heading", "body", lit(TURN_END)).alias("text"))
    return (
        escaped.withColumn("end", end)
        .groupBy(*keys)
        .agg(
            array_join(sort_array(collect_list(turn))["text"], "").alias("text"),
            sort_array(collect_list(when(col("role") == TRAINED_ROLE, span))).alias(
                "loss_mask"
            ),
        )
    )


def format_trees(messages: DataFrame, top_k: int = 1) -> DataFrame:
    """Format the ``top_k`` best paths of each reply tree as conversations. See ``select_best_paths`` for edge cases.

    Returns ``tree_id``, ``branch``, ``branch_score``, ``text`` and ``loss_mask``. Texts are never truncated, and a
    null role or text is treated as empty.
    """
    return format_turns(
        select_best_paths(messages, top_k), ["tree_id", "branch", "branch_score"]
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(
            substring_index(turn, ROLE_END, 1), lit(len(TURN_START + ROLE_START) + 1)
        )
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_masked_texts(text: Column, loss_mask: Column) -> Column:
    """Extract the unescaped text of each span in a loss mask, in order.

    Spark locates a code point by scanning from the start of the string, so extracting every span of a long conversation
    would take quadratic time. Instead, the text is split once into fixed-length pieces and each span scans only its own.
    """

    def extract_span(span: Column, pieces: Column) -> Column:
        first, last = (
            floor(offset / _PIECE_CHARS).cast("int")
            for offset in (span.start, span.end)
        )
        covering_text = array_join(
            transform(sequence(first, last), lambda i: get(pieces, i)), ""
        )
        return unescape(
            substr(covering_text, span.start % _PIECE_CHARS + 1, span.end - span.start)
        )

    # Wrap the pieces in a single-element array so they are evaluated once rather than once per span.
    wrapped_pieces = array(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PIECE_CHARS}}}"), 0)
    )
    return transform(
        wrapped_pieces,
        lambda pieces: transform(loss_mask, lambda span: extract_span(span, pieces)),
    )[0]
