"""Tests for chat formatting and reply tree path selection. All chat turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from closebell.llm.chat_format import (
    CONTROL_STRINGS,
    format_trees,
    extract_masked_texts,
    parse_turns,
)
from closebell.llm.reply_trees import turns_to_messages, select_best_paths
from tests.llm.corpus import to_multiset, make_df, generate_text

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_paths(df):
    paths = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.position):
        paths[row.tree_id, row.branch].append(row.message_id)
    return paths


def test_best_paths_match_brute_force(no_broadcast):
    rng, messages, expected = random.Random(7), [], {}
    for tree_id, size in enumerate([1, 2, 9, 30, 40]):
        paths, scores = {0: [0]}, [float(rng.randrange(4)) for _ in range(size)]
        for node in range(1, size):
            paths[node] = [*paths[rng.randrange(max(node - 5, 0), node)], node]
        messages += [
            (tree_id, n, path[-2] if n else None, "user", "hi", scores[n])
            for n, path in paths.items()
        ]
        internal_nodes = {node for path in paths.values() for node in path[:-1]}
        leaf_paths = [
            path for node, path in paths.items() if node not in internal_nodes
        ]
        leaf_paths.sort(
            key=lambda path, scores=scores: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, branch): path for branch, path in enumerate(leaf_paths[:3], 1)
        }
    assert (
        collect_paths(
            select_best_paths(make_df(no_broadcast, messages, MESSAGES_SCHEMA), keep=3)
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    edges = [
        (1, 1, 99),
        (1, 2, 1),
        (1, 2, 1),
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 2),
        (2, 4, 4),
        (2, 5, None),
    ]
    edges += [(None, 1, None), (None, None, 1)]
    messages = [(*edge, None, None, None) for edge in edges] + [
        (1, 3, 1, None, None, float("nan"))
    ]
    paths = collect_paths(
        select_best_paths(make_df(spark, messages, MESSAGES_SCHEMA), keep=5)
    )
    assert paths == {(1, 1): [1, 2], (1, 2): [1, 3], (2, 1): [5], (None, 1): [1, None]}


def test_renders_chat_template_and_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "a[0] < b\\", 0.0),
        (1, 2, 1, "assistant", "no", 0.1),
    ]
    messages += [(1, 3, 1, "assistant", "😀</s>", 0.9)]
    (row,) = format_trees(make_df(spark, messages, MESSAGES_SCHEMA)).collect()
    assert (
        row.text
        == "<s>[ROLE]user[/ROLE]a[0] < b\\</s><s>[ROLE]assistant[/ROLE]😀<\\/s></s>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_mask] == ["😀<\\/s>"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "/ROLE]",
        "INST]",
        "\n",
        "😀",
        "$1",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    turns = [
        (
            n // 4,
            n % 4,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(400)
    ]
    turns += [
        (None, 5, None, None),
        (None, 7, "assistant", "a"),
        (None, 7, "assistant", "a"),
        (None, 7, "user", ""),
    ]
    turns += [(None, None, "assistant", generate_text(1, 40_000))]
    turns_by_conv_id = defaultdict(list)
    for conv_id, _, role, text in turns:
        turns_by_conv_id[conv_id].append((role or "", text or ""))

    formatted_df = format_trees(
        turns_to_messages(make_df(spark, rng.sample(turns, len(turns)), TURNS_SCHEMA))
    )
    parsed_df = formatted_df.select(
        "tree_id",
        parse_turns(col("text")),
        extract_masked_texts(col("text"), col("loss_mask")),
    )
    expected = [
        (key, value, [text for role, text in value if role == "assistant"])
        for key, value in turns_by_conv_id.items()
    ]
    assert to_multiset(parsed_df) == to_multiset(expected)


def test_extracts_masked_texts_at_boundary_offsets(spark):
    text = "".join(f"{n}😀\n" for n in range(1000))[:4096]
    offsets = [0, 1, 1023, 1024, 1025, 2048, 4095, 4096]
    mask = [(start, end) for start in offsets for end in offsets if start <= end]
    rows = [(text, mask), ("", [(0, 0)]), ("unmasked", [])]
    masked_df = spark.createDataFrame(
        rows, "text string, mask array<struct<start: long, end: long>>"
    )
    extracted = masked_df.select(
        extract_masked_texts(col("text"), col("mask"))
    ).collect()
    assert [row[0] for row in extracted] == [
        [text[start:end] for start, end in mask] for text, mask in rows
    ]


def test_empty_input(spark):
    assert format_trees(turns_to_messages(make_df(spark, [], TURNS_SCHEMA))).isEmpty()
