import random
import re

import pytest

from closebell.llm.decontamination import (
    compute_benchmark_overlap,
    measure_contamination,
)
from closebell.llm.phrase_index import PhraseIndex
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def occurrences(words, phrase, slack):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = enumerate(words[start : start + len(phrase) + slack], start + 1)
        ends = [
            next((end for end, word in remaining if word == term), None)
            for term in phrase
        ]
        if ends[-1]:
            yield range(start, ends[-1])


def find_overlap_brute_force(documents, items, window, slack):
    phrases = {
        ("" if item_id is None else str(item_id), tuple(words[start : start + window]))
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - window + 1, 1))
    }
    for doc_id, text in documents:
        words = split_words(text)
        matches = [
            (item, span)
            for item, phrase in phrases
            for span in occurrences(words, phrase, slack)
        ]
        matched_positions = {position for _, span in matches for position in span}
        yield doc_id, len(words), len(matched_positions), sorted(
            {item for item, _ in matches}
        ), bool(matched_positions)


def test_detects_injected_passages_and_handles_edge_cases(spark):
    question = generate_text(1, 30)
    words = question.split()
    items = [
        (10, question),
        (9, " ".join(words[:12])),
        (9, generate_text(904, 12)),
        (None, "la " * 14),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "NUL 😀"), (10, question)]
    documents = [
        (1, f"{generate_text(2, 50)} {question} {generate_text(3, 50)}"),
        (2, "--".join(words[5:15]).replace("ka", "KA")),
        (3, " ".join(words[5:14])),
        (4, " ".join(words[14:20])),
        *make_edge_case_documents(),
    ]
    result = measure_contamination(
        make_df(spark, documents), make_df(spark, items, ITEMS_SCHEMA)
    ).drop("text_key")
    assert to_multiset(result) == to_multiset(
        find_overlap_brute_force(documents, items, 10, 0)
    )
    assert {row.doc_id for row in result.filter("contaminated").collect()} >= {
        1,
        2,
        907,
        2**62,
    }


@pytest.mark.parametrize("slack", [0, 2])
def test_small_segments_and_query_blocks_match_brute_force(spark, tmp_path, slack):
    rng = random.Random(slack)
    documents = [
        (n, " ".join(rng.choices("aaabbcdefg", k=rng.randrange(30))))
        for n in range(150)
    ]
    items = [
        (n, " ".join(rng.choices("abcdefgh", k=rng.randrange(3, 8)))) for n in range(20)
    ]
    PhraseIndex.build(
        make_df(spark, documents), str(tmp_path / "index"), segment_bytes=400
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    overlap_df = compute_benchmark_overlap(index, benchmark_df, 4, slack).drop(
        "text_key"
    )
    assert to_multiset(overlap_df) == to_multiset(
        find_overlap_brute_force(documents, items, 4, slack)
    )
    assert to_multiset(
        index.search(benchmark_df, 4, slack, block_bytes=150)
    ) == to_multiset(index.search(benchmark_df, 4, slack))


def test_distinguishes_exact_from_proximity_matches(spark, tmp_path):
    documents = [
        (1, "so red fox ran"),
        (2, "red old fox ran"),
        (3, "red very old fox ran"),
        (4, "fox red ran"),
    ]
    index = PhraseIndex.build(make_df(spark, documents), str(tmp_path / "index"))
    matches_df = index.search(
        make_df(spark, [(7, "Red fox ran")], ITEMS_SCHEMA), window=10, slack=1
    ).drop("row")
    assert to_multiset(matches_df) == to_multiset(
        [(1, "7", 1, 4, True), (2, "7", 0, 4, False)]
    )


def test_empty_tables(spark):
    assert measure_contamination(
        make_df(spark, []), make_df(spark, [(1, "one")], ITEMS_SCHEMA)
    ).isEmpty()
    for items in [], [(1, None)]:
        assert (
            not measure_contamination(
                make_df(spark, [(1, "one")]), make_df(spark, items, ITEMS_SCHEMA)
            )
            .first()
            .contaminated
        )
