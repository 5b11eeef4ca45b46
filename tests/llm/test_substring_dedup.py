import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm import suffix_arrays
from closebell.llm.arrays import lengths_to_offsets
from closebell.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    to_multiset,
    make_df,
    nulls_last,
    make_edge_case_documents,
    generate_text,
)

repetitive_bytes = st.builds(
    lambda pattern, repeats: bytes(pattern) * repeats,
    st.lists(st.sampled_from([0, 1, 255])),
    st.integers(1, 30),
)


def find_repeats_brute_force(documents, min_length):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(documents, key=lambda row: nulls_last(row[0]))
    ]
    first_doc_by_substring = {}
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                first_doc_by_substring.setdefault(
                    text[start : start + min_length], doc_id
                )
                != doc_id
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


@settings(deadline=None)
@given(st.lists(repetitive_bytes, max_size=6))
def test_suffix_and_lcp_arrays_match_naive_sort(texts):
    content = b"".join(texts)
    data = np.frombuffer(content, np.uint8)
    suffix_lengths = suffix_arrays.suffix_lengths(
        lengths_to_offsets([len(text) for text in texts])
    )
    expected = sorted(
        (content[start : start + suffix_lengths[start]], start)
        for start in range(len(data))
    )
    suffixes = suffix_arrays.build_suffix_array(data, suffix_lengths)
    assert suffixes.tolist() == [start for _, start in expected]
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in pairwise([b"", *(suffix for suffix, _ in expected)])
    ]
    assert (
        suffix_arrays.build_lcp_array(data, suffix_lengths, suffixes).tolist()
        == expected_lcp
    )


@given(
    st.lists(
        st.dictionaries(
            st.binary(min_size=2, max_size=2), st.integers(0, 9), min_size=1
        ),
        min_size=1,
    )
)
def test_merge_runs_deduplicates_keys_and_keeps_min_value(tables):
    runs = [
        (np.array(sorted(table), "S2"), np.array([table[key] for key in sorted(table)]))
        for table in tables
    ]
    keys, values = suffix_arrays.merge_runs(runs)
    expected_keys = sorted({key for table in tables for key in table})
    assert keys.tobytes() == b"".join(expected_keys)
    assert values.tolist() == [
        min(table[key] for table in tables if key in table) for key in expected_keys
    ]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 400)
    min_length_text = "".join(random.Random(1).choices("abcdefgh", k=50))
    documents = [
        (9, f"{generate_text(2, 30)} {passage}"),
        (3, f"{passage} {generate_text(3, 30)} {passage}"),
        (4, passage.replace("kalo", "KALO")),
        (10, min_length_text),
        (11, f"<{min_length_text}>{min_length_text}{min_length_text}"),
        (12, min_length_text[:49]),
        (13, min_length_text[49:] + "!"),
        (990, "a" * 51),
        *make_edge_case_documents(),
    ]
    assert to_multiset(
        remove_duplicate_substrings(make_df(spark, documents))
    ) == to_multiset(find_repeats_brute_force(documents, 50))


@pytest.mark.parametrize("length", [7, 50])
def test_deduplicates_passage_across_shards(spark, length):
    rng = random.Random(length)
    shared_passage = generate_text(7, 30)

    def generate_noise():
        return "".join(rng.choices("ab\x00", k=rng.randrange(40)))

    documents = [
        (
            rng.randrange(150),
            generate_noise() + shared_passage[rng.randrange(60) :] + generate_noise(),
        )
        for _ in range(120)
    ]
    result = remove_duplicate_substrings(
        make_df(spark, documents), length, shard_bytes=900, block_bytes=2000
    )
    assert to_multiset(result) == to_multiset(
        find_repeats_brute_force(documents, length)
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).isEmpty()
    assert to_multiset(
        remove_duplicate_substrings(make_df(spark, [(1, None)]))
    ) == to_multiset([(1, 0, [], b"")])
