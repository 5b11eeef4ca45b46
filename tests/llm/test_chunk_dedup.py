import hashlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from closebell.llm.arrays import lengths_to_offsets
from closebell.llm.chunk_dedup import chunk_offsets, find_exact_duplicates
from tests.llm.corpus import (
    to_multiset,
    make_df,
    nulls_last,
    make_edge_case_documents,
    generate_text,
)


def split_into_chunks(*texts):
    content = b"".join(texts)
    boundaries, chunk_counts = chunk_offsets(
        np.frombuffer(content, np.uint8),
        lengths_to_offsets([len(text) for text in texts]),
        128,
    )
    chunks = [content[start:end] for start, end in pairwise(boundaries)]
    return [
        chunks[start:end] for start, end in pairwise(lengths_to_offsets(chunk_counts))
    ]


def find_duplicates_brute_force(documents):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        documents, key=lambda row: (-len(row[1] or ""), nulls_last(row[0]))
    ):
        groups[b"".join((text or "").encode().split())].append(doc_id)
    for text, doc_ids in groups.items():
        yield from (
            (
                member_id,
                doc_ids[0],
                len(doc_ids),
                not rank,
                hashlib.sha256(text).hexdigest(),
            )
            for rank, member_id in enumerate(doc_ids)
        )


def test_chunk_boundaries_are_content_defined():
    text = generate_text(1, 20_000).encode()
    original, empty, shifted, duplicate, uniform = split_into_chunks(
        text, b"", b"a new beginning" + text, text, b"z" * 5000
    )
    assert b"".join(original) == text and original == duplicate and empty == [b""]
    assert len(set(original) - set(shifted)) <= 3 < len(original) / 100
    assert max(map(len, uniform)) <= 8 * 128


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 256, "hash_bits": 1}])
def test_groups_match_brute_force_despite_hash_collisions(no_broadcast, options):
    text_a = generate_text(1, 800)
    text_b = generate_text(2, 800)
    documents = [
        (3, text_a),
        (1, text_a),
        (2, text_a.replace(" ", "")),
        (4, text_a + "."),
        (5, text_a + text_b),
        (6, text_b + text_a),
    ]
    documents += [
        (7, text_b),
        (8, text_b + "\x0b\x0c"),
        (9, text_b + "\u00a0"),
        (10, text_b.upper()),
        *make_edge_case_documents(),
    ]
    result = find_exact_duplicates(make_df(no_broadcast, documents), **options).drop(
        "text_key"
    )
    assert to_multiset(result) == to_multiset(find_duplicates_brute_force(documents))


def test_empty_input(spark):
    assert find_exact_duplicates(make_df(spark, [])).isEmpty()
