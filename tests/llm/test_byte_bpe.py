import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from closebell.llm.piece_cache import PieceCache
from closebell.llm.queries import BYTE_RANKS_FILE
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    get_vocabulary_path,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_vocabulary_path(BYTE_RANKS_FILE))


def make_tiktoken_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoding(vocabulary)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" \n\x1c\x85'stera1."), min_size=1, max_size=8))
def test_encoding_matches_tiktoken_on_arbitrary_text(vocabulary, library, texts):
    token_ids = Encoder(vocabulary).encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_on_recent_unicode_letters_and_numbers(
    vocabulary, library
):
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [
        character
        for character in alphanumeric_chars
        if unicodedata.category(character) == "Cn"
    ]
    texts = [
        f"a{character}'s {character}. 1{character}'ll  é\n"
        for character in ["b", *recent_chars]
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_invalid_utf8_is_encoded_as_replacement_character(vocabulary, library):
    # Deliberately invalid UTF-8.
    texts = [b"it\xff's", b"\xc3 \xff" + "a\u088f's".encode()]
    expected = [
        library.encode_ordinary(text.decode(errors="replace")) for text in texts
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_handles_ties_and_shuffled_ranks_in_short_and_long_pieces(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randrange(2, 6))).encode() for _ in range(40)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    vocabulary = Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = [
        "".join(rng.choices("aab", k=size))
        for size in (*range(40), 255, 256, 1023, 1024, 1025, 3000)
    ]
    token_ids = Encoder(vocabulary).encode(pa.array(texts))
    assert token_ids.to_pylist() == make_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch(texts)


def test_full_cache_does_not_change_results(vocabulary):
    cache = PieceCache(vocabulary.encode_pieces, capacity=10)
    for words in [b"one", b"kalomi", b"three", b"one"], [
        b"three",
        b"nesura",
        b"kalomi",
        b"one",
    ]:
        assert cache.encode(
            pa.array(words), list(range(5))
        ) == vocabulary.encode_pieces(pa.array(words))


def test_edge_case_documents_round_trip(spark, vocabulary, library):
    documents = make_edge_case_documents()
    encoded_df = encode_documents(make_df(spark, documents), vocabulary, decode=True)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in documents
    ]
    assert to_multiset(encoded_df) == to_multiset(expected)
    assert to_multiset(decode_documents(encoded_df, vocabulary)) == to_multiset(
        (doc_id, text) for doc_id, _, text in expected
    )


def test_empty_input(spark, vocabulary):
    assert encode_documents(make_df(spark, []), vocabulary).isEmpty()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})
