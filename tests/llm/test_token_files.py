import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebell.llm.queries import WORD_TOKENIZER_FILE
from closebell.llm.range_coder import (
    BLOCK_IDS,
    MAX_VOCABULARY_SIZE,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from closebell.llm.token_files import read_token_files, write_token_files
from closebell.llm.word_tokenizer import WordTokenizer
from tests.llm.corpus import (
    to_multiset,
    make_df,
    nulls_last,
    make_edge_case_documents,
    generate_text,
    get_vocabulary_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\x85\u00a0\u0301.,!'stΣİJ\u030ca1中",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def definition():
    return get_vocabulary_path(WORD_TOKENIZER_FILE).read_text()


@pytest.fixture(scope="module")
def tokenizers(definition):
    return WordTokenizer(definition), Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    word_tokenizer, reference_tokenizer = tokenizers
    assert word_tokenizer.by_words
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert word_tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_whitespace_preserving_tokenizer_falls_back_to_full_text_encoding():
    definition = get_vocabulary_path("byte_bpe_50k.json").read_text()
    text = generate_text(1, 50)
    ids = WordTokenizer(definition).encode(pa.array([text]))
    assert ids.to_pylist() == [Tokenizer.from_str(definition).encode(text).ids]


@pytest.mark.parametrize("vocabulary", [1, 300, MAX_VOCABULARY_SIZE])
def test_blocks_round_trip_individually_and_in_batches(vocabulary):
    rng = np.random.default_rng(vocabulary)
    sequences = [
        rng.integers(vocabulary, size=size)
        for size in (0, 1, 127, 287, 288, 289, 1152, 1536, BLOCK_IDS)
    ]
    sequences += [
        rng.zipf(1.3, size) % vocabulary for size in rng.integers(BLOCK_IDS, size=40)
    ]
    sequences += [
        np.append(np.zeros(BLOCK_IDS - 50, int), rng.integers(vocabulary, size=50))
    ]
    sequences += [np.full(99, vocabulary - 1)]
    blocks = encode_blocks(sequences, vocabulary)
    assert [ids.tolist() for ids in decode_blocks(blocks)] == [
        ids.tolist() for ids in sequences
    ]
    for index in 0, 3, 9:
        assert encode_blocks([sequences[index]], vocabulary) == [blocks[index]]
        assert decode_blocks([blocks[index]])[0].tolist() == sequences[index].tolist()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    alphabet = rng.choice(50_000, 16, replace=False)
    # Each id has several possible successors, so predicting the next one takes two ids of context.
    order_2_pattern = np.ravel(
        [(first, second) for first in alphabet[:4] for second in alphabet[4:8]]
    )
    sequences = [rng.integers(50_000, size=BLOCK_IDS), rng.choice(alphabet, BLOCK_IDS)]
    sequences += [np.resize(alphabet, BLOCK_IDS), np.resize(order_2_pattern, BLOCK_IDS)]
    random_bits, order_0_bits, order_1_bits, order_2_bits = (
        8 * len(block) / BLOCK_IDS for block in encode_blocks(sequences, 50_000)
    )
    assert (
        random_bits < 16
        and order_0_bits < 4.5
        and order_1_bits < 0.5
        and order_2_bits < 0.5
    )


def test_detects_block_corruption_at_any_offset():
    # Deliberately corrupt the block by truncating it or flipping a bit at each offset.
    (block,) = encode_blocks([np.arange(20)], 100)
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_blocks([corrupted])


def test_edge_case_documents_round_trip_in_doc_id_order(
    no_broadcast, tmp_path, definition, tokenizers
):
    documents = [
        (n * 37 % 101, generate_text(n, n)) for n in range(60)
    ] + make_edge_case_documents()
    write_token_files(
        make_df(no_broadcast, documents), str(tmp_path), definition, end_id=2, shards=3
    )
    rows = sorted(
        read_token_files(no_broadcast, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )

    _, reference_tokenizer = tokenizers
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
        )
        for doc_id, text in documents
    ]
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == to_multiset(expected)
    assert [row.start for row in rows] == np.cumsum(
        [0, *(len(row.ids) // 4 for row in rows[:-1])]
    ).tolist()
    files = sorted((tmp_path / "frames").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in rows]
        == sorted((doc_id for doc_id, _ in documents), key=nulls_last)
    )


def test_empty_input_round_trips(spark, tmp_path, definition):
    write_token_files(make_df(spark, []), str(tmp_path), definition, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
