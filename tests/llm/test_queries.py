"""Validate the queries on the sample tables against reference SQL, brute-force implementations or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from closebell.llm import queries
from closebell.llm.byte_bpe import Vocabulary
from tests.comparison import assert_same_rows, running
from tests.llm.corpus import to_multiset, get_vocabulary_path
from tests.llm.test_byte_bpe import make_tiktoken_encoding
from tests.llm.test_secret_scan import find_spans_brute_force
from tests.llm.test_simhash import (
    compute_fingerprint_brute_force,
    find_connected_components,
    find_pairs_within_distance,
)
from tests.llm.test_substring_dedup import find_repeats_brute_force

QUERIES = (
    queries.benchmark_hits,
    queries.exact_copies,
    queries.url_verdicts,
    queries.secret_spans,
    queries.repeated_passages,
    queries.byte_token_round_trip,
    queries.token_file_round_trip,
    queries.simhash_groups,
    queries.quality_scores,
)


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with running(spark, data_dir, QUERIES) as futures:
        yield futures


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = duckdb.connect()
    for name in "documents", "benchmark", "labels", "pages":
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def documents(tables):
    return tables.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


def get_result_rows(results, query):
    return [tuple(row.values()) for row in results[query].result().to_pylist()]


def test_benchmark_hits(results, tables):
    assert_same_rows(
        results[queries.benchmark_hits].result(), tables.sql(queries.BENCHMARK_HITS_SQL)
    )


def test_exact_copies(results, tables):
    assert_same_rows(
        results[queries.exact_copies].result(), tables.sql(queries.EXACT_DUPLICATES_SQL)
    )


def test_url_verdicts(results, tables):
    rows = results[queries.url_verdicts].result().to_pylist()
    assert to_multiset([row["page_id"]] for row in rows) == to_multiset(
        tables.sql("SELECT page_id FROM pages").fetchall()
    )
    assert all(
        row["host_words"].replace(" ", "") == "".join(filter(str.isalnum, row["host"]))
        for row in rows
    )
    matched_rows = [row for row in rows if row["rule"]]
    assert {(row["rule"], row["verdict"]) for row in matched_rows} <= {
        (r.host + r.path, r.verdict) for r in queries.URL_RULES
    }
    assert (
        np.mean(
            [
                (row["block_probability"] > 0.5) == (row["verdict"] == "block")
                for row in matched_rows
            ]
        )
        > 0.9
    )


def test_secret_spans(results, documents):
    def summarize_spans(spans):
        kinds = [kind for kind, _, _ in spans]
        return *map(kinds.count, ("assign", "access", "hex")), sha256(
            ",".join("{}:{}:{}".format(*s) for s in spans)
        )

    expected = [
        (doc_id, *summarize_spans(find_spans_brute_force(text)))
        for doc_id, text in documents
    ]
    assert to_multiset(
        row[:5] for row in get_result_rows(results, queries.secret_spans)
    ) == to_multiset(expected)


def test_repeated_passages(results, documents):
    repeats = find_repeats_brute_force(documents, 50)
    expected = [
        (doc_id, size, size - len(deduped_text), len(spans), sha256(deduped_text))
        for doc_id, size, spans, deduped_text in repeats
    ]
    assert to_multiset(
        get_result_rows(results, queries.repeated_passages)
    ) == to_multiset(expected)


def test_byte_token_round_trip(results, documents):
    encoding = make_tiktoken_encoding(
        Vocabulary.from_file(get_vocabulary_path(queries.BYTE_RANKS_FILE))
    )
    encoded = [
        (doc_id, text, encoding.encode_ordinary(text)) for doc_id, text in documents
    ]
    expected = [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in encoded
    ]
    assert to_multiset(
        get_result_rows(results, queries.byte_token_round_trip)
    ) == to_multiset(expected)


def test_token_file_round_trip(results, documents):
    tokenizer = Tokenizer.from_file(
        str(get_vocabulary_path(queries.WORD_TOKENIZER_FILE))
    )
    expected = []
    offset = 0
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(
        get_result_rows(results, queries.token_file_round_trip)
    ) == to_multiset(expected)


def test_simhash_groups(results, documents):
    fingerprints = {
        doc_id: compute_fingerprint_brute_force(text) for doc_id, text in documents
    }
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 2)
    )
    canonical_ids = {}
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            canonical_ids.setdefault(components[fingerprint], doc_id),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert to_multiset(get_result_rows(results, queries.simhash_groups)) == to_multiset(
        expected
    )


def test_quality_scores(results, tables):
    labels = dict(tables.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = get_result_rows(results, queries.quality_scores)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in rows
    )
    for label in 0, 1:
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, held_out, _, prediction in rows
                    if held_out and labels.get(doc_id) == label
                ]
            )
            >= 0.9
        )
