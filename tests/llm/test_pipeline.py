import hashlib

import pytest

import corpus_pipeline
from closebell.llm.documents import assign_row_ids, get_retained_documents, without
from closebell.sources.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_quality_model import generate_corrupted_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, documents, labels, benchmark):
    rows = [
        (doc_id, text, None, "made-up", text and len(text) or None)
        for doc_id, text in documents
    ]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    original = generate_text(500, 3000)
    question = generate_text(501, 20)
    documents = [
        (n, generate_text(n, 60) if n % 4 else generate_corrupted_text(n))
        for n in range(120)
    ]
    documents += [(200, original), (201, original + "\n"), (202, original + " more")]
    documents += [
        (203, f"{generate_text(502, 60)} {question}"),
        (203, generate_text(503, 60)),
    ]
    documents += [
        (None, generate_text(504, 60)),
        (204, generate_text(505, 60)),
        (204, generate_text(505, 60)),
    ]
    write_tables(
        spark,
        tmp_path,
        documents,
        [(n, int(n % 4 > 0)) for n in range(100)],
        [(1, question)],
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_drops = [range(0, 120, 4), [200, 204], [202], [203]]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_drops, strict=True
    ):
        retained_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        assert retained_df.schema == docs_df.schema and to_multiset(
            retained_df
        ) <= to_multiset(docs_df)
        assert sorted(
            row[0]
            for row in (to_multiset(docs_df) - to_multiset(retained_df)).elements()
        ) == list(dropped_ids)
        docs_df = retained_df
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert to_multiset(encoded_df) == to_multiset(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in docs_df.collect()
    )


@pytest.mark.parametrize(
    ("documents", "kept"),
    [
        ([], []),
        (
            make_edge_case_documents(),
            [902, None, 903, 904, 904, -5, 2**62, 905, 906, 907],
        ),
    ],
)
def test_end_to_end_on_edge_cases_and_empty_tables(spark, tmp_path, documents, kept):
    write_tables(spark, tmp_path, documents, [], [])
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
    ) == to_multiset(zip(kept))


def test_filters_documents_without_broadcast_joins(no_broadcast):
    docs_df = make_df(
        no_broadcast, [(1, "a"), (1, "b"), (None, None), (2, "c"), (2, "c")]
    )
    flags_df = assign_row_ids(docs_df).selectExpr(
        "doc_id", "text_key", "text IN ('b', 'c') AS kept"
    )
    assert to_multiset(without(docs_df, flags_df.filter("kept"))) == to_multiset(
        docs_df.filter("text = 'a' OR text IS NULL")
    )
    assert to_multiset(get_retained_documents(docs_df, flags_df)) == to_multiset(
        docs_df.filter("text > 'a'").distinct()
    )
