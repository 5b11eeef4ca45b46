"""Convert raw documents to token ids: quality filtering, exact and near deduplication, decontamination, tokenization.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Every stage except the last preserves its input columns.
Null text is treated as empty; see each operator's docstring for other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from closebell.llm import queries
from closebell.llm.chunk_dedup import find_exact_duplicates
from closebell.llm.decontamination import measure_contamination
from closebell.llm.documents import get_retained_documents, without
from closebell.llm.simhash import find_near_duplicates
from closebell.session import build_session
from closebell.sources.scratch import materialize, workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If there are no usable labels, keep all documents."""
    score = queries.fit_quality_scorer(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping one row: the longest text, then the smallest id."""
    return get_retained_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per group."""
    return get_retained_documents(docs, find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a window of a benchmark item. Clean documents are kept even if they share an id with one."""
    return without(
        docs,
        measure_contamination(
            docs, queries.read_table(spark, sf_dir, "benchmark")
        ).filter("contaminated"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE, returning token ids and digests of the ids and the decoded text."""
    return queries.tokenize_byte_bpe(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus-stages") as materialize_stage:
        for _, stage in filter_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
