"""Queries that run the corpus operators on a folder of ``<table>.parquet`` datasets, hashing any large outputs.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Vocabularies are read from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    length,
    log2,
    sha2,
    size,
    transform,
)

from closebell.llm import (
    byte_bpe,
    chunk_dedup,
    secret_scan,
    simhash,
    substring_dedup,
    token_files,
    url_filter,
)
from closebell.llm.decontamination import measure_contamination
from closebell.llm.quality_model import fit_model, score
from closebell.llm.url_filter import ALLOW, BLOCK, Rule
from closebell.sources.scratch import make_scratch_folder

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Host names are segmented using word counts from the pages."""
    pages = read_table(spark, data_dir, "pages")
    word_counts = url_filter.count_words(
        pages.select(url_filter.strip_html(col("html")).alias("text"))
    )
    return url_filter.classify_urls(pages, URL_RULES, word_counts).withColumn(
        "host_words", array_join("host_words", " ")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans and which look live. A document is a repository owned by its source."""
    scanned = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )
    base_kinds = [pattern.kind for pattern in secret_scan.BASE_PATTERNS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        format_spans(filter_findings("status", secret_scan.LIVE)).alias("live_spans"),
        format_spans(filter_findings("status", secret_scan.EXAMPLE)).alias(
            "example_spans"
        ),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarise the matching items."""
    overlap = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_HITS_SQL = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, least(len(words), 10) AS width, words[start:start + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM texts WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT id, unnest([{'start': i, 'phrase': words[i:i + width - 1]} FOR i IN range(1, len(words) - width + 2)],
        max_depth := 2)
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarise the result for each document."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def tokenize_byte_bpe(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, token count, and hashes of the ids and the decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        _resolve_vocabulary_path(tokenizer_dir, BYTE_RANKS_FILE)
    )
    return byte_bpe.encode_documents(documents, vocabulary, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def byte_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE."""
    return tokenize_byte_bpe(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, read them back, and summarise each document's tokens."""
    tokenizer_json = _resolve_vocabulary_path(
        tokenizer_dir, WORD_TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    path = make_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_json, END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return chunk_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("text_key")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY reduced) AS group_size,
    row_number() OVER best = 1 AS kept, sha256(reduced) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS reduced FROM documents)
WINDOW best AS (PARTITION BY reduced ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout split. Documents with a null id are never held out."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def fit_quality_scorer(documents: DataFrame, labels: DataFrame) -> Column:
    """Train on the labels outside the holdout split, and return a column that scores rows of ``documents``.

    The only metadata feature is the log2 bucket of ``n_chars``. Language and source are excluded so that the model
    cannot score a text by its origin.
    """
    metadata = [floor(log2("n_chars"))]
    train_labels = labels.filter(~is_held_out(col("doc_id"))).select(
        "doc_id", col("quality").alias("label")
    )
    return score(
        documents.sparkSession,
        fit_model(documents, train_labels, metadata),
        col("text"),
        metadata,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = read_table(spark, data_dir, "documents")
    probability = fit_quality_scorer(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        probability.alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
