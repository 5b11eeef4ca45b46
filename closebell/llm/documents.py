"""Shared helpers for preparing document tables and filtering them by operator results.

A document has an integer ``doc_id`` and a ``text``. Operators read only these columns, so other columns cannot conflict
with their own. Ids may be null or duplicated, so results identify a row by its id together with ``text_key``, a
64-bit hash of the text that only needs to distinguish rows sharing an id.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from closebell.operators.joins import join_skewed
from closebell.session import temporary_settings
from closebell.sources.scratch import materialize

_TEXT_JOB_SETTINGS = {
    # A Python worker holds a full Arrow batch in memory alongside the arrays derived from the current slice.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Shuffle files are not needed once a result is materialized, but would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def assign_row_ids(documents: DataFrame) -> DataFrame:
    """Return ``row``, ``doc_id``, ``text_key`` and a non-null ``text`` for each row.

    ``row`` is unique and consecutive within a partition. It depends on how the input is read, so anything derived
    from it must be materialized before reuse.
    """
    text = null_to_empty("text")
    return documents.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_key"),
        text.alias("text"),
    )


@contextmanager
def text_job(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that limit memory and disk usage. Each step in the block must materialize its result."""
    with temporary_settings(spark, _TEXT_JOB_SETTINGS):
        yield


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """Remove the documents that match ``dropped`` on id and text key, preserving all columns."""
    return _join_on_document_key(
        documents,
        materialize(dropped.select("doc_id", "text_key").distinct(), "dropped"),
        "left_anti",
    )


def get_retained_documents(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents retained by deduplication, given the ``kept`` flag for each row in ``dedup_results``.

    Rows with the same id and text are indistinguishable. If any is kept, the one that sorts first by its other columns
    is retained. Texts are not shuffled as long as the list of dropped rows is small enough to broadcast.
    """
    key_stats = dedup_results.groupBy("doc_id", "text_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected = materialize(
        key_stats.filter(~col("kept") | (col("rows") > 1)), "affected"
    )
    unaffected = _join_on_document_key(documents, affected, "left_anti")
    duplicate_keys = affected.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    duplicates = _join_on_document_key(documents, duplicate_keys, "left_semi").select(
        _document_key(), struct("*").alias("document")
    )
    return unaffected.union(
        duplicates.groupBy("identity")
        .agg(F.min("document").alias("document"))
        .select("document.*")
    )


def _document_key(text_key: Column | None = None) -> Column:
    """Build a null-safe join key: a struct of id and text key, in which null ids compare equal."""
    text_key = xxhash64(null_to_empty("text")) if text_key is None else text_key
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key")
    ).alias("identity")


def _join_on_document_key(
    documents: DataFrame, filter_keys: DataFrame, how: str
) -> DataFrame:
    keyed_documents = documents.select(_document_key(), struct("*").alias("document"))
    join_keys = filter_keys.select(_document_key(col("text_key")))
    return join_skewed(
        keyed_documents, join_keys, ["identity"], how, spread_by="identity"
    ).select("document.*")
