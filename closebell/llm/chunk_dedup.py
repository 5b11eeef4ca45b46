"""Exact deduplication using content-defined chunking.

Chunk boundaries come from a rolling hash of the last few bytes, so identical texts are chunked identically, and texts
that share a passage share most of its chunks. Each distinct chunk gets an id that is verified against its bytes. A text's
*recipe* is the ordered list of its chunk ids, and two texts are equal if and only if their recipes are. Chunk bytes are
shuffled once, after map-side deduplication; all later stages shuffle only ids.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    length,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from closebell.llm import arrays
from closebell.llm.documents import assign_row_ids, text_job
from closebell.operators.joins import join_skewed
from closebell.sources.scratch import materialize, workspace

CHUNK_BYTES = 1024

_HASHED_BYTES = 16
_HASH_BATCH_SIZE = 1 << 16
_SLICE_BYTES = 2 << 20
_DOCUMENT_COLUMNS = "row", "doc_id", "text_key", "n_chars", "text_sha256"
_CHUNKS_SCHEMA = "row long, doc_id long, text_key long, n_chars int, text_sha256 string, place long, chunk binary"


def chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk offsets of concatenated texts and the chunk count per text. An empty text has one chunk.

    Chunks average slightly over ``chunk_bytes`` and range from 1/4 to 8 times that, though a text's last may be shorter.
    """
    min_size = max(chunk_bytes // 4, _HASHED_BYTES)
    max_size = max(chunk_bytes * 8, _HASHED_BYTES)
    candidates = []
    for start in range(0, len(data), _HASH_BATCH_SIZE):
        hashes = arrays.window_hashes(
            data[start : start + _HASH_BATCH_SIZE + _HASHED_BYTES - 1], _HASHED_BYTES
        )
        candidates += (
            np.flatnonzero(hashes <= (2**64 - 1) // chunk_bytes) + start + _HASHED_BYTES
        ).tolist()
    candidates.append(len(data) + min_size)
    boundaries, counts = [0], []
    for end in offsets[1:].tolist():
        prev_count = len(boundaries)
        while len(boundaries) == prev_count or boundaries[-1] < end:
            boundaries.append(
                min(
                    candidates[bisect_left(candidates, boundaries[-1] + min_size)],
                    boundaries[-1] + max_size,
                    end,
                )
            )
        counts.append(len(boundaries) - prev_count)
    return np.array(boundaries), np.array(counts)


def build_chunk_recipes(
    documents: DataFrame,
    ignored: bytes = arrays.WHITESPACE,
    chunk_bytes: int = CHUNK_BYTES,
    hash_bits: int = 64,
) -> DataFrame:
    """Build and materialize the ``recipe`` of each row's text after removing the ``ignored`` ASCII characters.

    A chunk id consists of the chunk's ``hash`` and its ``variant``, its position among the distinct chunks with that
    hash. Hash collisions therefore never cause false matches, regardless of ``hash_bits``.
    """
    spark = documents.sparkSession
    with text_job(spark), workspace(spark, "chunks") as store:
        texts = assign_row_ids(documents).withColumn("n_chars", length("text"))
        chunks = texts.mapInArrow(
            partial(_chunk_texts, ignored, chunk_bytes), _CHUNKS_SCHEMA
        )
        chunks = store(
            chunks.withColumn("hash", shiftright(xxhash64("chunk"), 64 - hash_bits))
        )

        chunks_by_hash = chunks.groupBy("hash").agg(
            sort_array(collect_set("chunk")).alias("variants")
        )
        collisions = store(chunks_by_hash.filter(size("variants") > 1))
        variant = coalesce(array_position("variants", col("chunk")), lit(1)).cast("int")
        joined = join_skewed(chunks, collisions, ["hash"], "left", spread_by="row")
        chunk_ref = struct(
            "place", struct("hash", variant.alias("variant")).alias("identifier")
        )
        recipes = joined.groupBy(*_DOCUMENT_COLUMNS).agg(
            sort_array(collect_list(chunk_ref))["identifier"].alias("recipe")
        )
        return materialize(recipes, "recipes")


def find_exact_duplicates(
    documents: DataFrame,
    ignored: bytes = arrays.WHITESPACE,
    chunk_bytes: int = CHUNK_BYTES,
    hash_bits: int = 64,
) -> DataFrame:
    """Group rows whose texts are identical after removing the ``ignored`` characters, and pick one to keep per group.

    The row with the most code points is kept, with ties broken by the smallest id. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` of the normalized text, and ``text_key``.

    There is one output row per input row, and exactly one row per group is kept, even among fully identical rows. Null
    ids sort last. Null text is treated as empty, and long texts are compared in full. Other columns are ignored, and
    empty input gives an empty result.
    """
    recipes = build_chunk_recipes(documents, ignored, chunk_bytes, hash_bits)
    sort_key = struct(-col("n_chars"), col("doc_id").isNull(), "doc_id", "row")
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    return join_skewed(recipes, groups, ["recipe"], spread_by="row").select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def _chunk_texts(
    ignored: bytes, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        normalized = [
            text.translate(None, ignored)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        data, offsets = arrays.flatten_bytes(pa.array(normalized, pa.large_binary()))
        boundaries, counts = chunk_offsets(data, offsets, chunk_bytes)
        digests = pa.array(
            [
                hashlib.sha256(data[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ]
        )
        chunks = (
            batch.append_column("text_sha256", digests)
            .select(_DOCUMENT_COLUMNS)
            .take(arrays.parent_indices(counts))
        )
        chunks = chunks.append_column(
            "place", pa.array(arrays.concat_ranges(np.zeros_like(counts), counts))
        )
        yield chunks.append_column("chunk", arrays.pack_records(data, boundaries))
