"""A persistent positional inverted index with phrase search.

The index is partitioned into segments of whole documents, each with its own posting list per term. Phrases never span
documents, so segments are searched independently, and even the most frequent word's posting list is bounded by the
segment size. Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, posexplode

from closebell.llm import arrays
from closebell.llm.documents import assign_row_ids, null_to_empty, text_job
from closebell.sources.scratch import materialize

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 2 << 20

# Each term's row stores its delta-encoded positions. The empty term's row lists the segment's documents.
_INDEX_SCHEMA = "segment long, term binary, gaps binary, documents array<struct<doc_id: long, text_key: long, n_words: long>>"
_DIRECTORY_TERM = b""
_MATCHES_SCHEMA = (
    "row long, doc_id long, item_id string, start long, end long, exact boolean"
)

_CANDIDATES_PER_BATCH = 1 << 20
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class PhraseIndex:
    """A phrase index stored in a Parquet directory. It can be opened and searched any number of times."""

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> Self:
        """Index every word of every document into a new directory, without a shuffle."""

        def index_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_index_segment, arrays.split_batches(batches, segment_bytes))

        with text_job(documents.sparkSession):
            assign_row_ids(documents).mapInArrow(
                index_batches, _INDEX_SCHEMA
            ).write.parquet(path, compression="zstd")
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing index."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the unique ``row``, ``doc_id``, ``text_key`` and ``n_words`` of each indexed document."""
        entries = self.postings.select(
            "segment", posexplode("documents").alias("place", "document")
        )
        return entries.select(
            (col("segment") + col("place")).alias("row"), "document.*"
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slack: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of each item's n-grams of ``window`` words. A shorter item is matched as one phrase.

        The words must appear in order, with at most ``slack`` intervening words in total. Overlapping matches of one
        item are merged into passages with ``row``, ``doc_id``, ``item_id`` as a string, the word positions ``start``
        and ``end`` (exclusive), and an ``exact`` flag that distinguishes exact matches from those with gaps.

        The items (``item_id``, ``text``) are broadcast in blocks of about ``block_bytes``. For each block, only the
        posting lists of its terms are shuffled.
        """
        spark = self.postings.sparkSession
        matches = [spark.createDataFrame([], _MATCHES_SCHEMA)]
        for block in _iter_query_blocks(items, block_bytes):
            terms, phrases = _build_phrases(block, window)
            term_lookup = spark.createDataFrame(
                pa.table({"term": terms, "number": np.arange(len(terms))})
            )
            broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))
            segments = (
                self.postings.join(broadcast(term_lookup), "term")
                .drop("term")
                .groupBy("segment")
            )
            with text_job(spark):
                matches.append(
                    materialize(
                        segments.applyInArrow(
                            _make_search_fn(broadcast_phrases, slack), _MATCHES_SCHEMA
                        ),
                        "matches",
                    )
                )
            broadcast_phrases.destroy()
        return reduce(DataFrame.union, matches)


class _Phrases(NamedTuple):
    """Query n-grams as rows of term ids. Id 0 is the empty term, which pads the n-grams of short items."""

    terms: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _index_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, word_offsets = arrays.split_words(batch["text"], SEPARATORS, lower=True)
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        "<u4"
    )
    list_offsets = arrays.lengths_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[list_offsets[:-1]] = positions[list_offsets[:-1]]
    documents = pa.StructArray.from_arrays(
        [batch["doc_id"], batch["text_key"], pa.array(np.diff(word_offsets))],
        ["doc_id", "text_key", "n_words"],
    )
    n_rows = len(list_offsets)
    return pa.record_batch(
        {
            "segment": pa.repeat(batch["row"][0], n_rows),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), encoded.dictionary]),
            "gaps": arrays.pack_records(gaps, np.append(0, list_offsets)),
            "documents": arrays.to_list_array(
                documents, np.append(0, np.full(n_rows, len(documents)))
            ),
        }
    )


def _iter_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    texts = items.select(
        null_to_empty(col("item_id").cast("string")),
        null_to_empty("text").cast("binary"),
    )
    block, size = [], 0
    for item in texts.toLocalIterator():
        block.append(item)
        size += sum(map(len, item)) + 1
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _build_phrases(block: list[Row], window: int) -> tuple[pa.Array, _Phrases]:
    """Return the term dictionary for a block of items, and each item's distinct n-grams."""
    item_ids, texts = zip(*block, strict=True)
    words, offsets = arrays.split_words(
        pa.array(texts, pa.binary()), SEPARATORS, lower=True
    )
    encoded = words.dictionary_encode()
    lengths = np.diff(offsets)
    ngrams_per_item = np.maximum(lengths - window + 1, lengths > 0)
    item_indices = arrays.parent_indices(ngrams_per_item)
    positions = arrays.concat_ranges(offsets[:-1], ngrams_per_item)[
        :, None
    ] + np.arange(window)
    term_ids = np.append(encoded.indices.to_numpy() + 1, np.zeros(window, np.int32))
    ngrams = np.where(
        positions < offsets[item_indices + 1, None], term_ids[positions], 0
    )
    distinct = np.unique(
        np.column_stack((item_indices, ngrams)).astype(np.int32), axis=0
    )
    phrases = _Phrases(distinct[:, 1:], distinct[:, 0], pa.array(item_ids, pa.string()))
    return pa.concat_arrays([pa.array([_DIRECTORY_TERM]), encoded.dictionary]), phrases


class _Segment:
    """The query terms' posting lists in one segment, held as a sorted array of packed (term id, position) keys."""

    def __init__(self, rows: pa.Table, n_terms: int):
        rows = rows.sort_by("number")
        self.documents = pc.list_flatten(rows["documents"]).combine_chunks()
        self.offsets = arrays.lengths_to_offsets(
            self.documents.field("n_words").to_numpy()
        )
        gaps, lengths = arrays.unpack_records(rows["gaps"], "<u4")
        prefix_sums = arrays.lengths_to_offsets(gaps)
        term_ids = rows["number"].to_numpy()
        base_keys = (term_ids << _POSITION_BITS) - prefix_sums[
            arrays.lengths_to_offsets(lengths)[:-1]
        ]
        self.postings = np.append(
            prefix_sums[1:] + np.repeat(base_keys, lengths), n_terms << _POSITION_BITS
        )
        self.frequency = np.zeros(n_terms, np.int64)
        self.frequency[term_ids] = lengths
        self.list_starts = arrays.lengths_to_offsets(self.frequency)
        self.frequency[0] = _POSITION_MASK

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a sentinel past the segment's end if none."""
        base_keys = term_ids.astype(np.int64) << _POSITION_BITS
        positions = (
            self.postings[np.searchsorted(self.postings, base_keys + min_positions)]
            - base_keys
        )
        return np.where(positions < self.offsets[-1], positions, _POSITION_MASK // 2)

    def occurrences(
        self, ngrams: np.ndarray, slack: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the n-gram index, start and end of every match, processing candidates in bounded batches."""
        min_frequency = self.frequency[ngrams].min(axis=1)
        matchable = np.flatnonzero(min_frequency)
        for batch_slice in arrays.slices_by_size(
            min_frequency[matchable] * (slack + 1), _CANDIDATES_PER_BATCH
        ):
            batch_ngrams = ngrams[matchable[batch_slice]]
            ngram_ids, starts, ends = self._in_order(
                batch_ngrams, *self._intersect(batch_ngrams, slack), slack
            )
            yield matchable[batch_slice][ngram_ids], starts, ends

    def _intersect(
        self, ngrams: np.ndarray, slack: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting the posting lists, rarest first, each shifted by its term's offset."""
        by_frequency = np.argsort(self.frequency[ngrams], axis=1, kind="stable")
        rarest = ngrams[np.arange(len(ngrams)), by_frequency[:, 0]]
        ngram_ids = arrays.parent_indices(self.frequency[rarest])
        positions = (
            self.postings[
                arrays.concat_ranges(self.list_starts[rarest], self.frequency[rarest])
            ]
            & _POSITION_MASK
        )
        starts = (
            (positions - by_frequency[ngram_ids, 0])[:, None] - np.arange(slack + 1)
        ).ravel()
        ngram_ids = np.repeat(ngram_ids, slack + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in by_frequency.T[1:]:
            term_ids = ngrams[ngram_ids, offsets[ngram_ids]]
            expected = starts + offsets[ngram_ids]
            is_present = (term_ids == 0) | (
                self.next_position(term_ids, expected) <= expected + slack
            )
            ngram_ids = ngram_ids[is_present]
            starts = starts[is_present]
        return ngram_ids, starts

    def _in_order(
        self, ngrams: np.ndarray, ngram_ids: np.ndarray, starts: np.ndarray, slack: int
    ) -> tuple:
        """Keep the candidates whose words appear in order from their start, within ``slack`` and in a single document."""
        ends = self.next_position(ngrams[ngram_ids, 0], starts) + 1
        first_term_matches = ends == starts + 1
        for column in ngrams.T[1:]:
            term_ids = column[ngram_ids]
            ends = np.where(term_ids == 0, ends, self.next_position(term_ids, ends) + 1)
        max_end = starts + np.count_nonzero(ngrams, axis=1)[ngram_ids] + slack
        document_end = self.offsets[np.searchsorted(self.offsets, starts, "right")]
        is_match = first_term_matches & (ends <= np.minimum(max_end, document_end))
        return ngram_ids[is_match], starts[is_match], ends[is_match]


def _make_search_fn(phrases: Broadcast, slack: int) -> Callable[[pa.Table], pa.Table]:
    return lambda rows: _search_segment(rows, _Phrases(*phrases.value), slack)


def _search_segment(rows: pa.Table, phrases: _Phrases, slack: int) -> pa.Table:
    segment = _Segment(rows, int(phrases.terms.max(initial=0)) + 1)
    lengths = np.count_nonzero(phrases.terms, axis=1)
    # Merge spans on one axis. A separate range per (item, exact) group and a gap after each document keep them apart.
    span_starts, span_ends = np.zeros((2, 0), np.int64)
    for ngram_ids, starts, ends in segment.occurrences(phrases.terms, slack):
        group = phrases.items[ngram_ids].astype(np.int64) * 2 + (
            ends - starts == lengths[ngram_ids]
        )
        shift = (group << _POSITION_BITS) + np.searchsorted(
            segment.offsets[1:], starts, "right"
        )
        span_starts, span_ends = arrays.merge_spans(
            np.append(span_starts, starts + shift), np.append(span_ends, ends + shift)
        )
    padded_offsets = segment.offsets + np.arange(len(segment.offsets))
    group = span_starts >> _POSITION_BITS
    positions = span_starts & _POSITION_MASK
    doc_indices = np.searchsorted(padded_offsets[1:], positions, "right")
    starts = positions - padded_offsets[doc_indices]
    return pa.table(
        {
            "row": rows["segment"][0].as_py() + doc_indices,
            "doc_id": segment.documents.field("doc_id").take(doc_indices),
            "item_id": phrases.item_ids.take(group // 2),
            "start": starts,
            "end": starts + span_ends - span_starts,
            "exact": group % 2 == 1,
        }
    )
