"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pivot-based candidate pruning.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
Hamming distance. A pair is pruned if that bound exceeds the threshold for any pivot, and only the remaining
candidates are compared.

A distance table for all fingerprints would not fit in one task, so one is built per *cell* (bucket). Fingerprints
within ``d`` bits differ in at most ``d`` of their eight bytes, and a cell contains the fingerprints that are equal
after masking one combination of ``d`` bytes. No matching pair is missed, and at ``d = 2`` a cell has at most 65,536
fingerprints, regardless of how many documents are similar.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
)

from closebell.functions.matrices import union_components
from closebell.llm import arrays
from closebell.llm.documents import assign_row_ids, text_job
from closebell.operators.components import find_connected_components
from closebell.operators.joins import join_skewed
from closebell.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
NUM_PIVOTS = 32
HASH_SEED = 42

_FINGERPRINTS_SCHEMA = "row long, doc_id long, text_key long, fingerprint long"
_SLICE_BYTES = 1 << 20
_SHINGLES_PER_BATCH = 1 << 18
_MEMBERS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 19
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A text with fewer words
    is a single shingle, and a text with no words has fingerprint zero.
    """
    words, offsets = arrays.split_words(texts, arrays.WHITESPACE, lower=True)
    joined = pc.binary_join(arrays.to_list_array(words, offsets[[0, -1]]), b" ")[
        0
    ].as_py()
    word_starts = arrays.flatten_bytes(words)[1] + np.arange(len(words) + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    rows = arrays.parent_indices(shingle_counts)
    first_words = arrays.concat_ranges(offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[np.minimum(first_words + shingle_words, offsets[rows + 1])] - 1

    hashes = np.empty(len(rows), "<u8")
    digest = xxhash.xxh64_intdigest
    for batch_start in range(0, len(rows), _SHINGLES_PER_BATCH):
        chunk = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        bounds = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
        hashes[chunk] = np.fromiter(
            [digest(joined[start:end], HASH_SEED) for start, end in bounds], np.uint64
        )

    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def compute_pivot_distances(fingerprints: np.ndarray, pivots: int) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint to each of ``pivots`` fixed pseudo-random pivots."""
    pivot_hashes = np.array(
        [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(pivots)], np.uint64
    )
    return np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ pivot_hashes
    ).astype(np.int8)


def close_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, max_distance: int, pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for fingerprints in the same cell and within ``max_distance`` bits.

    Fingerprints are sorted by cell and distance to the first pivot, so pairs pruned by that pivot are never generated.
    """
    distances = compute_pivot_distances(fingerprints, pivots)
    sort_keys = cells * 128 + distances[:, 0]
    order = np.argsort(sort_keys)
    distances = distances[order]
    sort_keys = sort_keys[order]
    bits = fingerprints.view(np.uint64)[order]
    next_indices = np.arange(1, len(order) + 1)
    pair_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - next_indices
    )
    for chunk in arrays.slices_by_size(pair_counts, _PAIRS_PER_BATCH):
        left = arrays.parent_indices(pair_counts[chunk]) + chunk.start
        right = arrays.concat_ranges(next_indices[chunk], pair_counts[chunk])
        for pivot_columns in np.array_split(distances, range(4, pivots, 8), axis=1):
            is_candidate = (
                np.abs(pivot_columns[left] - pivot_columns[right]).max(axis=1)
                <= max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        yield order[left[is_match]], order[right[is_match]]


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, pivots: int = NUM_PIVOTS
) -> DataFrame:
    """Build edges ``a``, ``b`` between distinct fingerprints for connected components.

    The edges give the same components as all pairs within ``max_distance`` bits, but each cell emits at most one
    edge per fingerprint.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be between 0 and 7")
    masks = [
        ~sum(0xFF << 8 * byte for byte in masked_bytes) % 2**64
        for masked_bytes in combinations(range(8), max_distance)
    ]
    signed_masks = lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast(
        "array<long>"
    )
    cells = (
        fingerprints.select("fingerprint", explode(signed_masks).alias("mask"))
        .groupBy("mask", col("fingerprint").bitwiseAND(col("mask")))
        .agg(collect_list("fingerprint").alias("members"))
    )
    candidate_cells = cells.filter(size("members") > 1).select("members")
    return candidate_cells.mapInArrow(
        partial(_find_cell_edges, max_distance, pivots), "a long, b long"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    pivots: int = NUM_PIVOTS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    The result has ``doc_id``, ``fingerprint`` as a signed long, ``component_id`` (the smallest id in the component),
    ``kept`` (true for one row with that id), and ``text_key``.

    Returns one row per input row and keeps exactly one per component, even with duplicate rows. Sharing an id does
    not link rows, and null ids sort last. Null and empty texts have fingerprint zero and are matched like any other,
    and long text is not truncated. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            column = pa.array(compute_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", column)

    with text_job(documents.sparkSession):
        fingerprinted = materialize(
            assign_row_ids(documents).mapInArrow(
                fingerprint_batches, _FINGERPRINTS_SCHEMA
            ),
            "fingerprints",
        )
    first_row = F.min(struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "row"))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(first_row.alias("first")),
        "distinct-fingerprints",
    )

    roots = find_connected_components(
        build_fingerprint_edges(distinct, max_distance, pivots)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = materialize(components, "components")
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = join_skewed(
        components, representatives, ["root"], spread_by="fingerprint"
    ).select("fingerprint", "leader")
    return join_skewed(
        fingerprinted, assignments, ["fingerprint"], spread_by="row"
    ).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("row") == col("leader.row")).alias("kept"),
        "text_key",
    )


def _find_cell_edges(
    max_distance: int, pivots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slices_by_size(
            pc.list_value_length(batch["members"]).to_numpy(), _MEMBERS_PER_BATCH
        ):
            members, offsets = arrays.flatten_lists(batch["members"][chunk])
            roots = np.arange(len(members))
            for left, right in close_pairs(
                members, arrays.parent_indices(np.diff(offsets)), max_distance, pivots
            ):
                roots = union_components(roots, left, right)
            is_non_root = roots != np.arange(len(members))
            yield pa.record_batch(
                {"a": members[is_non_root], "b": members[roots[is_non_root]]}
            )
