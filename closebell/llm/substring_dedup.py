"""Exact substring deduplication with sharded suffix arrays: remove passages that occur in an earlier document.

A *window* is ``length`` consecutive bytes. Sharding by document would require merging every pair of shards, so the
text is partitioned by content instead, which co-locates identical windows:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings, and the anchor's *home* is the
   first row that contains it. Identical windows have the same anchor and therefore the same home. A window whose
   anchor occurs in no other row cannot be a duplicate. Hash collisions add work but do not affect the result, because
   later steps compare the actual bytes.
2. Consecutive windows with the same home form a *segment*. Segments are sorted by home and split into bounded shards.
3. Each shard's suffix array and LCP array group its identical windows. Occurrences outside a group's earliest
   document are removed.
4. A home with many duplicates spans several shards. Each shard emits its remaining windows for that home in suffix
   order. These sorted runs are hash-partitioned into ranges of bounded size and merged by binary search.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closebell.llm import arrays, suffix_arrays
from closebell.llm.documents import assign_row_ids, text_job
from closebell.sources.scratch import materialize, workspace

WINDOW_BYTES = 50
SHARD_BYTES = 1 << 19
BLOCK_BYTES = 4 << 20

_SEGMENT_WINDOWS = 1024
_HASH_BATCH_SIZE = 1 << 16
_ANCHORS_PER_RANGE = 1 << 20
_WINDOW_BYTES_PER_RANGE = 64 << 20

# Substituted for null ids so that they sort last.
_MAX_DOC_ID = np.iinfo(np.int64).max

# Whole documents are stored and shuffled in compressed blocks. A block's id is the row id of its first document.
_BLOCKS_SCHEMA = (
    "block long, doc_ids array<long>, lengths array<long>, n_bytes long, content binary"
)
_RECORDS_SCHEMA = "range long, block long, records binary"
_SEGMENTS_SCHEMA = "home long, doc_id long, block long, start long, text binary"
_FINDINGS_SCHEMA = "is_cut boolean, target long, records binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("row", "<u2"), ("is_shared", "?")])
_HOME_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<i8")])
_CUT_DTYPE = np.dtype([("start", "<i8"), ("end", "<i8")])


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = WINDOW_BYTES,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    The result has ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept`` bytes, which may begin
    or end mid-character. All windows are compared against the original input, and repetition within a single document
    is preserved. ``shard_bytes`` and ``block_bytes`` bound task memory and do not affect the result.

    Returns one row per input row. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Null text is treated as empty, and long text is not truncated. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if (
        not 0 < length <= suffix_arrays.MAX_SHARD_BYTES - _SEGMENT_WINDOWS
        or shard_bytes > suffix_arrays.MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"windows and shards must hold between 1 and {suffix_arrays.MAX_SHARD_BYTES} bytes"
        )
    spark = documents.sparkSession
    with text_job(spark), workspace(spark, "repeats") as store:
        texts = assign_row_ids(documents).drop("text_key")
        blocks = materialize(
            texts.mapInArrow(partial(_pack_blocks, block_bytes), _BLOCKS_SCHEMA),
            "text-blocks",
        )
        segments = store(_find_candidate_segments(blocks, length))

        segment_bytes = segments.agg(F.sum(F.length("text"))).first()[0] or 0
        ranges = segment_bytes * length // _WINDOW_BYTES_PER_RANGE + 1
        sort_columns = "home", "doc_id", "block", "start"
        shards = segments.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        findings = store(
            shards.mapInArrow(
                partial(_search_shards, length, shard_bytes, ranges), _FINDINGS_SCHEMA
            )
        )
        runs = findings.filter("NOT is_cut").groupBy("target")
        cross_shard_cuts = runs.applyInArrow(
            lambda rows: _merge_shards(rows, length), _FINDINGS_SCHEMA
        )
        cuts = (
            findings.filter("is_cut")
            .union(cross_shard_cuts)
            .select(col("target").alias("block"), "records")
        )
        cuts = materialize(cuts, "cuts")
    cogrouped = blocks.groupBy("block").cogroup(cuts.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block_row, cut_rows: _apply_cuts(block_row, cut_rows, length),
        _RESULT_SCHEMA,
    )


def _find_candidate_segments(blocks: DataFrame, length: int) -> DataFrame:
    """Return the segments covering all windows whose anchor occurs in more than one row."""
    total_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    # A sliding minimum over w hashes changes about twice every w positions, and w is half the window length.
    ranges = math.ceil(4 * total_bytes / length / _ANCHORS_PER_RANGE) + 1
    occurrences = blocks.mapInArrow(
        partial(_emit_anchor_occurrences, length, ranges), _RECORDS_SCHEMA
    )
    homes = occurrences.groupBy("range").applyInArrow(_assign_homes, _RECORDS_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(homes.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block_row, home_rows: _extract_segments(
            block_row, home_rows, length, ranges
        ),
        _SEGMENTS_SCHEMA,
    )


class _Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray


def _pack_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, block_bytes):
        data, offsets = arrays.flatten_bytes(batch["text"])
        list_offsets = np.array([0, len(batch)])
        yield pa.record_batch(
            {
                "block": batch["row"][:1],
                "doc_ids": arrays.to_list_array(batch["doc_id"], list_offsets),
                "lengths": arrays.to_list_array(np.diff(offsets), list_offsets),
                "n_bytes": [len(data)],
                "content": [pa.compress(data, "zstd", asbytes=True)],
            }
        )


def _parse_block(row: pa.Table | pa.RecordBatch) -> _Block:
    offsets = arrays.lengths_to_offsets(row["lengths"][0].values.to_numpy())
    content = pa.decompress(
        row["content"][0].as_buffer(), offsets[-1], "zstd", asbytes=True
    )
    return _Block(
        row["block"][0].as_py(),
        row["doc_ids"][0].values,
        np.frombuffer(content, np.uint8),
        offsets,
    )


def _find_anchor_runs(
    block: _Block, length: int, ranges: int
) -> tuple[np.ndarray, ...]:
    """Return the key (range and anchor), row, start and exclusive end of each run of windows with the same anchor."""
    hash_width = (length + 1) // 2
    num_windows = max(len(block.data) - length + 1, 0)
    boundaries = np.sort(np.append(block.offsets, block.offsets - length + 1))
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, num_windows, _HASH_BATCH_SIZE):
        min_hashes = arrays.window_hashes(
            block.data[batch_start : batch_start + _HASH_BATCH_SIZE + length - 1],
            hash_width,
        )
        covered = 1
        while step := min(covered, length - hash_width + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_run_start = arrays.run_start_mask(min_hashes)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, (batch_start, batch_start + len(min_hashes))
                    )
                )
            ]
            - batch_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(run_starts + batch_start)
        anchors.append(min_hashes[run_starts])
    starts = np.concatenate(starts)
    hashes = arrays.mix64(np.concatenate(anchors))
    keys = ((hashes >> 32) % ranges << 32 | hashes & 0xFFFFFFFF).astype(np.int64)
    rows = np.searchsorted(block.offsets[1:], starts, "right")
    in_bounds = starts + length <= block.offsets[rows + 1]
    return (
        keys[in_bounds],
        rows[in_bounds],
        starts[in_bounds],
        np.append(starts, num_windows)[1:][in_bounds],
    )


def _emit_anchor_occurrences(
    length: int, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each block's distinct anchors grouped by range, so a frequent anchor produces only one record per block."""
    for block in (
        _parse_block(batch[row : row + 1])
        for batch in batches
        for row in range(len(batch))
    ):
        keys, rows, _, _ = _find_anchor_runs(block, length, ranges)
        order = np.argsort(keys)
        keys, rows = keys[order], rows[order]
        group_starts = np.flatnonzero(arrays.run_start_mask(keys))
        keys = keys[group_starts]
        first_row = np.minimum.reduceat(rows, group_starts)
        is_shared = np.maximum.reduceat(rows, group_starts) > first_row
        targets, records = _pack_by_target(
            keys >> 32, _OCCURRENCE_DTYPE, keys & 0xFFFFFFFF, first_row, is_shared
        )
        yield pa.record_batch(
            {
                "range": targets,
                "block": np.full(len(targets), block.number),
                "records": records,
            }
        )


def _assign_homes(rows: pa.Table) -> pa.Table:
    """Return the home of each anchor in one range that occurs in multiple rows, grouped by the blocks containing it."""
    occurrences, counts = arrays.unpack_records(rows["records"], _OCCURRENCE_DTYPE)
    blocks = np.repeat(rows["block"].to_numpy(), counts)
    order = np.argsort(occurrences["anchor"])
    anchors = occurrences["anchor"][order]
    blocks = blocks[order]
    offsets = arrays.run_offsets(arrays.run_start_mask(anchors))
    sizes = np.diff(offsets)
    homes = np.repeat(
        np.minimum.reduceat(blocks + occurrences["row"][order], offsets[:-1]), sizes
    )
    is_shared = np.repeat(sizes > 1, sizes) | occurrences["is_shared"][order]
    targets, records = _pack_by_target(
        blocks[is_shared], _HOME_DTYPE, anchors[is_shared], homes[is_shared]
    )
    return pa.table(
        {
            "range": pa.repeat(rows["range"][0], len(targets)),
            "block": targets,
            "records": records,
        }
    )


def _extract_segments(
    block_row: pa.Table, home_rows: pa.Table, length: int, ranges: int
) -> pa.Table:
    block = _parse_block(block_row)
    home_rows = home_rows.sort_by("range")
    home_records, counts = arrays.unpack_records(home_rows["records"], _HOME_DTYPE)
    shared_keys = np.append(
        np.repeat(home_rows["range"].to_numpy(), counts) << 32 | home_records["anchor"],
        _MAX_DOC_ID,
    )
    keys, rows, starts, ends = _find_anchor_runs(block, length, ranges)
    key_indices = np.searchsorted(shared_keys, keys)
    matched = np.flatnonzero(shared_keys[key_indices] == keys)
    homes, rows, starts, ends = (
        home_records["home"][key_indices[matched]],
        rows[matched],
        starts[matched],
        ends[matched],
    )

    is_run_start = (
        arrays.run_start_mask(homes)
        | arrays.run_start_mask(rows)
        | (starts != np.roll(ends, 1))
    )
    ends = ends[arrays.run_offsets(is_run_start)[1:] - 1]
    homes, rows, starts = homes[is_run_start], rows[is_run_start], starts[is_run_start]
    segment_counts = (ends - starts - 1) // _SEGMENT_WINDOWS + 1
    run_indices = arrays.parent_indices(segment_counts)
    starts = starts[run_indices] + _SEGMENT_WINDOWS * arrays.concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    sizes = np.minimum(ends[run_indices] - starts, _SEGMENT_WINDOWS) + length - 1
    texts = [
        block.data[start : start + size].tobytes()
        for start, size in zip(starts, sizes, strict=True)
    ]
    return pa.table(
        {
            "home": homes[run_indices],
            "doc_id": block.doc_ids.fill_null(_MAX_DOC_ID).take(rows[run_indices]),
            "block": np.full(len(run_indices), block.number),
            "start": starts,
            "text": pa.array(texts, pa.binary()),
        }
    )


def _search_shards(
    length: int, shard_bytes: int, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard in a partition for duplicate windows.

    A home needs a cross-shard merge if it also occurs in an adjacent shard or may occur in another partition.
    """
    shards = arrays.split_batches(batches, shard_bytes)
    prev_shard, shard = None, next(shards, None)
    while shard is not None:
        next_shard = next(shards, None)
        prev_home = shard["home"][0] if prev_shard is None else prev_shard["home"][-1]
        next_home = shard["home"][-1] if next_shard is None else next_shard["home"][0]
        needs_merge = pc.is_in(
            shard["home"], pa.array([prev_home, next_home])
        ).to_numpy(zero_copy_only=False)
        yield from _search_shard(shard, needs_merge, length, ranges)
        prev_shard, shard = shard, next_shard


def _search_shard(
    shard: pa.RecordBatch, needs_merge: np.ndarray, length: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = arrays.flatten_bytes(shard["text"])
    suffix_lens = suffix_arrays.suffix_lengths(offsets)
    suffixes = suffix_arrays.build_suffix_array(data, suffix_lens)
    lcp = suffix_arrays.build_lcp_array(data, suffix_lens, suffixes)
    position_to_segment = arrays.parent_indices(np.diff(offsets))

    def to_block_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segments = position_to_segment[positions]
        return (
            shard["block"].to_numpy()[segments],
            positions + (shard["start"].to_numpy() - offsets[:-1])[segments],
        )

    is_window = suffix_lens[suffixes] >= length
    windows = suffixes[is_window]
    group_offsets = arrays.run_offsets(lcp[is_window] < length)
    doc_ids = shard["doc_id"].to_numpy()[position_to_segment[windows]]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    yield _build_cut_records(*to_block_positions(np.sort(windows[is_duplicate])))

    unresolved = np.flatnonzero(~is_duplicate)
    unresolved = unresolved[needs_merge[position_to_segment[windows[unresolved]]]]
    windows = windows[unresolved]
    contents = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[
        windows
    ]
    targets = (
        arrays.mix64(arrays.window_hashes(data, length)[windows]) % ranges
    ).astype(np.int64)
    targets, records = _pack_by_target(
        targets,
        _window_dtype(length),
        contents,
        doc_ids[unresolved],
        *to_block_positions(windows),
    )
    yield pa.record_batch(
        {
            "is_cut": pa.repeat(False, len(targets)),
            "target": targets,
            "records": records,
        }
    )


def _window_dtype(length: int) -> np.dtype:
    return np.dtype(
        [
            ("content", f"S{length}"),
            ("doc_id", "<i8"),
            ("block", "<i8"),
            ("start", "<u4"),
        ]
    )


def _merge_shards(rows: pa.Table, length: int) -> pa.Table:
    """Return cuts for one range's windows that occur in an earlier document in another shard. Each row is a sorted run."""
    windows, counts = arrays.unpack_records(rows["records"], _window_dtype(length))
    contents = np.ascontiguousarray(windows["content"])
    doc_ids = windows["doc_id"]
    distinct = np.flatnonzero(
        arrays.run_start_mask(contents)
        | arrays.run_start_mask(arrays.parent_indices(counts))
    )
    runs = np.split(distinct, np.searchsorted(distinct, np.cumsum(counts[:-1])))
    merged, min_doc_ids = suffix_arrays.merge_runs(
        [(contents[run], doc_ids[run]) for run in runs]
    )
    duplicates = windows[doc_ids > min_doc_ids[np.searchsorted(merged, contents)]]
    duplicates = duplicates[np.lexsort((duplicates["start"], duplicates["block"]))]
    return pa.table(
        _build_cut_records(duplicates["block"], duplicates["start"].astype(np.int64))
    )


def _build_cut_records(blocks: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Encode duplicate windows as runs of consecutive start positions, grouped by block."""
    offsets = arrays.run_offsets(
        arrays.run_start_mask(blocks)
        | arrays.run_start_mask(starts - np.arange(len(starts)))
    )
    run_starts = offsets[:-1]
    targets, records = _pack_by_target(
        blocks[run_starts],
        _CUT_DTYPE,
        starts[run_starts],
        starts[run_starts] + np.diff(offsets),
    )
    return pa.record_batch(
        {"is_cut": pa.repeat(True, len(targets)), "target": targets, "records": records}
    )


def _apply_cuts(block_row: pa.Table, cut_rows: pa.Table, length: int) -> pa.Table:
    block = _parse_block(block_row)
    cuts, _ = arrays.unpack_records(cut_rows["records"], _CUT_DTYPE)
    starts, ends = arrays.merge_spans(cuts["start"], cuts["end"] + length - 1)
    # The bytes between adjacent boundaries belong to one document and are either all removed or all kept.
    boundaries = np.unique(np.concatenate((starts, ends, block.offsets)))
    is_removed = np.searchsorted(starts, boundaries[:-1], "right") > np.searchsorted(
        ends, boundaries[:-1], "right"
    )
    sizes = np.diff(boundaries)
    doc_boundaries = np.searchsorted(boundaries, block.offsets)
    span_starts = (
        boundaries[:-1] - np.repeat(block.offsets[:-1], np.diff(doc_boundaries))
    )[is_removed]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + sizes[is_removed]], ["start", "end"]
    )
    kept_bytes = block.data[np.repeat(~is_removed, sizes)]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed": arrays.to_list_array(
                spans, arrays.lengths_to_offsets(is_removed)[doc_boundaries]
            ),
            "kept": arrays.pack_records(
                kept_bytes,
                arrays.lengths_to_offsets(sizes * ~is_removed)[doc_boundaries],
            ),
        }
    )


def _pack_by_target(
    targets: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct targets and the packed records for each, preserving input order within a target."""
    order = np.argsort(targets, kind="stable")
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values[order]
    offsets = arrays.run_offsets(arrays.run_start_mask(targets[order]))
    return targets[order[offsets[:-1]]], arrays.pack_records(records, offsets)
