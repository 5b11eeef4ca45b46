"""Build suffix and LCP arrays for a shard of short strings, and merge sorted runs across shards.

A shard is represented as a byte buffer and string offsets. Suffixes stop at the end of their string, and identical
suffixes from different strings are ordered by position, as if each string had a unique terminator.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np

from closebell.llm import arrays

# A 64-bit sort key packs two ranks and a position, so each field gets 21 bits.
_FIELD_BITS = 21
_FIELD_MASK = (1 << _FIELD_BITS) - 1
MAX_SHARD_BYTES = 1 << _FIELD_BITS

_INITIAL_DEPTH = 5
_LANE_POSITIONS = 256

# Sorted distinct keys and the minimum value for each key.
SortedRun = tuple[np.ndarray, np.ndarray]


def suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the length of the suffix at each position."""
    return (np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])).astype(
        np.int32
    )


def build_suffix_array(data: np.ndarray, suffix_lens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    ``suffix_lens`` is the output of ``suffix_lengths``. Suffixes with the same first ``depth`` bytes form a group,
    whose rank is its start index in the array. Each round sorts only the groups that still have multiple members,
    by the rank of the suffix ``depth`` bytes ahead, which doubles the depth.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffixes = np.empty(len(data), np.int64)
    ranks = np.empty(len(data), np.int32)
    slots = np.arange(len(data))

    # The initial key is the prefix followed by the capped length, which distinguishes suffixes ending within the prefix.
    padding_bits = (8 * (8 - np.minimum(suffix_lens, _INITIAL_DEPTH))).astype(np.uint64)
    prefixes = arrays.sliding_uint64(data, ">")[:-1] >> padding_bits << padding_bits
    keys = np.sort(
        prefixes
        | (np.minimum(suffix_lens, _INITIAL_DEPTH + 1) << _FIELD_BITS | slots).astype(
            np.uint64
        )
    ).view(np.int64)
    is_group_start = arrays.run_start_mask(keys >> _FIELD_BITS) | (
        keys >> _FIELD_BITS & 7 <= _INITIAL_DEPTH
    )

    depth = _INITIAL_DEPTH
    while len(slots):
        positions = keys & _FIELD_MASK
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        suffixes[slots], ranks[positions] = positions, group_ranks
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        positions = positions[unsorted]
        keys = np.sort(
            (group_ranks[unsorted] << _FIELD_BITS | ranks[positions + depth])
            << _FIELD_BITS
            | positions
        )
        is_group_start = arrays.run_start_mask(keys >> _FIELD_BITS)
        depth *= 2
    return suffixes


def build_lcp_array(
    data: np.ndarray, suffix_lens: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the array (Kasai et al., 2001).

    Suffixes are visited in text order because the LCP drops by at most one from one position to the next, so matched
    bytes need not be compared again. The text is processed in vectorized lanes, comparing eight bytes per step.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int32)
    predecessors[suffixes] = np.append(size, suffixes)[:-1]
    suffix_lens = np.append(suffix_lens, np.int32(0))
    words = arrays.sliding_uint64(data)
    position = np.arange(0, size, _LANE_POSITIONS)
    lane_end = np.minimum(position + _LANE_POSITIONS, size)
    match_len = np.zeros_like(position)
    while len(position):
        predecessor = predecessors[position]
        diff_bits = words[position + match_len] ^ words[predecessor + match_len]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        max_len = np.minimum(suffix_lens[position], suffix_lens[predecessor])
        match_len = np.minimum(match_len + equal_bytes, max_len)
        lcp[position] = match_len
        is_done = (equal_bytes < 8) | (match_len == max_len)
        position = position + is_done
        match_len = np.maximum(match_len - is_done, 0)
        if not (is_active := position < lane_end).all():
            position = position[is_active]
            lane_end = lane_end[is_active]
            match_len = match_len[is_active]
    return lcp[suffixes]


def merge_runs(runs: Sequence[SortedRun]) -> SortedRun:
    """Merge sorted runs pairwise using binary search, keeping the minimum value for each key."""
    while len(runs) > 1:
        runs = [
            _merge_two_runs(*pair) if len(pair) == 2 else pair[0]
            for pair in batched(runs, 2)
        ]
    return runs[0]


def _merge_two_runs(first: SortedRun, second: SortedRun) -> SortedRun:
    (keys, values), (other_keys, other_values) = first, second
    indices = np.searchsorted(keys, other_keys)
    is_existing = keys[np.minimum(indices, len(keys) - 1)] == other_keys
    values = values.copy()
    np.minimum.at(values, indices[is_existing], other_values[is_existing])
    is_new = ~is_existing
    return np.insert(keys, indices[is_new], other_keys[is_new]), np.insert(
        values, indices[is_new], other_values[is_new]
    )
