"""Executor-side conversions between Arrow batches and flat NumPy arrays, processing text in bounded chunks."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

# Maximum number of rows per batch slice, regardless of text length.
SLICE_ROWS = 8192

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the number of elements."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their starts and ends in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_run_start], max_ends[run_offsets(is_run_start)[1:] - 1]


def slices_by_size(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield slices of at most ``max_items`` items and ``max_size`` total size. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        end = min(end, start + max_items) if max_items else end
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a text column into row slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, SLICE_ROWS
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` bytes of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``records`` into a binary column, with one value per segment delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_records(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in a column built by :func:`pack_records`, and the record count of each value."""
    data, offsets = flatten_bytes(column)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a numeric list column. Nulls are treated as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def split_words(
    texts: pa.Array, separators: bytes, *, lower: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return all words and each text's word offsets. A word is a maximal run of non-separator bytes.

    ``separators`` must be ASCII so that multi-byte characters are never split. ``lower`` only lowercases A-Z.
    """
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_boundary = np.ones(len(content) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    inclusive_ends = np.flatnonzero(is_boundary[1:] & in_word)
    word_bytes = np.frombuffer(
        content.translate(_LOWERCASE_TABLE if lower else None, separators), np.uint8
    )
    return pack_records(
        word_bytes, lengths_to_offsets(inclusive_ends - starts + 1)
    ), np.searchsorted(starts, offsets)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read eight bytes as a uint64 at every offset from 0 through ``len(data)``, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 values that mixes the high bits into the low bits."""
    mixed = (values ^ (values >> 32)) * _GOLDEN_RATIO_64
    return mixed ^ (mixed >> 29)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every sliding window of ``width`` bytes. Only the high bits are well mixed."""
    num_windows = max(len(data) - width + 1, 0)
    words = np.ascontiguousarray(sliding_uint64(data))
    hashes = (words[:num_windows] & (1 << 8 * min(width, 8)) - 1) * _GOLDEN_RATIO_64
    for start in range(8, width, 8):
        start = min(start, width - 8)
        hashes += words[start : start + num_windows]
        hashes *= _GOLDEN_RATIO_64
    return hashes
